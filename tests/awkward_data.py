"""Helpers for copying a data directory with synthetic edge-case and malformed rows added."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxscreen.sources import layouts
from tests.builders import make_claim_line, make_payment, make_person, make_source_table

ID_OFFSET = 10**12
ZOE = make_person("Zoé", "d'Ü")
STORED_NA = make_person("NA", "NA", "NA", "NA")
BLANK_PERSON = make_person("", "", "", "")
NEW_YEARS_EVE = datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC)
MARCH_FIRST = datetime(2024, 3, 1, tzinfo=UTC)

_CLAIM_LINES = [
    make_claim_line(-5, 0, "", -1, 0, 0, **BLANK_PERSON, specialty=""),
    make_claim_line(
        ID_OFFSET + 1, -7, "A.`b` c", -0.5, None, -3, **STORED_NA, specialty="NA"
    ),
    make_claim_line(ID_OFFSET + 2, 11, "SAME", 0.1, 5, 1),
    make_claim_line(ID_OFFSET + 3, 11, None, None, None, None, **ZOE),
    make_claim_line(ID_OFFSET + 4, 12, "same ", 0.2, 5, 1, **ZOE),
    make_claim_line(ID_OFFSET + 5, 13, "same ", 0.3, 5, 1, **make_person("ZOÉ", "D'Ü")),
    make_claim_line(ID_OFFSET + 6, 14, None, 1, 1, 1, **make_person(" Zoé", "d'Ü𝒳 ")),
    make_claim_line(ID_OFFSET + 7, None, "SAME", 9, 9, 9, specialty="Nobody's"),
    # Drugs with zero within-class variance: the classes match on claims and days but differ in cost.
    *(
        make_claim_line(
            ID_OFFSET + 100 * npi + i, npi, drug, 0.7 if npi % 2 else 0.1, 5, 30
        )
        for npi in range(20, 40)
        for i, drug in enumerate(["SAME", "SAME", "same", "A.`b` c"])
    ),
]
_PAYMENTS = [
    make_payment(ID_OFFSET + 1, 100, make_person("zoé", "D'ü"), physician_profile_id=1),
    make_payment(ID_OFFSET + 2, -100, ZOE, physician_profile_id=2),
    make_payment(ID_OFFSET + 3, None, BLANK_PERSON, physician_profile_id=2),
    make_payment(ID_OFFSET + 4, 1000, STORED_NA, physician_profile_id=-3),
    make_payment(ID_OFFSET + 5, 7, make_person(None, None), physician_profile_id=1),
    make_payment(ID_OFFSET + 6, 3, make_person("zoé ", "d'ü")),
    make_payment(ID_OFFSET + 7, 3, make_person("zoé", "d'u")),
    make_payment(ID_OFFSET + 8, 3, make_person("", "X", "", "")),
]
_EXCLUSIONS = [
    *({"npi": npi, "excltype": "x"} for npi in range(21, 40, 2)),
    {"npi": 12},
    {"npi": 12, "excltype": "NA", "excldate": date(2030, 1, 1)},
    {"npi": -7},
    {"npi": None, **ZOE},
    {"npi": 0, **BLANK_PERSON},
]
_EXCLUSION_UPDATES = [
    {
        "update_id": ID_OFFSET + seq,
        "npi": npi,
        "update_type": update_type,
        "effective_date": effective_date,
    }
    for seq, npi, update_type, effective_date in [
        (1, 12, "REINSTATE", date(2024, 1, 1)),
        (2, 13, "REINSTATE", date(2024, 3, 1)),
        (3, 13, "EXCLUDE", date(2024, 3, 1)),
        (3, 13, "EXCLUDE", date(2024, 3, 1)),
        (4, 21, "reinstate", date(2024, 1, 1)),
        (5, 22, "EXCLUDE", None),
    ]
]
_PAYMENT_CHANGES = [
    make_payment(
        record_id,
        amount,
        recipient,
        change_id=ID_OFFSET + seq,
        change_type=change_type,
        changed_at=changed_at,
    )
    for seq, record_id, change_type, changed_at, amount, recipient in [
        (1, ID_OFFSET + 1, "DELETE", MARCH_FIRST, None, {}),
        (2, ID_OFFSET + 1, "CHANGE", NEW_YEARS_EVE, 5, ZOE),
        (3, ID_OFFSET + 2, "DELETE", MARCH_FIRST, None, {}),
        (4, ID_OFFSET + 2, "ADD", MARCH_FIRST, 8, STORED_NA),
        (5, ID_OFFSET + 3, "DELETE", None, None, {}),
    ]
]
_SUMMARIES = [
    {"npi": 0, "bene_count": 0, "beneficiary_average_risk_score": float("nan")},
    {"npi": 12, "total_claim_count": 5, "total_drug_cost": 0.2},
    *(
        {
            "npi": npi,
            "total_claim_count": 10,
            "opioid_claim_count": 1,
            "specialty_description": "",
        }
        for npi in (20, 21, 22)
    ),
]
_PAYMENT_HEADER = ",".join(layouts.PAYMENTS_CSV.required_headers)
_SUMMARY_HEADER = ",".join(layouts.SUMMARY_CSV.required_headers)
_CSV_RECORDS = [
    ("Claims", "npi", "1"),
    ("exclusions", 'NPI,"EXCLTYPE', "1,a"),
    ("exclusions", "npi,EXCLTYPE", "1,a"),
    ("exclusions", 'EXCLTYPE,"a,""b",NPI,NPI', ',"x\ny",5,junk'),
    *(
        ("exclusions", "NPI,EXCLTYPE", text)
        for text in [
            *(
                '5,"a',
                '5,a"b',
                '5,"a"b',
                '5, "a"',
                "5,a\n",
                "5,a\r",
                "5",
                "5,a,",
                "",
                ",",
            ),
            *(
                '"5",""""',
                '5,"a\\"',
                '5,"NA"',
                '5," NA"',
                '"5\n",a',
                "05,é",
                "-0,a",
                "+5,a",
            ),
            *(
                "5.0,a",
                "1e3,a",
                "٥,a",
                " 5,a",
                "9223372036854775807,a",
                "9223372036854775808,a",
            ),
        ]
    ),
    *(
        ("payments", _PAYMENT_HEADER, f'"","a,""b""",N/A,null,{amount}')
        for amount in [
            "1.",
            ".5",
            "1.234",
            "-0.1",
            "NaN",
            "9999999999999999.99",
            "1" + "0" * 16,
        ]
    ),
    *(
        ("summary", _SUMMARY_HEADER, "1," * 11 + risk)
        for risk in ["0.123456", "9" * 400, "inf"]
    ),
]

_EDGE_CASE_ROWS = {
    layouts.CLAIMS: _CLAIM_LINES,
    layouts.NEW_CLAIMS: [
        {**row, "submitted_at": (NEW_YEARS_EVE, MARCH_FIRST, None)[row["line_no"] % 3]}
        for row in _CLAIM_LINES * 2
    ],
    layouts.PAYMENTS: _PAYMENTS,
    layouts.NEW_PAYMENTS: _PAYMENTS * 2,
    layouts.EXCLUSIONS: _EXCLUSIONS,
    layouts.EXCLUSION_UPDATES: _EXCLUSION_UPDATES,
    layouts.PAYMENT_CHANGES: _PAYMENT_CHANGES,
    layouts.PROVIDER_SUMMARY: _SUMMARIES,
    layouts.NEW_SUMMARY: _SUMMARIES,
    layouts.CSV_RECORDS: [
        dict(
            record_no=ID_OFFSET + i,
            feed=feed,
            file_name="odd.csv",
            header_text=header,
            record_text=text,
        )
        for i, (feed, header, text) in enumerate(_CSV_RECORDS)
    ],
}
ALL_LAYOUTS = tuple(_EDGE_CASE_ROWS)


def write_edge_case_copy(data_dir: Path, output_dir: Path) -> None:
    """Copy every table, appending the edge-case rows and reversing the row order."""
    for layout, rows in _EDGE_CASE_ROWS.items():
        file_name = f"{layout.name}.parquet"
        tables = [pq.read_table(data_dir / file_name), make_source_table(layout, rows)]
        pq.write_table(
            pa.concat_tables(tables, promote_options="default")[::-1],
            output_dir / file_name,
        )


def write_emptied_copy(
    data_dir: Path, output_dir: Path, empty_layouts: tuple[layouts.Layout, ...]
) -> None:
    """Copy every table, keeping only the schema for those in ``empty_layouts``."""
    for layout in ALL_LAYOUTS:
        table = pq.read_table(data_dir / f"{layout.name}.parquet")
        pq.write_table(
            table[:0] if layout in empty_layouts else table,
            output_dir / f"{layout.name}.parquet",
        )
