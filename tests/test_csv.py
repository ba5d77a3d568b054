"""Tests for reading and writing CSV files. The malformed files are synthetic test data."""

import csv
import io
import random
from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from rxscreen.plans import ingest
from rxscreen.plans.sql import build_equivalent_sql
from rxscreen.runtime import session_settings, create_local_df
from rxscreen.sources import csv_files
from rxscreen.sources.csv_records import accepted, parse_records
from rxscreen.sources.layouts import (
    EXCLUSIONS_CSV,
    PAYMENTS_CSV,
    SUMMARY_CSV,
    MissingColumnError,
)
from rxscreen.sources.store import Store
from tests.comparison import assert_rows_equal, assert_tables_equal, run_sql


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_parses_records_across_quoting_styles_line_endings_and_file_splits(
    spark, tmp_path, as_if_large
):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices('a,"\n\r\\é ', k=rng.randint(1, 6))) for _ in range(900)
    ]
    dialects = [
        {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"},
        {},
        {"quoting": csv.QUOTE_ALL},
    ]
    for file_index, dialect in enumerate(dialects):
        rows = [
            ("NPI", "EXCLTYPE"),
            *list(enumerate(texts))[file_index * 300 : file_index * 300 + 300],
        ]
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(
            row[:: (-1) ** file_index] for row in rows
        )
        bom = "\N{BYTE ORDER MARK}" if file_index == 1 else ""
        _write(tmp_path / f"part {file_index}.csv", bom + buffer.getvalue())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        raw_df = csv_files.read_raw_records(spark, str(tmp_path), "exclusions")
    parsed_rows = sorted(accepted(parse_records(raw_df, EXCLUSIONS_CSV)).collect())
    assert [(row.npi, row.excltype) for row in parsed_rows] == list(enumerate(texts))


def test_long_multiline_record_parses_as_one_row(spark, tmp_path):
    multiline_value = "".join(f"\n{i},looks like a record" for i in range(100, 25_100))
    _write(
        tmp_path / "csv/exclusions/a.csv",
        f'NPI,EXCLTYPE\n1,"{multiline_value}\nend"\n2,plain\n',
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        flags_df = ingest.ingest_exclusions_csv(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_rows_equal(flags_df.select("npi", "n_entries"), [(1, 1), (2, 1)])
    assert Store(spark, tmp_path / "out").read("exclusions_quarantine").isEmpty()


def test_unbalanced_quote_rejects_only_affected_record(spark, tmp_path):
    malformed_csv = '1,"cut\n2,ok\n3,"two\nlines"\n\n4,a"b\nx,ok\n5,"far\n6,ok\n7,ok\n8,away"\n9,"end'
    _write(tmp_path / "csv/exclusions/a.csv", f"NPI,EXCLTYPE\n{malformed_csv}")
    _write(tmp_path / "csv/exclusions/b.csv", 'NPI,TYPE\n10,next file"\n')
    _write(tmp_path / "csv/exclusions/empty.csv", "")
    _write(tmp_path / "csv/other/c.csv", "a\n1\n")

    report_df = ingest.ingest_reject_report(spark, str(tmp_path), str(tmp_path / "out"))
    bad_records = ['1,"cut', '4,a"b', '9,"end']
    assert_rows_equal(
        report_df.select("reason", "record_text"),
        [
            *(("bad_record", text) for text in bad_records),
            ("bad_number", "x,ok"),
            ("missing_column", '10,next file"'),
            ("unknown_feed", "1"),
        ],
    )
    counts_df = Store(spark, tmp_path / "out").read("file_counts")
    assert_rows_equal(
        counts_df.selectExpr("right(file_name, 5)", "n_accepted", "n_rejected"),
        [("a.csv", 3, 4), ("b.csv", 0, 1), ("c.csv", 0, 1)],
    )


def test_csv_files_and_landing_table_produce_same_providers(
    spark, small_data, tmp_path
):
    records = (
        pq.read_table(f"{small_data}/csv_records.parquet")
        .sort_by("record_no")
        .to_pylist()
    )
    records_by_file = groupby(
        records, key=lambda row: (row["feed"], row["file_name"], row["header_text"])
    )
    for (feed, file_name, header), rows in records_by_file:
        lines = [header, *(row["record_text"] for row in rows)]
        _write(tmp_path / "csv" / feed / file_name, "\n".join(lines))

    expected = run_sql(build_equivalent_sql("labelled_providers_from_csv"), small_data)
    assert_tables_equal(
        ingest.labelled_providers_from_csv(spark, str(tmp_path)), expected
    )


def test_summary_ingest_preserves_extra_columns_and_quarantines_rejects(
    spark, tmp_path
):
    header = ",".join(SUMMARY_CSV.required_headers)
    values = ",".join("1" * 12)
    content = f'note,{header},Note\n"a, ""b""",{values},NA\nshort\n'
    _write(tmp_path / "csv/summary/a.csv", content)

    store = Store(spark, tmp_path / "out")
    ingest.ingest_summary_csv(spark, str(tmp_path), store.root)
    assert store.read("provider_summary").first().other_columns == {
        "note": 'a, "b"',
        "Note": None,
    }
    quarantine_df = store.read("summary_quarantine").select("reason", "record_text")
    assert_rows_equal(quarantine_df, [("bad_record", "short")])


def test_scan_csv_selects_columns_by_name(spark, tmp_path):
    header = ",".join(["Note", *reversed(PAYMENTS_CSV.required_headers)])
    _write(tmp_path / "a.csv", f'{header}\n"two\nlines",1.50,NA," A, B","O""X",\n')
    scanned_df = csv_files.scan_csv(spark, str(tmp_path), PAYMENTS_CSV, multi_line=True)
    assert_rows_equal(scanned_df, [(None, 'O"X', " A, B", None, Decimal("1.50"))])
    with pytest.raises(MissingColumnError, match="NPI, EXCLTYPE"):
        csv_files.scan_csv(spark, str(tmp_path), EXCLUSIONS_CSV)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "NA",
        "#a",
        "é",
    ]
    df = create_local_df(
        spark, [(text, i) for i, text in enumerate(texts)], "text string, i int"
    )
    csv_files.write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert_tables_equal(
        csv_files.read_written_csv(spark, str(tmp_path / "out"), df.schema), df
    )

    [csv_path] = (tmp_path / "out").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in texts
        ]
