"""Test data builders. All people, places and drugs in the tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rxscreen.columns import NAME_AND_LOCATION_COLUMNS
from rxscreen.sources.layouts import MONEY, Layout

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
}


def make_person(
    first_name: str | None, last_name: str | None, city: str = "AVIL", state: str = "XA"
) -> dict:
    """Build name and location fields to unpack into a row."""
    return dict(zip(NAME_AND_LOCATION_COLUMNS, (first_name, last_name, city, state)))


def make_claim_line(
    line_no, npi, drug=None, cost=None, claims=None, days=None, **extra_fields
) -> dict:
    """Build a claim line. Omitted fields default to null."""
    measures = {
        "total_drug_cost": cost,
        "total_claim_count": claims,
        "total_day_supply": days,
    }
    return {
        "line_no": line_no,
        "npi": npi,
        "drug_name": drug,
        **measures,
        **extra_fields,
    }


def make_payment(record_id, amount, recipient: Mapping, **extra_fields) -> dict:
    """Build a payment record, or a payment change record if change fields are given."""
    return {
        "record_id": record_id,
        "total_payment": amount,
        **recipient,
        **extra_fields,
    }


def make_source_table(layout: Layout, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's headers from rows keyed by canonical column name."""
    rows, columns = list(rows), {}
    for field in layout.fields:
        values = [row.get(field.name) for row in rows]
        if field.data_type == MONEY:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.header] = pa.array(values, _ARROW_TYPES[field.data_type])
    return pa.table(columns)


def make_source_df(
    spark: SparkSession, layout: Layout, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame conformed to the layout, as a job would read it from a source table."""
    return layout.conform(spark.createDataFrame(make_source_table(layout, rows)))


def write_source(path: Path, layout: Layout, rows: Iterable[Mapping]) -> str:
    """Write the rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_source_table(layout, rows), path)
    return str(path)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
