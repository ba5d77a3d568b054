"""Helpers for column names and for provider, recipient and date keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, VALID = "train", "valid"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all of the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def has_npi(npi_col: str = "npi") -> Column:
    """Check whether an exclusion has an NPI. The exclusion list uses 0 for a missing NPI."""
    return F.col(npi_col).isNotNull() & (F.col(npi_col) != 0)


def assign_split(key: Column, valid_share: float = 0.3, seed: int = 42) -> Column:
    """Assign about ``valid_share`` of all keys to ``'valid'`` and the rest to ``'train'``.

    The split is a deterministic hash of the key, so every job can recompute it without a join,
    and neither partitioning nor task retries can change a provider's assignment.
    """
    if not 0 <= valid_share < 1:
        raise ValueError(
            f"valid_share must be at least 0 and below 1, not {valid_share}"
        )
    cutoff = f"{min(math.ceil(valid_share * 16**8), 16**8 - 1):08x}"
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.when(F.substring(digest, 1, 8) < cutoff, VALID).otherwise(TRAIN)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = f"unix_micros({quoted(timestamp_col)})"
    micros_per_day = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(INT(({micros} - pmod({micros}, {micros_per_day})) DIV {micros_per_day}))"
    )
