"""Fact-to-lookup joins that broadcast small lookups and salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.functions.keys import quoted, unique_column_name
from rxscreen.runtime import materialize, task_count

# Spark's broadcast threshold applies to compressed file sizes. Uncompressed data is larger by
# roughly this factor, so the limit for a measured (uncompressed) lookup is 60 MB by default.
COMPRESSION_RATIO = 6

# Hot keys are the most frequent keys in a sample. Any other key accounts for less than 0.1% of
# the rows, or for fewer than about 1,000 rows.
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1000
MIN_SAMPLED_ROWS = 10


class Lookup(NamedTuple):
    """A size-checked lookup DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    fits: bool

    @classmethod
    def of(cls, df: DataFrame | Lookup) -> Lookup:
        """Hold ``df`` against ``spark.sql.autoBroadcastJoinThreshold``.

        The optimizer's estimate is far too high after a join or an aggregation. So unless it
        is small, the rows are written out uncompressed and their real size decides.
        """
        if isinstance(df, Lookup):
            return df
        threshold = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        if threshold < 0:
            return cls(df, False)
        if _estimated_bytes(df) <= threshold:
            return cls(df, True)
        materialized = materialize(df, compressed=False)
        return cls(
            materialized,
            _estimated_bytes(materialized) <= threshold * COMPRESSION_RATIO,
        )

    def select(self, *columns: str) -> Lookup:
        """Select a subset of columns without repeating the size check."""
        return Lookup(self.rows.select(*columns), self.fits)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "left",
    *,
    unique_facts: bool = False,
    costly_facts: bool = False,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` as a left, inner, left semi or left anti join.

    The lookup is broadcast only if it passes the size check in :meth:`Lookup.of`. Otherwise both
    sides are shuffled, and hot keys in ``facts`` are salted to spread their rows across tasks.

    Set ``unique_facts`` when ``facts`` has no hot keys, to skip the sampling pass that detects them.
    Set ``costly_facts`` to materialize ``facts`` before that pass instead of computing it twice.
    The result has the columns of ``facts``, followed by the remaining columns of ``lookup``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type {how!r}")
    keys, fact_cols = list(keys), facts.columns
    lookup, can_broadcast = Lookup.of(lookup)
    if can_broadcast:
        joined = facts.join(F.broadcast(lookup), keys, how)
    elif unique_facts:
        joined = facts.join(lookup, keys, how)
    else:
        joined = _salted_join(
            materialize(facts) if costly_facts else facts, lookup, keys, how
        )
    lookup_cols = [name for name in joined.columns if name not in fact_cols]
    return joined.selectExpr(*map(quoted, fact_cols + lookup_cols))


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for every salt.

    A fact row's salt comes from its source partition id. This spreads even identical rows and,
    unlike a random salt, is deterministic across task retries. The choice of hot keys affects
    only partitioning, never the join result.
    """
    key_types = dict(facts.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'CAST({quoted(k)} AS {key_types[k]})' for k in keys)})"
    )
    sampled_counts = (
        facts.select(keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(F.expr(key_hash))
        .count()
    )
    frequent_keys = sampled_counts.filter(F.col("count") >= MIN_SAMPLED_ROWS)
    hot_key_hashes = [
        row[0] for row in frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_key_hashes:
        return facts.join(lookup, keys, how)
    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_key_hashes)})"
    n_salts = task_count(facts.sparkSession)
    fact_salt = F.expr(f"IF({is_hot}, pmod(spark_partition_id(), {n_salts}), 0)")
    lookup_salts = F.expr(f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))")
    salt_col = unique_column_name(facts, "_salt")
    return (
        facts.withColumn(salt_col, fact_salt)
        .join(lookup.withColumn(salt_col, lookup_salts), [*keys, salt_col], how)
        .drop(salt_col)
    )
