"""Per-provider values of the selected (drug, measure) features.

These form a very sparse table with one column per feature. The jobs keep it in long format, with
one row (a *cell*) per non-null value, and pivot it to wide format only for export.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rxscreen.columns import MEASURES
from rxscreen.functions.numeric import log10_plus_one, sample_variance
from rxscreen.operators.drug_selection import feature_name_expr
from rxscreen.operators.joins import join_lookup
from rxscreen.operators.prepare import unpivot_columns
from rxscreen.runtime import create_local_df


def first_claim_per_drug(
    claims: DataFrame, value_cols: Sequence[str] = MEASURES, order_by: str = "line_no"
) -> DataFrame:
    """Deduplicate claims by provider and drug, keeping ``value_cols`` from the first line.

    ``n_dropped`` counts the discarded lines. ``order_by`` must be non-null, and lines that tie
    on it must be exact duplicates.
    """
    lines = claims.filter("npi IS NOT NULL AND drug_name IS NOT NULL")
    n_dropped = (F.count("*") - 1).alias("n_dropped")
    if all(
        isinstance(field.dataType, NumericType)
        for field in lines.select(*value_cols).schema
    ):
        # Numeric columns allow a hash aggregate; a struct would force a sort aggregate.
        first_value_aggs = (F.min_by(name, order_by).alias(name) for name in value_cols)
        grouped = lines.groupBy("npi", "drug_name")
        return grouped.agg(
            F.min(order_by).alias(order_by), *first_value_aggs, n_dropped
        )
    # Strings need a sort aggregate. Grouping by drug first keeps equal names adjacent, so the shuffle
    # compresses well. A single struct carries ``order_by`` once instead of once per column.
    first_line_agg = F.min(
        F.when(F.col(order_by).isNotNull(), F.struct(order_by, *value_cols))
    ).alias("first")
    deduplicated = lines.groupBy("drug_name", "npi").agg(first_line_agg, n_dropped)
    return deduplicated.select("npi", "drug_name", "first.*", "n_dropped")


def filter_selected_lines(claims: DataFrame, selected_features: DataFrame) -> DataFrame:
    """Return the claim lines of selected drugs, with unselected measures set to null."""
    measure_flags = selected_features.groupBy("drug_name").agg(
        *(
            F.expr(f"bool_or(measure = '{measure}') AS wants_{measure}")
            for measure in MEASURES
        )
    )
    lines = claims.select("line_no", "npi", "drug_name", *MEASURES)
    return join_lookup(lines, measure_flags, ["drug_name"], "inner").selectExpr(
        "line_no",
        "npi",
        "drug_name",
        *(f"IF(wants_{measure}, {measure}, NULL) AS {measure}" for measure in MEASURES),
    )


def first_lines_to_cells(first_lines: DataFrame) -> DataFrame:
    """Unpivot first lines to one (``npi``, ``feature``, ``value``) row per non-null measure."""
    unpivoted = unpivot_columns(first_lines, ["npi", "drug_name"], MEASURES, "measure")
    return unpivoted.select("npi", feature_name_expr(), "value")


def build_drug_cells(
    claims: DataFrame, selected_features: DataFrame, by_provider: bool = False
) -> DataFrame:
    """Build long-format features from each provider's first claim line per selected drug.

    ``by_provider`` repartitions the first lines (at most one per provider and drug) by ``npi``.
    Without it, map-side aggregation is ineffective, and more so as the task count grows.
    """
    first_lines = first_claim_per_drug(filter_selected_lines(claims, selected_features))
    return first_lines_to_cells(
        first_lines.repartition("npi") if by_provider else first_lines
    )


def drug_row_stats(cells: DataFrame) -> DataFrame:
    """Aggregate cells per provider, pooling all measures (dollars, claims and days).

    ``drug_sum`` and ``drug_mean`` are ``log10(1 + x)`` of the sum and the mean, or null where
    that is undefined; ``drug_variance`` is the unscaled sample variance. Providers without
    cells are omitted.
    """
    # Sum in whole cents so the result is exact and independent of row order.
    total = F.sum(F.rint(F.col("value") * 100)) / 100
    return cells.groupBy("npi").agg(
        F.count("*").alias("n_features"),
        log10_plus_one(total).alias("drug_sum"),
        log10_plus_one(total / F.count("*")).alias("drug_mean"),
        sample_variance(F.col("value")).alias("drug_variance"),
    )


def join_drug_features(providers: DataFrame, cells: DataFrame) -> DataFrame:
    """Left join :func:`drug_row_stats`, filling null ``n_features`` and ``drug_sum`` with 0."""
    joined = providers.join(drug_row_stats(cells), "npi", "left")
    return joined.fillna(0, ["n_features", "drug_sum"])


def get_feature_names(selected_features: DataFrame) -> list[str]:
    """Return the sorted names of the selected features, for use as table columns."""
    return sorted(row.feature for row in selected_features.select("feature").collect())


def pivot_drug_features(
    providers: DataFrame, cells: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Pivot cells to ``npi`` plus one column per feature, for every row of ``providers``.

    Drug names may contain any character or differ only in case, so columns get sanitized, indexed
    names. The original name is stored in each column's ``feature`` metadata.
    """
    indexed_cells = _join_feature_index(cells, features, "feature")
    sorted_cells_agg = F.expr("sort_array(collect_list(struct(index, value))) AS cells")
    # Pad missing indices with nulls so values can be read by position instead of searched for.
    padding_expr = "array_repeat(DOUBLE(NULL), cell.index - coalesce(get(cells, i - 1).index, -1) - 1)"
    values_expr = f"flatten(transform(cells, (cell, i) -> array_append({padding_expr}, cell.value))) AS values"
    provider_arrays = (
        indexed_cells.groupBy("npi")
        .agg(sorted_cells_agg)
        .selectExpr("npi", values_expr)
    )
    feature_cols = (
        F.expr(f"get(values, {index})").alias(
            _safe_column_name(index, name), metadata={"feature": name}
        )
        for index, name in enumerate(features)
    )
    return (
        providers.select("npi")
        .join(provider_arrays, "npi", "left")
        .select("npi", *feature_cols)
    )


def get_wide_column_mapping(wide_df: DataFrame) -> dict[str, str]:
    """Map each drug column of a wide table to its original feature name."""
    return {
        f.name: f.metadata["feature"] for f in wide_df.schema if "feature" in f.metadata
    }


def wide_to_cells(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table to one (``npi``, ``feature``, ``value``) row per non-null cell."""
    column_mapping = get_wide_column_mapping(wide_df)
    values_expr = f"CAST(array({', '.join(column_mapping)}) AS array<double>)"
    cells = wide_df.selectExpr("npi", f"posexplode({values_expr}) AS (index, value)")
    named_cells = _join_feature_index(
        cells.filter("value IS NOT NULL"), column_mapping.values(), "index"
    )
    return named_cells.select("npi", "feature", "value")


def _join_feature_index(
    cells: DataFrame, features: Iterable[str], join_key: str
) -> DataFrame:
    feature_index = create_local_df(
        cells.sparkSession, enumerate(features), "index int, feature string"
    )
    return join_lookup(cells, feature_index, [join_key], "inner", costly_facts=True)


def _safe_column_name(index: int, feature: str) -> str:
    return f"f{index:04d}_{re.sub(r'[^a-z0-9]+', '_', feature.lower())}"
