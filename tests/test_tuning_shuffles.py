"""Check that steps repeated for each grid search fit avoid extra shuffles. All data is synthetic."""

from pyspark.sql import functions as F

from rxscreen.columns import COST, MEASURES
from rxscreen.models.scaling import TrainingExamples
from rxscreen.operators.drug_features import build_drug_cells
from tests.builders import get_physical_plan
from tests.comparison import assert_tables_equal


def test_multi_partition_training_vectors_require_no_shuffle(spark):
    df = spark.range(0, 400, 1, 6).selectExpr(
        "id AS npi", "INT(id < 40) AS is_fraud", "id AS x"
    )
    vectors_df = TrainingExamples.from_rows(df, ["x"]).vectors(100, 100)
    assert "Exchange" not in get_physical_plan(vectors_df)
    assert (vectors_df.rdd.getNumPartitions(), vectors_df.count()) == (4, 400)


def test_drug_cells_can_be_partitioned_by_provider(spark, as_if_large):
    measure_exprs = (f"id AS {name}" for name in MEASURES)
    claims_df = spark.range(600).selectExpr(
        "id AS line_no",
        "id % 20 AS npi",
        "STRING(id % 23) AS drug_name",
        *measure_exprs,
    )
    selected_df = spark.range(21).selectExpr(
        "STRING(id) AS drug_name", f"'{COST}' AS measure"
    )
    cells_df = build_drug_cells(claims_df, selected_df, by_provider=True)
    assert len(set(cells_df.select("npi", F.spark_partition_id()).collect())) == 20
    assert_tables_equal(cells_df, build_drug_cells(claims_df, selected_df))
