"""Test the task and row counts of one boosting round. All rows are synthetic."""

import pytest

from rxscreen.models import tree_growth
from rxscreen.models.scaling import TrainingExamples
from rxscreen.models.trees import fit_gbt

N_ROWS = 150_000


@pytest.fixture(scope="module")
def passes(spark):
    """Fit one tree and return the task count and aggregated row count of each histogram pass."""
    train_df = spark.range(N_ROWS).selectExpr(
        "id AS npi",
        "id % 1000 AS x",
        "INT(pmod(hash(id), 1000) < id % 1000) AS is_fraud",
    )
    original_histograms = tree_growth._residual_histograms
    pass_stats = []

    def histograms_spy(blocks, *args):
        histograms = original_histograms(blocks, *args)
        pass_stats.append((blocks.getNumPartitions(), histograms[:, 0, 0].sum()))
        return histograms

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree_growth, "_residual_histograms", histograms_spy)
        fit_gbt(TrainingExamples.from_rows(train_df, ["x"]), n_trees=1, max_depth=4)
    return pass_stats


def test_small_partitions_are_coalesced(passes):
    assert [n_tasks for n_tasks, _ in passes] == [1, 1, 1, 1]


def test_later_passes_aggregate_only_smaller_child_nodes(passes):
    root_count, *child_counts = (n_rows for _, n_rows in passes)
    assert root_count == N_ROWS and max(child_counts) <= N_ROWS / 2
