"""Test that saved models produce the same results when reloaded for later runs."""

import numpy as np
import pytest

from rxscreen.llm import jobs
from rxscreen.llm.language_model import (
    LanguageModel,
    fit_language_model,
    score_documents,
)
from rxscreen.llm.quality_rules import NgramClassifier
from rxscreen.llm.saved_models import load_model, save_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, records


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.quality_scores, jobs.document_languages]
)
def test_saved_model_reproduces_results_without_labels(spark, tiny_data, tmp_path, job):
    crawl = jobs.read_corpus_table(spark, tiny_data, "documents").filter(
        "doc_id % 4 = 0"
    )
    crawl.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    expected = records(
        job(spark, tiny_data, f"{tmp_path}/models").filter("doc_id % 4 = 0")
    )
    actual = records(job(spark, str(tmp_path), f"{tmp_path}/models"))
    assert actual and actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_language_model_round_trip_preserves_counts_and_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(1, 300), generate_text(2, 300)]
    ).coalesce(1)
    fitted = fit_language_model(docs)
    save_model(spark, str(tmp_path), fitted)
    loaded = load_model(spark, str(tmp_path), LanguageModel)
    assert records(loaded.counts, "token") == records(fitted.counts, "token")
    assert records(score_documents(docs, loaded)) == records(
        score_documents(docs, fitted)
    )


def test_load_model_returns_latest_successful_save(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path), NgramClassifier)
    for intercept in (1.0, 2.0):
        save_model(spark, str(tmp_path), NgramClassifier(np.arange(3.0), intercept))
    with pytest.raises(TypeError):
        save_model(spark, str(tmp_path), NgramClassifier(np.zeros(3), object()))
    weights, intercept = load_model(spark, str(tmp_path), NgramClassifier)
    assert (list(weights), intercept) == ([0, 1, 2], 2.0)
