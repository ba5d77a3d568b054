"""Test array views of text columns against a Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxscreen.llm.frames import sum_over_partitions
from rxscreen.llm.texts import TextBuffer, WordSpans, to_code_points, iter_text_slices
from tests.llm.corpus import split_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aB é\n\t\x00🙂", max_size=30), max_size=6
)


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_word_spans_match_reference_and_hash_consistently(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    spans = WordSpans.of(TextBuffer.of(column).lowered())
    expected = [split_words(t, True) for t in texts]
    words = [word.decode() for word in spans.to_arrow().to_pylist()]
    assert words == sum(expected, [])
    assert np.diff(spans.offsets).tolist() == list(map(len, expected))
    hashes = spans.hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_code_points_and_slices_reconstruct_input(texts):
    column = pa.array(texts, pa.string())
    code_points, offsets = to_code_points(column)
    decoded = [
        "".join(map(chr, code_points[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert decoded == [text or "" for text in texts]
    assert (
        sum((texts[row_slice] for row_slice in iter_text_slices(column, 20)), [])
        == texts
    )


def test_sums_arrays_across_partitions(spark):
    def count_rows(batches):
        return sum(map(len, batches)) * np.arange(2500)

    total = sum_over_partitions(spark.range(0, 7, numPartitions=9), count_rows, 2500)
    assert total.tolist() == (7 * np.arange(2500)).tolist()
