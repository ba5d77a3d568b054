"""Language identification that labels the spans of mixed-language text.

A *word* here is a run of letters in one script. Its candidate languages are those that use its
script in the training data, and each candidate scores it by character trigram frequencies. Viterbi
decoding then finds the best labelling of a text's words, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxscreen.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    run_start_mask,
)
from rxscreen.llm.frames import add_text_columns, sum_over_partitions, sanitize_text
from rxscreen.llm.texts import to_code_points, split_batches, iter_text_slices

UNDETERMINED_LANGUAGE = "und"

# Unicode ranges of the main scripts. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
N_SCRIPTS = len(SCRIPT_RANGES) + 2
# No code point at or above this limit is a letter.
CODE_POINT_LIMIT = 0x34000
# Minimum fraction of a language's letters that must be in a script for it to use that script.
MIN_SCRIPT_SHARE = 0.02

TRIGRAM_BITS = 16
MAX_LANGUAGES = 256
SWITCH_PENALTY = 20.0
# Viterbi is vectorized across a batch of texts. This caps batch bytes times number of languages.
BATCH_CELLS = 1 << 25

RESULT_SCHEMA = (
    "lang_pred string, score double, "
    "language_spans array<struct<start: int, end: int, lang: string>>"
)


class CodePointTable(NamedTuple):
    """Lookup tables from code point to script id (0 for non-letters) and lowercase code point."""

    scripts: np.ndarray
    lowered: np.ndarray

    @classmethod
    def of_unicode(cls) -> CodePointTable:
        """Build the tables for the running interpreter's Unicode version."""
        scripts = np.full(CODE_POINT_LIMIT + 1, N_SCRIPTS - 1, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in blocks:
                scripts[first : last + 1] = script_id
        characters = map(chr, range(CODE_POINT_LIMIT + 1))
        lowered = np.array(
            [ord(c.lower()[0]) if c.isalpha() else 0 for c in characters], np.uint32
        )
        return cls(scripts * (lowered > 0), lowered)


class WordTrigrams(NamedTuple):
    """The words in a batch of texts, with their per-text character positions and trigram hashes."""

    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    words_per_text: np.ndarray
    trigrams: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, code_point_table: CodePointTable) -> WordTrigrams:
        """Extract words and one trigram centred on each letter, treating non-letters as blanks."""
        code_points, offsets = to_code_points(column)
        code_points = np.minimum(code_points, CODE_POINT_LIMIT, dtype=np.intp)
        scripts = code_point_table.scripts.take(code_points)
        letters = code_point_table.lowered.take(code_points)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        is_run_start = run_start_mask(scripts)
        is_run_start[text_starts] = True
        run_starts = np.flatnonzero(is_run_start)
        is_word = scripts[run_starts] > 0
        starts = run_starts[is_word]
        lengths = np.diff(run_starts, append=len(code_points))[is_word]

        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[text_starts], next_letters[text_starts - 1] = 0, 0
        hashes = np.zeros_like(letters)
        for chars in (prev_letters, letters, next_letters):
            hashes = (hashes + chars) * np.uint32(0x9E3779B1)
        trigrams = (hashes[scripts > 0] >> (32 - TRIGRAM_BITS)).astype(np.intp)
        word_counts = np.diff(np.searchsorted(starts, offsets))
        relative_starts = starts - np.repeat(offsets[:-1], word_counts)
        return cls(
            relative_starts.astype(np.int32),
            lengths,
            scripts[starts],
            word_counts,
            trigrams,
        )


class LanguageProfiles(NamedTuple):
    """Trigram log-frequencies and script usage, one row per language, most frequent first."""

    languages: list[str]
    log_shares: np.ndarray
    uses_script: np.ndarray
    alphabet: CodePointTable

    def word_scores(self, words: WordTrigrams) -> np.ndarray:
        """Return a score matrix of shape ``(n_languages, n_words)``.

        A language scores ``-inf`` if it does not use the word's script. A word in an unknown
        script scores 0 for every language.
        """
        is_known = self.uses_script.any(axis=0)[words.scripts]
        scores = np.zeros((len(self.languages), len(is_known)), np.float32)
        scores += np.where(is_known, -np.inf, 0)
        is_script_present = np.bincount(words.scripts, minlength=N_SCRIPTS) > 0
        trigram_offsets = lengths_to_offsets(words.lengths)[:-1]
        for lang_id in np.flatnonzero(
            (self.uses_script & is_script_present).any(axis=1)
        ):
            log_probs = np.add.reduceat(
                self.log_shares[lang_id].take(words.trigrams), trigram_offsets
            )
            np.copyto(
                scores[lang_id],
                log_probs,
                where=self.uses_script[lang_id][words.scripts],
            )
        return scores


def fit_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit trigram and script profiles on the full text of every row with a non-null ``lang``.

    The profiles are serialized into task closures, so more than ``MAX_LANGUAGES`` distinct values
    raise ``ValueError``. If no row is labelled, the only language is ``und``.
    """
    labelled_df = docs.dropna(subset="lang").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)] or [
        UNDETERMINED_LANGUAGE
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language code?"
        )
    code_point_table = CodePointTable.of_unicode()
    n_trigrams = 1 << TRIGRAM_BITS
    n_features = n_trigrams + N_SCRIPTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(languages) * n_features, np.int64)
        for batch in split_batches(batches):
            words = WordTrigrams.of(batch["text"], code_point_table)
            rows = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            rows = np.repeat(rows * n_features, words.words_per_text)
            np.add.at(counts, np.repeat(rows, words.lengths) + words.trigrams, 1)
            np.add.at(counts, rows + n_trigrams + words.scripts, words.lengths)
        return counts

    counts = sum_over_partitions(
        labelled_df, count_features, len(languages) * n_features
    ).reshape(-1, n_features)
    trigram_counts = counts[:, :n_trigrams]
    script_counts = counts[:, n_trigrams:]
    n_letters = np.maximum(script_counts.sum(axis=1, keepdims=True), 1)
    # Smooth after normalizing so the unseen-trigram penalty is independent of training set size.
    log_freqs = np.log(trigram_counts / n_letters + 0.1 / n_trigrams).astype(np.float32)
    uses_script = script_counts / n_letters >= MIN_SCRIPT_SHARE
    return LanguageProfiles(languages, log_freqs, uses_script, code_point_table)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict the language of every word in each text, and add these columns:

    - ``language_spans``: single-language spans, as ``start``, ``end`` (in characters), ``lang``
    - ``lang_pred``: the language with the most letters; ties go to the more frequent language
    - ``score``: the fraction of all letters in that language, each span weighted by its confidence

    A text that is null or has no letters is ``und``, with score 0 and no spans. Words in a script
    that no language uses are merged into the surrounding span and count towards no language; a text
    with only such words gets the most frequent language and score 0. Rows are scored independently.
    See :mod:`rxscreen.llm` for the handling of long texts, empty tables and other columns.
    """
    lang_names = pa.array([*profiles.languages, UNDETERMINED_LANGUAGE])

    def identify_batch(texts: pa.Array) -> pa.StructArray:
        chunks = []
        for rows in iter_text_slices(texts):
            words = WordTrigrams.of(texts[rows], profiles.alphabet)
            chunks.append((*words[:4], profiles.word_scores(words)))
        starts, lengths, scripts, word_counts, scores = (
            np.concatenate(p, axis=-1) for p in zip(*chunks)
        )
        offsets = lengths_to_offsets(word_counts)
        first_word, lang_ids = viterbi_spans(scores, offsets, switch_penalty)
        row_ids = offsets_to_row_ids(offsets)[first_word]
        last_word = np.append(first_word, offsets[-1])[1:] - 1

        span_scores = np.add.reduceat(scores, first_word, axis=1, dtype=float)
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
        span_letters = np.add.reduceat(
            lengths * profiles.uses_script.any(axis=0)[scripts], first_word
        )
        letter_counts, weighted_counts = np.zeros(
            (2, len(texts), len(profiles.languages))
        )
        np.add.at(letter_counts, (row_ids, lang_ids), span_letters)
        np.add.at(weighted_counts, (row_ids, lang_ids), span_letters * confidence)
        top_lang = letter_counts.argmax(axis=1)
        n_letters = np.diff(lengths_to_offsets(lengths)[offsets])
        ends = (starts[last_word] + lengths[last_word]).astype(np.int32)
        spans = to_struct_array(
            start=starts[first_word], end=ends, lang=lang_names.take(lang_ids)
        )
        return to_struct_array(
            lang_pred=lang_names.take(
                np.where(n_letters > 0, top_lang, len(lang_names) - 1)
            ),
            score=weighted_counts[np.arange(len(texts)), top_lang]
            / np.maximum(n_letters, 1),
            language_spans=to_list_array(spans, np.searchsorted(first_word, offsets)),
        )

    return add_text_columns(
        docs,
        identify_batch,
        RESULT_SCHEMA,
        BATCH_CELLS // max(len(profiles.languages), 4),
    )


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and language id of each span on the best paths, in word order.

    Words are packed in time-major order (by position in their text, longest texts first), so that
    each Viterbi step processes all texts as one contiguous slice.
    """
    lengths = np.diff(offsets)
    positions = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_idx = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    # Score of each language's best path to a word, relative to the best path over all languages.
    path_scores = np.empty_like(scores)
    path_scores[:, packed_idx] = scores
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= current.max(axis=0)
        previous = current
    path_scores = path_scores.take(packed_idx, axis=1)

    is_span_start = np.roll(path_scores < -switch_penalty, 1, axis=1) | (positions == 0)
    word_idx = np.arange(len(positions), dtype=np.int32)
    span_start = np.maximum.accumulate(is_span_start * word_idx, axis=1)
    labels = np.full(len(positions), -1)
    last_word = offsets[1:][lengths > 0] - 1
    while len(last_word):
        lang_ids = path_scores[:, last_word].argmax(axis=0)
        first_word = span_start[lang_ids, last_word]
        labels[first_word], last_word = (
            lang_ids,
            first_word[positions[first_word] > 0] - 1,
        )
    first_word = np.flatnonzero(labels >= 0)
    return first_word, labels[first_word]
