"""Test that time and memory optimizations in the passage search cause no false negatives."""

import random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from stafflake.llm import chaining, screening, seeds, wavefronts
from stafflake.llm.chaining import Anchor
from stafflake.llm.edit_bounds import EditBounds, AnchorContext
from tests.llm.support import random_words
from tests.support import row_multiset

LIMITS = [(0.2, 50), (0.1, 20), (0.35, 12), (0.0, 10)]


def generate_edited_pairs(count, error_rate, min_words):
    """Yield (words, source, anchors) tuples with edit rates near ``error_rate``.

    Anchors fall both on and off the true alignment path.
    """
    rng = random.Random(11)
    for _ in range(count):
        vocab_size = rng.choice([3, 30, 10**6, 10**6])
        edit_rate = rng.uniform(0, 2 * error_rate + 0.1)
        words, source, anchors = [], [], []
        for i in range(rng.randint(min_words // 2, 8 * min_words)):
            if i % min_words == 0 and rng.random() < 0.3:
                edit_rate = rng.uniform(0, 3 * error_rate)
            anchors.append(
                Anchor(len(words), max(0, len(source) + rng.choice([0, 0, -2])), 1)
            )
            word = rng.randrange(vocab_size)
            words.append(word)
            if rng.random() < edit_rate:
                new_word = rng.randrange(vocab_size)
                source += rng.choice([[], [new_word], [word, new_word]])
            else:
                source.append(word)
        yield words, [*source, 0], rng.sample(anchors, 5)


def make_context_window(doc_id, words, position, margin):
    start = max(0, position - margin)
    window = np.array(words[start : position + 1 + margin], np.uint32)
    return AnchorContext(doc_id, window, np.arange(len(window)) == position - start)


@pytest.mark.parametrize(("error_rate", "least_words"), LIMITS)
def test_edit_bounds_never_reject_valid_alignment(error_rate, least_words):
    bounds = EditBounds(least_words, error_rate)
    outcomes = set()
    for words, source, anchors in generate_edited_pairs(120, error_rate, least_words):
        for anchor in anchors:
            alignment = chaining.align_through_anchor(
                words, source, anchor, error_rate, least_words
            )
            query_context = make_context_window(
                2, words, anchor.start, bounds.margin(False)
            )
            source_context = make_context_window(
                1, source, anchor.source_start, bounds.margin(True)
            )
            is_candidate = bounds.may_repeat(
                [query_context, query_context], [source_context]
            ).all()
            outcomes.add(
                (
                    bool(alignment),
                    is_candidate
                    and bounds.has_words_for(query_context.words, source_context.words),
                )
            )
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


@pytest.mark.parametrize(("error_rate", "least_words"), LIMITS)
def test_batched_wavefronts_match_per_anchor_alignment(error_rate, least_words):
    limits = error_rate, least_words
    for words, source, anchors in generate_edited_pairs(120, *limits):
        expected = [
            bool(chaining.align_through_anchor(words, source, anchor, *limits))
            for anchor in anchors
        ]
        assert (
            wavefronts.may_align(words, source, anchors, *limits).tolist() == expected
        )


def test_keeps_anchor_that_aligns_only_after_many_edits():
    source = list(range(1500))
    words = [
        word + 10**6 * (word % 5 == 1 and word < 1000 or word in (2, 3))
        for word in source
    ]
    assert (
        chaining.align_through_anchor(words, source, Anchor(0, 0, 1), 0.2, 50).edits
        == 202
    )
    assert wavefronts.may_align(words, source, [Anchor(0, 0, 1)], 0.2, 50).all()


@pytest.mark.parametrize("size", [1, 2, 5, 16, 23])
def test_sliding_argmin_selects_leftmost_minimum(size):
    values = np.random.default_rng(1).integers(0, 9, 300)
    expected = np.arange(301 - size) + sliding_window_view(values, size).argmin(axis=1)
    assert seeds._sliding_argmin(values, size).tolist() == expected.tolist()


def test_finds_candidate_pairs_across_chunks_of_hot_key(spark, monkeypatch):
    monkeypatch.setattr(screening, "_PLACES_PER_PIECE", 7)
    rows = [
        {"doc_id": n, "text": " ".join(random_words(n % 30, 80))} for n in range(60)
    ]
    texts_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    occurrences_df = texts_df.selectExpr(
        "-5L AS key",
        "doc_id",
        "0 AS first",
        "4 AS last",
        "60 AS other_first",
        "64 AS other_last",
    )
    query_df = occurrences_df.filter("doc_id >= 20")
    pairs_df = screening.find_candidate_pairs(
        query_df, occurrences_df, texts_df, EditBounds(50, 0.2)
    )
    assert row_multiset(pairs_df) == {(n + 30, n): 1 for n in range(30)}
