"""Test the compression-based classifier on held-out labels, and its training data sampling."""

import zlib

import pytest

from stafflake.llm import quality, queries
from stafflake.llm.training import SampleBound, sample_by_label
from tests.llm.support import (
    documents,
    make_labels_df,
    random_words,
    read_stored_rows,
    text_of,
)
from tests.support import row_multiset


def junk(seed, count):
    """Return deliberately corrupted text."""
    return "!! ".join(random_words(seed, count)).upper()


def test_predicts_held_out_labels(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_dir, "labels")
    }
    scores = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_full_text_and_keeps_high_quality_rows_unchanged(spark):
    training_rows = [
        (n, (text_of if n % 2 else junk)(n, 20 + 5 * n)) for n in range(60)
    ]
    labels = [*((n, n % 2) for n in range(60)), (None, 1), (1, None), (999, 0)]
    model = quality.fit_quality_model(
        documents(spark, training_rows), make_labels_df(spark, labels)
    )
    high_quality_rows = [(1, text_of(99, 200_000)), *[(None, text_of(98, 50))] * 2]
    docs_df = documents(
        spark, [*high_quality_rows, (2, text_of(97, 2000) + junk(96, 50_000))]
    )
    assert row_multiset(quality.filter_by_score(docs_df, model)) == row_multiset(
        documents(spark, high_quality_rows)
    )
    (empty_text_row,) = row_multiset(
        quality.score_quality(documents(spark, [(1, None), (2, "")]), model), "score"
    )
    assert 0 <= empty_text_row[0] <= 1


@pytest.mark.parametrize(
    ("marks", "scores"), [([], [0.5, 0.5]), ([(1, 1)], [2 / 3, 2 / 3])]
)
def test_scores_are_constant_when_a_class_is_missing(spark, marks, scores):
    model = quality.fit_quality_model(
        documents(spark, [(1, "a")]), make_labels_df(spark, marks)
    )
    assert model.scores([b"a", b""]) == pytest.approx(scores)
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_sample_respects_bounds_and_contains_distinct_untruncated_texts(spark):
    rows = [(n, text_of(n // 4, 10)) for n in range(200)] + [
        (200, None),
        (201, "x" * 9999),
    ]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(202)])
    bounds = {
        0: SampleBound(rows=5, text_bytes=9999),
        1: SampleBound(rows=999, text_bytes=800),
    }
    sample = sample_by_label(documents(spark, rows), labels_df, bounds)
    assert 0 < len(sample[0]) <= 5
    assert 700 < len("".join(sample[1]).encode()) <= 800
    assert len(set(sample[1]) & {text for _, text in rows}) == len(sample[1])
