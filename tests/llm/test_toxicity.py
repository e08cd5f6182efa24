"""Test the CRF against brute force and toxicity scoring on held-out labels. Insults are synthetic."""

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest

from stafflake.llm import crf, queries, toxicity
from stafflake.llm.toxicity import LabelledExample
from tests.llm.support import (
    documents,
    make_labels_df,
    random_words,
    read_stored_rows,
    text_of,
)

INSULTS = ["grobnik", "zurgle", "flemp"]


@pytest.fixture(scope="module")
def model():
    rng, toxic_texts = random.Random(1), []
    for seed in range(60):
        words = random_words(seed, 40)
        for insult in rng.sample(INSULTS, 2):
            words.insert(rng.randrange(40), insult)
        toxic_texts.append(" ".join(words))
    near_duplicates = [f"{toxic_texts[0]} harmless rarity {i}" for i in range(30)]
    return toxicity.fit_to_texts(
        toxic_texts + near_duplicates, [text_of(seed, 40) for seed in range(100, 500)]
    )


def test_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=9) * 2
    transitions = rng.normal(size=2)
    is_start = np.isin(np.arange(9), [0, 4, 5])
    expected = np.zeros((2, 2, 9))
    for tags in map(np.array, product((0, 1), repeat=9)):
        prev_tags = np.concatenate([[0], tags[:-1]])
        score = (emissions + transitions[prev_tags * ~is_start]) @ tags
        expected[prev_tags, tags, np.arange(9)] += np.exp(score)
    actual = crf.pair_marginals(emissions, transitions, is_start)
    assert actual == pytest.approx(expected / expected.sum(axis=(0, 1)))


def test_crf_learns_dependency_on_previous_tag():
    cue, neutral = np.uint64([1 << 63, 1 << 62])
    tokens = np.tile([neutral, neutral, neutral, cue, neutral, neutral], 50)
    chain = crf.TokenChain(tokens[None], np.arange(len(tokens)) % 3 == 0)
    tags = np.tile([0, 0, 0, 1, 1, 1], 50)
    assert crf.fit_crf([(chain, tags > 0)]).marginals(chain) == pytest.approx(
        tags, abs=0.05
    )


def test_span_offsets_match_insults_in_every_row(spark, model):
    short_text = "İ😀 Grobnik, flemp! ko zurgle"
    long_text = text_of(7, 200_000) + " zurgle flemp grobnik"
    rows = [
        (1, short_text),
        (1, short_text),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "a harmless rarity"),
    ]
    scored_rows = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    expected_spans = {1: ["Grobnik, flemp", "zurgle"], None: ["zurgle flemp grobnik"]}
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        assert [
            text[span.start : span.end] for span in row.spans
        ] == expected_spans.get(row.doc_id, [])
        assert (row.score >= 0.5) == (row.doc_id in expected_spans)


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    examples = [
        LabelledExample(f"so flemp off {text_of(n, 9)}", True, [(3, 12)])
        for n in range(40)
    ]
    examples += [LabelledExample(f"day off {text_of(n, 9)}", False) for n in range(40)]
    docs_df = documents(spark, [(1, "a day off"), (2, "just flemp off now")])
    scored_rows = sorted(
        toxicity.score_toxicity(docs_df, toxicity.fit_to_examples(examples)).collect()
    )
    assert [[span[:2] for span in row.spans] for row in scored_rows] == [[], [(5, 14)]]


def test_model_fitted_without_toxic_examples_flags_nothing(spark):
    docs_df = documents(spark, [(1, "grobnik")])
    empty_model = toxicity.fit_toxicity(docs_df, make_labels_df(spark, [(1, None)]))
    (row,) = toxicity.score_toxicity(docs_df, empty_model).collect()
    assert row.score < 0.01 and row.spans == []
    assert toxicity.score_toxicity(documents(spark, []), empty_model).collect() == []


@pytest.mark.parametrize(
    ("toxic", "clean"), [(["..."], []), (["a"], []), (["a"], ["a", "?"])]
)
def test_fit_handles_minimal_training_data(toxic, clean):
    assert np.isfinite(toxicity.fit_to_texts(toxic, clean).calibration.intercept)


def test_held_out_recall_meets_threshold_per_class(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
