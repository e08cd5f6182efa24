"""Compare closed syncmer fingerprints with a reference implementation."""

import pytest
import xxhash
from pyspark.sql import functions as F

from stafflake.llm import fingerprints
from stafflake.llm.fingerprints import Syncmers
from tests.llm.support import documents, random_words, uses_python_udf, text_of


def closed_syncmers(units, k, s):
    """Return the start positions of the closed syncmers in ``units``.

    Each hash is seeded with the previous one to match how Spark hashes multiple values.
    """
    unit_hashes = [
        xxhash.xxh64_intdigest(unit.encode(), 42).to_bytes(8, "little")
        for unit in units
    ]
    smer_hashes = []
    for start in range(len(units) - s + 1):
        seed = 42
        for value in unit_hashes[start : start + s]:
            seed = xxhash.xxh64_intdigest(value, seed)
        smer_hashes.append(seed ^ 1 << 63)
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(units) - k + 1)
    )
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize("scheme", [Syncmers(), Syncmers(12, 5, "character")])
def test_anchors_match_closed_syncmers_of_full_text(spark, scheme):
    texts = [
        *(text_of(size, size) for size in range(20)),
        "a " * 30,
        "😀漢" * 9,
        text_of(1, 30_000),
    ]
    result_df = fingerprints.fingerprint_documents(
        documents(spark, list(enumerate(texts))), scheme
    )
    assert not uses_python_udf(result_df)
    for doc_id, positions in result_df.select("doc_id", "anchors.position").collect():
        units = texts[doc_id].split() if scheme.unit == "word" else list(texts[doc_id])
        assert positions == (closed_syncmers(units, scheme.k, scheme.s) or [0])


def test_equal_texts_get_equal_fingerprints_and_no_rows_are_dropped(spark):
    text = text_of(1, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (None, text),
        (5, "a"),
        (6, "b"),
    ]
    result_df = fingerprints.fingerprint_documents(documents(spark, rows))
    actual = [row.fingerprint for row in result_df.collect()]
    assert [actual.index(fingerprint) for fingerprint in actual] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
        7,
    ]
    assert all(fingerprint and len(fingerprint) % 8 == 0 for fingerprint in actual)
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []


def test_passage_anchors_are_context_independent(spark):
    passage = random_words(1, 200)
    contexts = (
        random_words(2, 10) + passage,
        random_words(3, 47) + passage + random_words(4, 9),
        random_words(5, 99),
    )
    columns = (Syncmers().anchors(F.lit(" ".join(words))) for words in contexts)
    anchors_df = spark.range(1).select(*columns).toDF("one", "other", "unrelated")
    base_col, *other_cols = (anchors_df[name] for name in anchors_df.columns)
    anchor_sets = [fingerprints.anchor_set(col) for col in (base_col, *other_cols)]
    (
        self_similarity,
        related_similarity,
        unrelated_similarity,
        shift,
        unrelated_shift,
    ) = anchors_df.select(
        *(fingerprints.jaccard_similarity(anchor_sets[0], col) for col in anchor_sets),
        *(fingerprints.find_best_shift(base_col, col) for col in other_cols),
    ).first()
    assert (self_similarity, unrelated_similarity, unrelated_shift) == (1, 0, None)
    assert 0.6 < related_similarity < 0.85
    assert (shift.shift, shift.anchors) == (37, len(closed_syncmers(passage, 8, 2)))


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(ValueError, match="s < k"):
        Syncmers(k=3, s=3)
