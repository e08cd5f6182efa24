"""Compare BPE tree concatenation with whole-text encoding by the tokenizers library."""

import hashlib
import os
import pickle
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from stafflake.llm import bpe, queries
from tests.llm.support import documents, read_stored_rows, text_of
from tests.support import row_multiset

TOKENIZER_FILES = [queries.TOKENIZER_FILE, "byte_bpe_50k.json"]
# Edge cases for naive splitting: special tokens, contractions, combining marks and long runs.
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'ll",
        "'",
        "12345",
        "!?",
        "\x01",
    ),
    *(" ", "  ", "\n", "\xa0", "\x1c", "\x85", "\0", "ΟΔΟΣ", "İ", "😀", "漢字", "각"),
    *("é", "e" + "̖" * 90 + "́", "a" * 150, "ab" * 90, " " * 140, "." * 99, "the"),
]


def load_reference_tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_concatenating_random_splits_matches_whole_text_encoding(file):
    codec = bpe.Codec(file)
    tokenizer = load_reference_tokenizer(file)
    rng = random.Random(1)
    for seed in range(120):
        words = text_of(seed, 40)
        text = "".join(
            rng.choices([*TEXT_FRAGMENTS, words, words.replace(" ", "")], k=14)
        )
        offsets = sorted(rng.sample(range(1, len(text)), 5))
        chunks = [
            text[start:end] for start, end in zip([0, *offsets], [*offsets, None])
        ]
        merged_text, ids = codec.concatenate(list(zip(chunks, codec.encode(chunks))))
        assert (merged_text, tuple(ids)) == (text, round_trip(tokenizer, text)[0])


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)
    codec = bpe.Codec(TOKENIZER_FILES[0])
    tokenizer = load_reference_tokenizer(TOKENIZER_FILES[0])
    for text in [text_of(seed % 3, 50) for seed in range(6)]:
        assert tuple(codec.encode([text])[0]) == round_trip(tokenizer, text)[0]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_every_row_is_encoded_and_decoded(spark, file):
    long_text = text_of(1, 20_000)
    unspaced_text = "😀".join(text_of(2, 3000).split())
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, unspaced_text),
        (None, long_text),
    ]
    rows += [(4, "".join(TEXT_FRAGMENTS)), (5, " " * 9000), (6, "short"), (6, "short")]
    codec = bpe.Codec(file)
    tokenizer = load_reference_tokenizer(file)
    expected = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows]
    encoded_df = bpe.encode_documents(
        documents(spark, rows), codec, leaf_chars=4000, decoded=True
    )
    actual = encoded_df.collect()
    assert Counter((row[0], tuple(row[1]), row[2]) for row in actual) == Counter(
        expected
    )

    token_ids_df = spark.createDataFrame(
        [*actual, (7, None, None)], encoded_df.schema
    ).coalesce(1)
    expected_texts = Counter(
        [*((doc_id, text) for doc_id, _, text in expected), (7, "")]
    )
    assert row_multiset(bpe.decode_documents(token_ids_df, codec)) == expected_texts


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode_documents(
            documents(spark, []), bpe.Codec(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_query_digests_match_reference_tokenizer(spark, small_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = load_reference_tokenizer(TOKENIZER_FILES[0])
    expected = Counter()
    for doc in read_stored_rows(small_dir, "documents"):
        ids, text = round_trip(tokenizer, doc["text"])
        expected[
            doc["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(text)
        ] += 1
    assert row_multiset(queries.token_round_trip(spark, small_dir)) == expected


def test_unpickled_codecs_are_cached_per_tokenizer_file():
    pickled = [pickle.dumps(bpe.Codec(file)) for file in TOKENIZER_FILES]
    assert pickle.loads(pickled[0]) is pickle.loads(pickled[0])
    for file, codec in zip(TOKENIZER_FILES, map(pickle.loads, pickled), strict=True):
        assert (
            tuple(codec.encode(["Two words"])[0])
            == round_trip(load_reference_tokenizer(file), "Two words")[0]
        )
