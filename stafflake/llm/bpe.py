"""BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is split into fixed-length leaves, possibly mid-word, which are encoded in separate
tasks. The results are then concatenated up a binary tree. At each boundary a window of text is
re-encoded, doubling in size until its tokens exactly match those on both sides.
"""

import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stafflake.frames import spread
from stafflake.llm.batches import slices
from stafflake.llm.corpus import select_texts

Encoded = tuple[str, np.ndarray]

_INITIAL_WINDOW_CHARS = 64
_MIN_MATCHING_TOKENS = 8
_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 160
_DECODE_BATCH_SIZE = 256
_SEPARATOR = "\x01"
# Letters, digits and punctuation around each kind of ASCII whitespace.
_WHITESPACE_PROBE = " a b  c\td\ne\rf\x0bg\x0ch 1 2 . , 's ' s "


class Codec:
    """Wraps a ``tokenizers`` tokenizer file, read on the driver and serialised with each job.

    Token ids match the library's, without added special tokens, truncation or padding. ``path`` may
    be relative to ``base_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str, base_dir: str | None = None) -> None:
        file = Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), path)
        self._load(file.read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return _get_cached_codec, (self._definition,)

    def _load(self, definition: str) -> None:
        self._definition = definition
        self._word_ids: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text independently."""
        if not self._words_are_independent:
            return [
                np.array(ids, dtype=np.int32) for ids in self._encode_directly(texts)
            ]
        cache = self._word_ids
        word_lists = [text.encode().split() for text in texts]
        misses = list(set().union(*word_lists).difference(cache))
        cache.update(zip(misses, self._encode_words(misses), strict=True))
        encoded = [
            np.frombuffer(b"".join(map(cache.get, words)), np.int32)
            for words in word_lists
        ]
        # Frequent words are seen early, so a full cache just drops the new entries.
        if self._cached_bytes > _CACHE_BYTES:
            for _ in misses:
                cache.popitem()
        self._cached_bytes += _BYTES_PER_CACHE_ENTRY * len(misses) + 2 * sum(
            map(len, misses)
        )
        return encoded

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, including special tokens."""
        if self._tokenizer.decoder is None:
            tokens = self._vocabulary.take(token_ids.flatten())
            offsets = pc.subtract(token_ids.offsets, token_ids.offsets[0])
            return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        texts = self._tokenizer.decode_batch(
            token_ids.to_pylist(), skip_special_tokens=False
        )
        return pa.array(texts, pa.string())

    def concatenate(self, leaves: Sequence[Encoded]) -> Encoded:
        """Merge adjacent, separately encoded chunks into the full text and its token ids."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        left = self.concatenate(leaves[:middle])
        right = self.concatenate(leaves[middle:])
        radius = _INITIAL_WINDOW_CHARS
        while (ids := self._mend_join(left, right, radius)) is None:
            radius *= 2
        return left[0] + right[0], ids

    def _mend_join(
        self, left: Encoded, right: Encoded, radius: int
    ) -> np.ndarray | None:
        """Re-encode a window around the boundary and splice in its ids, or return None on mismatch.

        Each half of the window is also encoded separately, to find which ids change when the halves
        are joined and to check that the surrounding ids match the existing ones on both sides.
        """
        (left_text, left_ids), (right_text, right_ids) = left, right
        start = max(0, len(left_text) - radius)
        end = min(radius, len(right_text))
        # Unicode normalisation can reorder a combining mark past any number of others.
        while start > 0 and unicodedata.category(left_text[start]).startswith("M"):
            start -= 1
        while end < len(right_text) and unicodedata.category(
            right_text[end]
        ).startswith("M"):
            end += 1
        before = left_text[start:]
        after = right_text[:end]
        tail, head, window = self.encode([before, after, before + after])

        prefix_len = _common_prefix_length(tail, window)
        suffix_len = _common_prefix_length(head[::-1], window[prefix_len:][::-1])
        stale_left = len(tail) - prefix_len
        stale_right = len(head) - suffix_len
        matching_left = _common_prefix_length(tail[::-1], left_ids[::-1]) - stale_left
        matching_right = _common_prefix_length(head, right_ids) - stale_right
        if start > 0 and matching_left < _MIN_MATCHING_TOKENS:
            return None
        if end < len(right_text) and matching_right < _MIN_MATCHING_TOKENS:
            return None
        boundary_ids = window[prefix_len : len(window) - suffix_len]
        valid_left_ids = left_ids[: len(left_ids) - stale_left]
        return np.concatenate([valid_left_ids, boundary_ids, right_ids[stale_right:]])

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's packed ids. Encoding them as one delimited text halves the cost."""
        joined = f" {_SEPARATOR} ".join(word.decode() for word in words)
        (separator_id, *extra_ids), ids = self._encode_directly([_SEPARATOR, joined])
        ids = np.array(ids, dtype=np.int32)
        splits = np.flatnonzero(ids == separator_id).tolist()
        if extra_ids or len(splits) != len(words) - 1:
            ids_per_word = self._encode_directly([word.decode() for word in words])
            return [
                np.array(word_ids, dtype=np.int32).tobytes()
                for word_ids in ids_per_word
            ]
        return [
            ids[i + 1 : j].tobytes() for i, j in zip([-1, *splits], [*splits, len(ids)])
        ]

    def _encode_directly(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether an end-of-word suffix replaces whitespace, so ids can be cached per word."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text_ids, *per_word = self._encode_directly(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        return (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and all(token.content.split() == [token.content] for token in added_tokens)
            and text_ids == [token for word_ids in per_word for token in word_ids]
        )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    """Return a codec whose tokenizer and word cache are shared by a worker process's tasks."""
    codec = Codec.__new__(Codec)
    codec._load(definition)
    return codec


def _common_prefix_length(ids: np.ndarray, other: np.ndarray) -> int:
    min_len = min(len(ids), len(other))
    mismatches = np.flatnonzero(ids[:min_len] != other[:min_len])
    return int(mismatches[0]) if len(mismatches) else min_len


def _to_list_array(sequences: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, sequences)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(sequences))


def encode_documents(
    docs: DataFrame, codec: Codec, leaf_chars: int = 32_768, decoded: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and optionally the ``decoded`` text for every row.

    Token ids do not depend on ``leaf_chars``. A text that fits in one leaf is never shuffled. Null
    and empty texts produce no tokens. Duplicate rows and null document ids are preserved. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decoded else ""
    )

    def to_batch(doc_ids: pa.Array, token_ids: pa.ListArray) -> pa.RecordBatch:
        batch = pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})
        return (
            batch.append_column("decoded", codec.decode(token_ids))
            if decoded
            else batch
        )

    def encode_whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield to_batch(
                batch["doc_id"], _to_list_array(codec.encode(batch["text"].to_pylist()))
            )

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column(
                "ids", _to_list_array(codec.encode(batch["text"].to_pylist()))
            )

    def merge_leaves(group: pa.Table) -> pa.Table:
        leaf_indices, rows = np.unique(group["leaf"].to_numpy(), return_index=True)
        parts = [
            (group["text"][row].as_py(), group["ids"][row].values.to_numpy())
            for row in rows
        ]
        _, token_ids = codec.concatenate(parts)
        num_copies = len(group) // len(leaf_indices)
        doc_ids = group["doc_id"].combine_chunks()[:num_copies]
        return pa.table(to_batch(doc_ids, _to_list_array([token_ids] * num_copies)))

    texts = select_texts(docs)
    is_single_leaf = F.octet_length("text") <= leaf_chars
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    leaves = (
        texts.filter(~is_single_leaf)
        .withColumn("digest", F.md5("text"))
        .select("doc_id", "digest", F.posexplode(chunks).alias("leaf", "text"))
        .repartition("doc_id", "digest", "leaf")
        .mapInArrow(
            encode_leaves,
            "doc_id long, digest string, leaf int, text string, ids array<int>",
        )
    )
    merged = leaves.groupBy("doc_id", "digest").applyInArrow(merge_leaves, schema)
    return (
        spread(texts.filter(is_single_leaf))
        .mapInArrow(encode_whole, schema)
        .union(merged)
    )


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text``; null token ids produce no text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                doc_ids, token_ids = batch.slice(start, _DECODE_BATCH_SIZE).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": codec.decode(token_ids)}
                )

    token_ids = F.coalesce(F.array_compact("token_ids"), F.array()).cast("array<int>")
    df = encoded.select(F.col("doc_id").cast("long"), token_ids.alias("token_ids"))
    return df.mapInArrow(decode, "doc_id long, text string")
