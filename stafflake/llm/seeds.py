"""Generate seeds (hashed word n-grams) for repeated passage detection.

Each seed is joined only to its first occurrence in the corpus, so a seed that appears in n
documents produces n - 1 matches rather than all pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import Materializer, spread
from stafflake.llm import occurrences
from stafflake.llm.batches import slices
from stafflake.llm.occurrences import Seeds
from stafflake.llm.words import RollingHash, Tokenizer, TokenizedTexts


def match_minimisers(
    texts: DataFrame,
    ngram_size: int,
    stride: int,
    min_words: int,
    num_buckets: int,
    materializer: Materializer,
) -> DataFrame:
    """Match the minimum hash in each window of ``stride`` n-grams to its first occurrence.

    Texts shorter than ``min_words`` are skipped.
    """

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[Seeds]:
        tokenizer = Tokenizer(keep_punctuation=True)
        for batch in slices(batches):
            words = tokenizer(batch["text"].to_pylist())
            window_starts = find_ngram_starts(words, ngram_size + stride - 1, min_words)
            if len(window_starts):
                hashes = hash_ngrams(words, ngram_size)
                is_minimiser = np.zeros(len(hashes), dtype=bool)
                is_minimiser[_sliding_argmin(hashes, stride)[window_starts]] = True
                offsets = np.flatnonzero(is_minimiser)
                yield _select_seeds(
                    offsets, batch["doc_id"], words, hashes, is_minimiser
                )

    return occurrences.find_shared_seeds(
        spread(texts), generate_seeds, num_buckets, materializer
    )


def match_all_ngrams(
    texts: DataFrame,
    ranges: DataFrame,
    ngram_size: int,
    num_buckets: int,
    materializer: Materializer,
) -> DataFrame:
    """Match every n-gram that starts in one of a document's ranges and fits within its text.

    ``ranges`` has ``doc_id``, ``first``, ``last`` and ``is_sought``. A seed with ``is_sought``
    false can be another seed's first occurrence, but is not looked up itself.
    """

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[Seeds]:
        tokenizer = Tokenizer(keep_punctuation=True)
        for batch in slices(batches):
            words = tokenizer(batch["text"].to_pylist())
            is_seed, is_sought = np.zeros((2, len(words.starts)), dtype=bool)
            rows = batch["ranges"].value_parent_indices().to_numpy()
            *endpoints, flags = (
                field.to_numpy(False) for field in batch["ranges"].flatten().flatten()
            )
            starts, ends = np.minimum(
                endpoints + words.bounds[rows], words.bounds[rows + 1]
            ).tolist()
            for start, end, flag in zip(starts, ends, flags):
                (is_sought if flag else is_seed)[start:end] = True
            offsets = find_ngram_starts(words, ngram_size, ngram_size)
            offsets = offsets[(is_seed | is_sought)[offsets]]
            yield _select_seeds(
                offsets,
                batch["doc_id"],
                words,
                hash_ngrams(words, ngram_size),
                is_sought,
            )

    range_list = F.collect_list(F.struct("first", "last", "is_sought")).alias("ranges")
    ranges_by_doc = ranges.distinct().groupBy("doc_id").agg(range_list).hint("merge")
    return occurrences.find_shared_seeds(
        texts.join(ranges_by_doc, "doc_id"), generate_seeds, num_buckets, materializer
    )


def hash_ngrams(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return n-gram hashes indexed by first word. Hashes that cross a text boundary are invalid."""
    return RollingHash(words.hashes()).of_length(ngram_size)


def find_ngram_starts(
    words: TokenizedTexts, ngram_size: int, min_words: int
) -> np.ndarray:
    """Return the start offsets of all complete n-grams in texts of at least ``min_words`` words."""
    sizes = np.diff(words.bounds)
    counts = np.where(sizes >= max(ngram_size, min_words), sizes - ngram_size + 1, 0)
    return np.arange(counts.sum()) + (
        words.bounds[:-1] - counts.cumsum() + counts
    ).repeat(counts)


def _sliding_argmin(values: np.ndarray, size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, without copying the windows."""
    offsets = np.zeros(len(values), np.min_scalar_type(size))
    width = 1
    while step := min(width, size - width):
        right_is_smaller = values[step:] < values[:-step]
        offsets = (
            offsets[:-step] * ~right_is_smaller
            + (offsets[step:] + step) * right_is_smaller
        )
        values = np.minimum(values[step:], values[:-step])
        width = width + step
    return np.arange(len(offsets)) + offsets


def _select_seeds(
    offsets: np.ndarray,
    doc_ids: pa.Array,
    words: TokenizedTexts,
    hashes: np.ndarray,
    is_sought: np.ndarray,
) -> Seeds:
    text_indices = words.text_of_word[offsets]
    positions = offsets - words.bounds[text_indices]
    return Seeds(
        hashes[offsets], doc_ids.to_numpy()[text_indices], positions, is_sought[offsets]
    )
