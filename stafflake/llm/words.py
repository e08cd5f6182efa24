"""Vectorised tokenization and word hashing for batches of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Lookups are clipped to this code point. It is a letter, so all higher ones count as letters too.
_MAX_TABLE_CODE_POINT = 0x20000
_CHARS_PER_CHUNK = 1 << 18
_POWER_CACHE_SIZE = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


@cache
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    if count <= _POWER_CACHE_SIZE:
        return _cached_powers(base)[:count]
    return np.cumprod(np.full(count, base, dtype=np.uint64))


class RollingHash:
    """A position-independent polynomial hash of any slice of a sequence, in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values) + 1
        terms = _powers(_HASH_BASE, size).copy()
        terms[1:] *= values
        self._sums = np.cumsum(terms, out=terms)
        self._to_origin = _powers(pow(_HASH_BASE, -1, 1 << 64), size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = self._sums.take(ends) - self._sums.take(starts)
        return mix64(
            sums * self._to_origin.take(starts) + (ends - starts).astype(np.uint64)
        )

    def of_length(self, length: int) -> np.ndarray:
        """Hash every sliding window of the given length, ordered by start offset."""
        sums = self._sums[length:] - self._sums[:-length]
        return mix64(sums * self._to_origin[: len(sums)] + length)


@dataclass(frozen=True)
class TokenizedTexts:
    """The concatenated words of a batch of texts. Text i starts at word index ``bounds[i]``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def _run_hashes(self) -> RollingHash:
        return RollingHash(self.letters)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each lowercased word, or only its first ``prefix_length`` characters."""
        if prefix_length is None:
            return self._run_hashes(self.starts, self.ends)
        return self._run_hashes(
            self.starts, np.minimum(self.ends, self.starts + prefix_length)
        )

    def span(self, start_word: int, end_word: int) -> tuple[int, int]:
        """Return the code point offsets of words ``[start_word, end_word)`` within their text."""
        offset = self.text_starts[self.text_of_word[start_word]]
        return int(self.starts[start_word] - offset), int(
            self.ends[end_word - 1] - offset
        )


class Tokenizer:
    """Splits texts on whitespace if ``keep_punctuation``, otherwise on non-alphanumeric characters."""

    def __init__(self, keep_punctuation: bool) -> None:
        characters = np.arange(_MAX_TABLE_CODE_POINT + 1, dtype=np.uint32).view("U1")
        self._is_in_word = (
            ~np.strings.isspace(characters)
            if keep_punctuation
            else np.strings.isalnum(characters)
        )

    def __call__(self, texts: Sequence[str]) -> TokenizedTexts:
        # Dotted capital I is the only letter that lowercases to two code points, shifting offsets.
        joined = " ".join(text.replace("İ", "I").lower() for text in texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        is_word_char = self._is_in_word.take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return TokenizedTexts(
            code_points, boundaries[::2].copy(), boundaries[1::2].copy(), text_starts
        )

    def in_parts(self, texts: Sequence[str]) -> Iterator[tuple[int, TokenizedTexts]]:
        """Tokenize texts in chunks, yielding each chunk's first text index and its tokens."""
        chunk_ids = np.cumsum([len(text) for text in texts]) // _CHARS_PER_CHUNK
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
            yield start, self(texts[start:end])
