"""Allocate exact block quotas to shards, so that each shard can compute its share independently.

The shards are the leaves of a binary tree whose root holds every source's quota. Each node assigns
a multivariate hypergeometric sample of its blocks to its left child and the rest to its right
child. Nodes are seeded by position, so tasks need no coordination and retries are deterministic.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from stafflake.llm.words import mix64

_FEISTEL_ROUNDS = 6


def sample_hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """Sample the number of good items in ``draws`` draws without replacement.

    NumPy's sampler is limited to a billion items. This one truncates the tails, whose total
    probability is below 1e-21 by Hoeffding's bound.
    """
    mean = draws * good // max(1, good + bad)
    radius = 5 * math.isqrt(min(good, bad, draws)) + 6
    low = max(0, draws - bad, mean - radius)
    high = min(good, draws, mean + radius)
    k = np.arange(low, high, dtype=float)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def permute(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map indices through a random permutation of ``range(size)`` without materialising it."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(seed).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.ones(len(indices), dtype=bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        values[pending] = left << half_bits | right
        pending = values >= size
    return values.astype(np.int64)


@dataclass(frozen=True)
class SourceStream:
    """A source of ``size`` words starting at ``first_block``, with ``goal`` words to sample."""

    first_block: int
    block_words: int
    size: int
    goal: int

    @property
    def blocks(self) -> int:
        """The number of blocks; only the last may be partial."""
        return -(-self.size // self.block_words)

    @property
    def quota(self) -> int:
        """The number of draws needed to reach ``goal``; the last is truncated to fit."""
        epochs, remainder = divmod(self.goal, max(1, self.size))
        return epochs * self.blocks - (-remainder // self.block_words)

    def draws(self, start: int, count: int, seed: int) -> np.ndarray:
        """Return the block, epoch and word count of each draw. Blocks are unique within an epoch.

        Documents are already in random order, so a final partial epoch permutes only the leading
        blocks. This is as unbiased as sampling from all blocks, and truncates only one document.
        """
        epochs, steps = np.divmod(np.arange(start, start + count), self.blocks)
        epoch_words = np.minimum(self.size, self.goal - epochs * self.size)
        blocks = steps.copy()
        for epoch, index in zip(*np.unique(epochs, return_index=True), strict=True):
            full_blocks = int(epoch_words[index]) // self.block_words
            mask = (epochs == epoch) & (steps < full_blocks)
            blocks[mask] = permute(
                steps[mask], full_blocks, (seed, self.first_block, int(epoch))
            )
        remaining = epoch_words - steps * self.block_words
        return np.stack(
            [self.first_block + blocks, epochs, np.minimum(remaining, self.block_words)]
        )


@dataclass(frozen=True)
class SplittingTree:
    """Distributes stream quotas across ``shards`` whose sizes differ by at most one block."""

    streams: Sequence[SourceStream]
    shards: int
    seed: int

    def draws(self, shard_range: range) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty shard in the range with its shuffled ``SourceStream.draws``."""
        for shard, starts, counts in self.quotas(shard_range):
            shares = zip(self.streams, starts.tolist(), counts.tolist(), strict=True)
            samples = [
                stream.draws(start, n, self.seed) for stream, start, n in shares if n
            ]
            if samples:
                yield shard, self._random(shard, shard + 1).permutation(
                    np.hstack(samples), axis=1
                )

    def quotas(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in the range with its first draw index and draw count per stream."""
        quotas = np.array([stream.quota for stream in self.streams], dtype=np.int64)
        total = int(quotas.sum())
        stack = [(0, self.shards, np.zeros_like(quotas), quotas)]
        while stack:
            low, high, starts, counts = stack.pop()
            if high <= shard_range.start or low >= shard_range.stop:
                continue
            if high - low == 1:
                yield low, starts, counts
                continue
            middle = (low + high) // 2
            capacity = total * middle // self.shards - total * low // self.shards
            left = _sample_multivariate_hypergeometric(
                self._random(low, high), counts, capacity
            )
            stack += [
                (middle, high, starts + left, counts - left),
                (low, middle, starts, left),
            ]

    def _random(self, low: int, high: int) -> np.random.Generator:
        return np.random.default_rng((self.seed, self.shards, low, high))


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, draws: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample using one conditional draw per category."""
    sample = np.zeros_like(counts)
    remaining = int(counts.sum())
    for category in np.flatnonzero(counts):
        remaining -= int(counts[category])
        sample[category] = sample_hypergeometric(
            rng, int(counts[category]), remaining, draws
        )
        draws -= int(sample[category])
    return sample
