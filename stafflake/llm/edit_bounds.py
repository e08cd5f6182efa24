"""Lower bounds on edit distance, used to prune candidate passages before alignment.

There are no false negatives: a match that ``chaining.align_through_anchor`` would find is never
pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_ROUNDING_TOLERANCE = 1e-6
_WINDOW_BATCH_SIZE = 512


class AnchorContext(NamedTuple):
    """Hashed words from a document, with a mask of those that can anchor an alignment."""

    doc_id: int
    words: np.ndarray
    is_anchor: np.ndarray


@dataclass(frozen=True)
class EditBounds:
    """Prefilters for passages with ``length - edits >= least_words``, within ``error_rate``."""

    least_words: int
    error_rate: float

    @cached_property
    def reach(self) -> int:
        """The length in words at or above which one half of a qualifying passage also qualifies."""
        if self.error_rate >= 1:
            return self.least_words
        return 2 * math.ceil(self.least_words / (1 - self.error_rate))

    @cached_property
    def edits_in_reach(self) -> int:
        """The maximum edits an alignment may use to extend ``reach`` words from its anchor."""
        return int(
            self.error_rate * (self.reach + self.least_words) + 2 + _ROUNDING_TOLERANCE
        )

    def margin(self, is_source: bool) -> int:
        """Return the number of context words the filters need on each side of an anchor."""
        return self.reach + (self.edits_in_reach if is_source else 0)

    def has_words_for(self, words: np.ndarray, source: np.ndarray) -> bool:
        """Check whether the source contains enough of any window's words, ignoring order.

        Each occurrence of a word in a window beyond its count in the whole source costs one edit.
        """
        order = np.argsort(words, kind="stable")
        vocab = np.sort(source)
        ordered = words[order]
        source_counts = np.searchsorted(vocab, ordered, "right") - np.searchsorted(
            vocab, ordered
        )
        lookback = np.arange(len(words)) - source_counts
        is_excess = (lookback >= 0) & (ordered[lookback.clip(0)] == ordered)
        # A word exceeds its source count in any window starting at least this many words before it.
        distances = np.full(len(words) + self.reach, self.reach, dtype=np.int32)
        distances[order[is_excess]] = order[is_excess] - order[lookback[is_excess]]
        distances[len(words) :] = 0
        windows = sliding_window_view(distances, self.reach)
        starts = np.flatnonzero(distances)
        offsets = np.arange(self.reach, dtype=np.int32)
        for i in range(0, len(starts), _WINDOW_BATCH_SIZE):
            is_edit = windows[starts[i : i + _WINDOW_BATCH_SIZE]] <= offsets
            if (is_edit.cumsum(axis=1, dtype=np.int32) <= self._most_edits).any():
                return True
        return False

    def may_repeat(
        self, queries: Sequence[AnchorContext], sources: Sequence[AnchorContext]
    ) -> np.ndarray:
        """Flag the queries that may duplicate a passage from any earlier source.

        ``sources`` must be sorted by ascending ``doc_id``.
        """
        sizes = [len(query.words) for query in queries]
        rows = np.repeat(np.arange(len(queries)), sizes)
        is_anchor = np.concatenate([*(query.is_anchor for query in queries), [False]])
        is_start, is_end = _mark_unmatched_spans(queries, sources, rows)
        # The inclusive word range [s, t] has at least ended[t] - started[s] edits.
        pos = np.arange(len(rows))
        started = is_start.cumsum() - is_start
        ended = is_end.cumsum()

        next_anchor = np.minimum.accumulate(
            np.where(is_anchor[:-1], pos, len(pos) + 1)[::-1]
        )[::-1]
        min_end = np.searchsorted(pos - ended, pos - started + self.least_words - 1)
        # The edit budget drops between queries, so one query's slack cannot offset another's edits.
        budget = self.error_rate * pos - max(sizes) * rows
        suffix_max = np.append(
            np.maximum.accumulate((budget - ended)[::-1])[::-1], -np.inf
        )
        slack = suffix_max[np.maximum(min_end, next_anchor - 1)] - (budget - started)
        may_start = slack + self.error_rate >= -_ROUNDING_TOLERANCE

        # A passage that extends past the margin can only be checked up to the margin.
        anchors = np.flatnonzero(is_anchor)
        starts = np.concatenate([anchors, anchors - self.reach])
        starts = starts[(starts >= 0) & (starts + self.reach <= len(pos))]
        ends = starts + self.reach - 1
        is_reachable = ended[ends] - started[starts] <= self.edits_in_reach
        may_start[starts[is_reachable & (rows[starts] == rows[ends])]] = True
        return np.bincount(rows[may_start], minlength=len(queries)) > 0

    @cached_property
    def _most_edits(self) -> np.ndarray:
        """The maximum edits allowed for each window length from 1 to ``reach``."""
        lengths = np.arange(1, self.reach)
        limits = np.minimum(
            lengths - self.least_words, self.error_rate * lengths + _ROUNDING_TOLERANCE
        )
        return np.append(limits, self.edits_in_reach).astype(np.int32)


def _mark_unmatched_spans(
    queries: Sequence[AnchorContext], sources: Sequence[AnchorContext], rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark the starts and ends of disjoint words and bigrams missing from all earlier sources."""

    def flatten(
        contexts: Sequence[AnchorContext],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.concatenate([ctx.words for ctx in contexts])
        doc_ids = np.repeat(
            [ctx.doc_id for ctx in contexts], [len(ctx.words) for ctx in contexts]
        )
        return words, words[:-1].astype(np.uint64) << 32 | words[1:], doc_ids

    def is_unseen(keys: np.ndarray, source_keys: np.ndarray) -> np.ndarray:
        first_indices = (
            pc.index_in(pa.array(keys), pa.array(source_keys)).fill_null(-1).to_numpy()
        )
        return (first_indices < 0) | (src_ids[first_indices] >= doc_ids[: len(keys)])

    words, pairs, doc_ids = flatten(queries)
    src_words, src_pairs, src_ids = flatten(sources)
    new_word = is_unseen(words, src_words)
    new_pair = (
        is_unseen(pairs, src_pairs)
        & ~new_word[:-1]
        & ~new_word[1:]
        & (rows[:-1] == rows[1:])
    )
    # One edit breaks two consecutive bigrams, so count only every other one.
    pos = np.arange(len(new_pair))
    new_pair &= (pos - np.maximum.accumulate(np.where(new_pair, -1, pos))) % 2 == 1
    return new_word | np.append(new_pair, False), new_word | np.append(False, new_pair)
