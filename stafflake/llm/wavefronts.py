"""Vectorised wavefront prefilter for anchors that ``chaining.align_through_anchor`` would reject.

Repetitive texts match at every offset, and most of the resulting anchors produce no alignment.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stafflake.llm.chaining import Anchor

_WORDS_PER_STEP = 32
_MAX_EDITS = 128


class _BidirectionalText:
    """A text concatenated with its reverse, with one search lane per anchor and direction."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, pad_value: int) -> None:
        padding = np.full(_WORDS_PER_STEP, pad_value)
        starts = starts.clip(max=len(words))
        self.words = np.concatenate(
            [words, padding, words[::-1], padding], dtype=np.int32
        )
        self.windows = sliding_window_view(self.words, _WORDS_PER_STEP)
        self.origins = np.append(starts, 2 * len(words) + _WORDS_PER_STEP - starts)
        self.sizes = np.append(len(words) - starts, starts)


def may_align(
    words: Sequence[int],
    source_words: Sequence[int],
    anchors: Sequence[Anchor],
    error_rate: float,
    min_words: int,
) -> np.ndarray:
    """Return a mask of anchors that have an alignment or cannot be ruled out within the edit limit."""
    word_ids = np.unique(
        np.array([*words, *source_words], np.uint64), return_inverse=True
    )[1]
    starts, source_starts, _ = np.array(anchors).T
    query = _BidirectionalText(word_ids[: len(words)], starts, -1)
    source = _BidirectionalText(word_ids[len(words) :], source_starts, -2)

    lanes = np.arange(2 * len(anchors))
    wavefront, (best_margin, best_score) = np.zeros(
        (len(lanes), 1), np.int32
    ), np.zeros((2, len(lanes)))
    ends = np.full((_MAX_EDITS, len(lanes)), -len(words))
    for edits in range(_MAX_EDITS):
        _extend_wavefront(wavefront, lanes, query, source)
        furthest = wavefront.max(axis=1)
        is_endpoint = furthest - 2 * edits >= best_margin
        score = furthest * error_rate - edits
        ends[edits, lanes[is_endpoint]] = furthest[is_endpoint]
        best_margin = np.maximum(best_margin, furthest - 2 * edits)
        best_score = np.maximum(best_score, score)
        is_active = (furthest >= 0) & (score >= best_score - min_words * error_rate - 1)
        lanes = lanes[is_active]
        best_margin = best_margin[is_active]
        best_score = best_score[is_active]
        if not len(lanes):
            break
        wavefront = _next_wavefront(
            wavefront[is_active], query.sizes[lanes, None], source.sizes[lanes, None]
        )

    is_candidate = np.bincount(lanes % len(anchors), minlength=len(anchors)) > 0
    edit_counts = np.flatnonzero((ends >= 0).any(axis=1))
    fwd_ends, rev_ends = np.hsplit(ends[edit_counts], 2)
    for rev_edits, rev_end in zip(edit_counts, rev_ends):
        edit_budget = np.minimum(
            rev_end + fwd_ends - min_words, error_rate * (rev_end + fwd_ends)
        )
        is_candidate |= (rev_edits + edit_counts[:, None] <= edit_budget).any(axis=0)
    return is_candidate


def _extend_wavefront(
    wavefront: np.ndarray,
    lanes: np.ndarray,
    query: _BidirectionalText,
    source: _BidirectionalText,
) -> None:
    """Extend each lane's diagonals over matching words, in place. Unreached diagonals are negative."""
    rows, columns = np.nonzero(wavefront >= 0)
    offset = wavefront[rows, columns]
    lane = lanes[rows]
    query_pos, source_pos = (
        query.origins[lane] + offset,
        source.origins[lane] + offset + columns - wavefront.shape[1] // 2,
    )
    matches = query.words[query_pos] == source.words[source_pos]
    while matches.any():
        rows, columns, query_pos, source_pos = (
            array[matches] for array in (rows, columns, query_pos, source_pos)
        )
        is_equal = query.windows[query_pos] == source.windows[source_pos]
        matches = is_equal.all(axis=1)
        wavefront[rows, columns] += np.where(
            matches, _WORDS_PER_STEP, is_equal.argmin(axis=1)
        )
        query_pos, source_pos = (
            query_pos + _WORDS_PER_STEP,
            source_pos + _WORDS_PER_STEP,
        )


def _next_wavefront(
    wavefront: np.ndarray, query_sizes: np.ndarray, source_sizes: np.ndarray
) -> np.ndarray:
    """Compute the wavefront after one more edit: a word insertion, substitution or deletion."""
    diagonals = np.arange(wavefront.shape[1]) - wavefront.shape[1] // 2
    has_query_word = (wavefront >= 0) & (wavefront < query_sizes)
    has_source_word = (wavefront >= 0) & (wavefront + diagonals < source_sizes)
    moves = np.full((3, len(wavefront), len(diagonals) + 2), -1, np.int32)
    moves[0, :, :-2] = np.where(has_query_word, wavefront + 1, -1)
    moves[1, :, 1:-1] = np.where(has_query_word & has_source_word, wavefront + 1, -1)
    moves[2, :, 2:] = np.where(has_source_word, wavefront, -1)
    return moves.max(axis=0)
