"""Collinear chaining of the matches between two word sequences, and alignment along a chain."""

import math
import operator
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Stop extending an alignment after this many edits without a score improvement.
_EXTENSION_PATIENCE = 4


class Anchor(NamedTuple):
    """A match of ``length`` words at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Two aligned word spans and their number of substitutions, insertions and deletions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        """Record a value at a zero-based index."""
        node = index + 1
        # A parent covers its child's range, so its maximum is at least as large.
        while node < len(self._nodes) and self._nodes[node] < value:
            self._nodes[node] = value
            node += node & -node

    def best(self, end: int) -> tuple[float, int]:
        """Return the maximum value recorded at any index below ``end``."""
        best = self.NOTHING
        while end:
            if self._nodes[end] > best:
                best = self._nodes[end]
            end &= end - 1
        return best


def merge_seeds(
    matches: Iterable[tuple[int, int]], length: int, stride: int
) -> list[Anchor]:
    """Merge sorted seed matches that lie on the same diagonal at most ``stride`` words apart."""
    runs: list[list[int]] = []
    latest_by_diagonal: dict[int, list[int]] = {}
    for start, source_start in matches:
        run = latest_by_diagonal.get(source_start - start)
        if run and start + length - run[0] - run[2] <= stride:
            run[2] = start + length - run[0]
        else:
            runs.append([start, source_start, length])
            latest_by_diagonal[source_start - start] = runs[-1]
    return [Anchor(*run) for run in runs]


def chain_anchors(anchors: Sequence[Anchor], gap_cost: float) -> list[list[Anchor]]:
    """Partition anchors, sorted by start, into collinear chains, highest score first.

    A chain's score is its total anchor length minus ``gap_cost`` per word skipped in either
    document. The gap cost separates into one term per anchor, so finding the best predecessor is a
    prefix maximum query and chaining n anchors takes O(n log n).
    """
    if len(anchors) == 1:
        return [list(anchors)]
    ends = [a.end for a in anchors]
    source_ends = [a.source_end for a in anchors]
    coordinates = sorted(set(source_ends))
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = PrefixMaxTree(len(coordinates))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            adjusted_score = scores[index] + gap_cost * (
                ends[index] + source_ends[index]
            )
            tree.offer(
                bisect_left(coordinates, source_ends[index]), (adjusted_score, index)
            )
        adjusted_score, index = tree.best(bisect_right(coordinates, source_start))
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    chains, unused = [], set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_gaps(chain: Sequence[Anchor], max_gap: int) -> Iterator[Sequence[Anchor]]:
    """Split a chain at gaps of more than ``max_gap`` words in either document."""
    start = 0
    for index, (prev, curr) in enumerate(zip(chain, chain[1:]), start=1):
        if max(curr.start - prev.end, curr.source_start - prev.source_end) > max_gap:
            yield chain[start:index]
            start = index
    yield chain[start:]


def align_chain(
    words: Sequence, source: Sequence, chain: Iterable[Anchor], error_rate: float
) -> Iterator[Alignment]:
    """Align two sequences along a chain, splitting it where edits would exceed the error rate.

    Anchors are verified and the gaps between them are aligned exactly. Each alignment is then
    extended in both directions as long as the added words outweigh the edit penalty.
    """
    current = None
    for anchor in chain:
        start, end = anchor.start, anchor.end
        source_start = anchor.source_start
        source_end = anchor.source_end
        if end > len(words) or source_end > len(source):
            break
        span = words[start:end]
        source_span = source[source_start:source_end]
        mismatches = (
            0 if span == source_span else sum(map(operator.ne, span, source_span))
        )
        if current:
            gap = words[current.end : start], source[current.source_end : source_start]
            edits = current.edits + edit_distance(*gap) + mismatches
            if edits <= error_rate * (end - current.start):
                current = current._replace(end=end, source_end=source_end, edits=edits)
                continue
            yield _extend_alignment(current, words, source, error_rate)
        current = Alignment(start, end, source_start, source_end, mismatches)
    if current:
        yield _extend_alignment(current, words, source, error_rate)


def align_through_anchor(
    words: Sequence, source: Sequence, anchor: Anchor, error_rate: float, min_words: int
) -> Alignment | None:
    """Find the longest alignment through an anchor with ``length - edits >= min_words``.

    The error rate applies only to the alignment as a whole, so edits may cluster anywhere in it.
    Each end extends over edits only if at least as many matching words follow.
    """

    def find_extensions(
        query: Sequence, target: Sequence
    ) -> Iterator[tuple[int, int, int]]:
        best_net_matches, best_score = 0, 0.0
        for edits, front in enumerate(_wavefronts(query, target)):
            diagonal = max(front, key=front.get)
            offset = front[diagonal]
            if offset - 2 * edits >= best_net_matches:
                best_net_matches = offset - 2 * edits
                yield offset, offset + diagonal, edits
            score = offset * error_rate - edits
            best_score = max(best_score, score)
            # X-drop: any match long enough to recover this drop will be found independently.
            if score < best_score - min_words * error_rate - 1:
                return

    start = anchor.start
    src_start = anchor.source_start
    if start >= len(words) or src_start >= len(source):
        return None
    left_extensions = find_extensions(words[:start][::-1], source[:src_start][::-1])
    right_extensions = list(find_extensions(words[start:], source[src_start:]))
    candidates = (
        Alignment(
            start - left,
            start + right,
            src_start - l_src,
            src_start + r_src,
            l_edits + r_edits,
        )
        for left, l_src, l_edits in left_extensions
        for right, r_src, r_edits in right_extensions
        if l_edits + r_edits
        <= min(left + right - min_words, error_rate * (left + right))
    )
    return max(
        candidates,
        key=lambda match: (match.end - match.start, -match.edits),
        default=None,
    )


def edit_distance(query: Sequence, target: Sequence) -> int:
    """Compute the Levenshtein distance in O(distance * length) time."""
    final_diagonal = len(target) - len(query)
    fronts = enumerate(_wavefronts(query, target))
    return next(
        edits for edits, front in fronts if front.get(final_diagonal) == len(query)
    )


def _extend_alignment(
    core: Alignment, words: Sequence, source: Sequence, error_rate: float
) -> Alignment:
    def find_best_extension(query: Sequence, target: Sequence) -> tuple[int, int, int]:
        best, best_score = (0, 0, 0), 0.0
        for edits, front in enumerate(_wavefronts(query, target)):
            for diagonal, offset in front.items():
                score = min(offset, offset + diagonal) * error_rate - edits
                if score > best_score + 1e-9 or not edits:
                    best = (offset, offset + diagonal, edits)
                    best_score = score
            if edits == best[2] + _EXTENSION_PATIENCE:
                break
        return best

    left = find_best_extension(
        words[: core.start][::-1], source[: core.source_start][::-1]
    )
    right = find_best_extension(words[core.end :], source[core.source_end :])
    return Alignment(
        core.start - left[0],
        core.end + right[0],
        core.source_start - left[1],
        core.source_end + right[1],
        core.edits + left[2] + right[2],
    )


def _wavefronts(query: Sequence, target: Sequence) -> Iterator[dict[int, int]]:
    """For 0, 1, 2, ... edits, yield each diagonal's furthest ``query`` offset (Ukkonen, 1985)."""
    front = {0: 0}
    query_len = len(query)
    target_len = len(target)
    while front:
        for diagonal, i in front.items():
            while (
                i < query_len
                and i + diagonal < target_len
                and query[i] == target[i + diagonal]
            ):
                i += 1
            front[diagonal] = i
        yield front
        next_front: dict[int, int] = {}
        for diagonal, i in front.items():
            if i + diagonal < target_len:
                if next_front.get(diagonal, -1) <= i < query_len:
                    next_front[diagonal] = i + 1
                if next_front.get(diagonal + 1, -1) < i:
                    next_front[diagonal + 1] = i
            if next_front.get(diagonal - 1, -1) <= i < query_len:
                next_front[diagonal - 1] = i + 1
        front = next_front
