"""Substring deduplication: find exact and near-duplicate passages across documents.

Documents are seeded with the minimisers of their word k-mers. A document's matches with each source
are chained, and only the text around the chains is fetched and aligned.

The first document containing a seed may have too little of a passage that two later documents
share. A second pass handles this: where all seeds occurred earlier but words remain uncovered,
every n-gram of the minimum passage length is used as a seed.

Edits can break all of those seeds. Text that is still uncovered is therefore seeded with n-grams
short enough that every passage keeps at least one, and aligned with their first occurrences.
Those documents may also contain only fragments of a passage. So a final pass takes each pair of
uncovered seeds that could be the ends of a passage, or of a passage-length part of one, and matches
it against all earlier documents containing both, except those ruled out by the surrounding words.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import Materializer, materialize, scratch_tables
from stafflake.llm import (
    chaining,
    occurrences,
    screening,
    seeds,
    short_seeds,
    wavefronts,
)
from stafflake.llm.batches import (
    ddl_to_arrow_schema,
    rows_to_record_batch,
    slices,
    limit_arrow_batch_size,
)
from stafflake.llm.chaining import Alignment, Anchor
from stafflake.llm.corpus import row_struct, select_texts
from stafflake.llm.edit_bounds import EditBounds
from stafflake.llm.excerpts import with_excerpts
from stafflake.llm.occurrences import Matches, flag_group_starts
from stafflake.llm.words import Tokenizer
from stafflake.operators.skew import HotKeys

# Region kinds: a chain with its margins, a stretch in which every seed occurred earlier (an
# exact-match candidate), and an aligned passage with or without edits.
_CHAIN, _STRETCH, _INEXACT, _EXACT = range(4)
_RANGES_SCHEMA = "doc_id long, first int, last int, is_sought boolean"
_REGIONS_SCHEMA = (
    "doc_id long, kind int, first int, last int, source_doc_id long, source_first int, "
    "source_last int, anchors array<array<int>>"
)
# ``leads`` holds the anchors inside a stretch, each packed as start, end, source and source start.
_REGIONS_WITH_LEADS_SCHEMA = f"{_REGIONS_SCHEMA}, leads binary"
_PASSAGES_SCHEMA = (
    "doc_id long, start int, end int, source_doc_id long, source_start int, source_end int, "
    "first_word int, words int, edits int"
)
_MAX_SINGLE_ATTEMPTS = 4
_ANCHOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search parameters for duplicate passages.

    A passage's length minus its edits is at least ``least_words``, with at most ``error_rate``
    edits per word. In the first pass, one of every ``stride`` consecutive k-mers of ``seed_words``
    words is a seed. Seed lengths for the later passes are derived from the thresholds.
    """

    least_words: int = 50
    error_rate: float = 0.2
    seed_words: int = 8
    stride: int = 16
    gap_cost: float = 0.15
    longest_gap: int = 64

    def __post_init__(self) -> None:
        if min(self.seed_words, self.stride) < 1 or self.window > self.least_words:
            raise ValueError("a seed and its stride must fit into the shortest passage")

    @property
    def window(self) -> int:
        """Number of consecutive shared words that guarantees two documents share a seed."""
        return self.seed_words + self.stride - 1

    @property
    def least_seeded(self) -> int:
        """Minimum number of words spanned by the seeds of an exact passage."""
        return self.least_words - 2 * (self.stride - 1)

    @cached_property
    def short_seed_words(self) -> int:
        """Number of consecutive unchanged words guaranteed in a passage, wherever its edits are."""
        return max(size for size, count in self.least_shared.items() if count > 0)

    @cached_property
    def least_shared(self) -> dict[int, int]:
        """Minimum number of unchanged k-mers in a passage, by k; one edit affects at most k."""
        lengths = range(self.least_words, 4 * self.least_words)
        return {
            k: min(length - k + 1 - k * self.most_edits(length) for length in lengths)
            for k in range(1, self.least_words + 2)
        }

    @property
    def seeds_apart(self) -> range:
        """A chain that spans ``least_words`` has two short seeds at one of these distances."""
        return range(
            self.least_words - self.short_seed_words,
            self.least_words + self.longest_gap,
        )

    @property
    def source_seeds_apart(self) -> range:
        """Source-side ``seeds_apart``, allowing up to twice the error rate between the seeds."""
        distances = self.seeds_apart
        tolerance = 2 * self.error_rate
        return range(
            max(0, int(distances.start * (1 - tolerance))),
            int(distances.stop * (1 + tolerance)) + 1,
        )

    @cached_property
    def bounds(self) -> EditBounds:
        """Edit-distance bounds that reject a candidate passage without aligning it."""
        return EditBounds(self.least_words, self.error_rate)

    def most_edits(self, length: int) -> int:
        """Return the maximum edits for a passage of ``length`` words; negative if too short."""
        return min(length - self.least_words, int(self.error_rate * length))


def find_passages(docs: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Find passages that duplicate text in a document with a smaller id.

    Each row has the passage (``doc_id``, ``start``, ``end``, in code points, end-exclusive), the
    same fields for its source, and its ``words`` and ``edits`` counts. Words are split on
    whitespace and compared case-insensitively. The result covers every exact duplicate of
    ``least_words`` words. The remaining words are searched for near-duplicates with seeds that
    survive any edits within the error rate: against every earlier document if the seeds span
    ``least_words``, and otherwise against the documents where they first occur. Passages may
    overlap, but are never nested.

    Duplicates within one document are not reported, nor are rows with a null id or a short, empty
    or null text. Rows that share an id count as one document, using their maximum text. Long texts
    are searched in full, other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    spark = docs.sparkSession
    short_seed_words = search.short_seed_words
    num_buckets = occurrences.estimate_num_buckets(texts)
    min_matches = search.least_shared[short_seed_words]
    # Keep only the small result of each pass, so scratch tables do not accumulate across passes.
    with limit_arrow_batch_size(spark), scratch_tables(spark) as result_materializer:
        with scratch_tables(spark) as pass_materializer:
            passages = result_materializer(
                _run_long_seed_passes(texts, search, num_buckets, pass_materializer)
            )
        with scratch_tables(spark) as pass_materializer:
            lengths = short_seed_words, search.least_words
            shared_seeds = result_materializer(
                short_seeds.shared_seeds(
                    texts, passages, *lengths, num_buckets, pass_materializer
                )
            )

        query_seeds, shared_seeds = shared_seeds.selectExpr(
            "doc_id", "sought AS seeds"
        ), shared_seeds.drop("sought")
        with scratch_tables(spark) as pass_materializer:
            matches = short_seeds.match_first_occurrences(query_seeds, min_matches)
            fuzzy_passages = result_materializer(
                _find_fuzzy_passages(
                    matches, min_matches, texts, search, pass_materializer
                )
            )
        passages = passages.union(fuzzy_passages)

        distances = search.seeds_apart, search.source_seeds_apart
        with scratch_tables(spark) as pass_materializer:
            block_pairs = short_seeds.build_block_pairs(
                query_seeds,
                shared_seeds,
                fuzzy_passages,
                short_seed_words,
                *distances,
                num_buckets,
                pass_materializer,
            )
            candidate_pairs = result_materializer(
                screening.find_candidate_pairs(
                    *block_pairs, texts, search.bounds, pass_materializer
                )
            )
        query_seeds = query_seeds.join(
            candidate_pairs.hint("shuffle_hash"), "doc_id", "left_semi"
        )
        query_seeds = result_materializer(
            short_seeds.filter_uncovered_seeds(
                query_seeds, fuzzy_passages, short_seed_words
            )
        )
        matches = short_seeds.match_all_occurrences(
            query_seeds,
            shared_seeds,
            *distances,
            result_materializer,
            among=candidate_pairs,
        )
        fuzzy_passages = _find_fuzzy_passages(
            matches, 1, texts, search, result_materializer
        )
        return materialize(
            _drop_nested_passages(passages.union(fuzzy_passages).drop("first_word"))
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from ``text``, leaving each only in its source document.

    All rows are returned with their other columns unchanged. Null text stays null.
    """
    spans = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")
    )
    text = F.col("row.text")

    def skip_span(acc: Column, span: Column) -> Column:
        preceding_text = text.substr(
            acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0))
        )
        return make_accumulator(
            F.greatest(acc["at"], span["end"]), F.concat(acc["kept"], preceding_text)
        )

    def make_accumulator(offset: Column, retained_text: Column) -> Column:
        return F.struct(offset.alias("at"), retained_text.alias("kept"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["kept"], F.substr(text, acc["at"] + 1))

    deduplicated_text = F.coalesce(
        F.aggregate(
            "cuts", make_accumulator(F.lit(0), F.lit("")), skip_span, append_remainder
        ),
        text,
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), row_struct(docs))
    joined = keyed_docs.join(spans.hint("merge"), "doc_id", "left")
    return joined.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")


def _run_long_seed_passes(
    texts: DataFrame, search: SearchConfig, num_buckets: int, materializer: Materializer
) -> DataFrame:
    """Run the first two passes, which together cover every exact duplicate."""
    lengths = search.seed_words, search.stride, search.least_words
    minimiser_matches = seeds.match_minimisers(
        texts, *lengths, num_buckets, materializer
    )
    regions = materializer(
        _find_candidate_regions(
            minimiser_matches,
            num_buckets,
            search,
            _build_chains,
            _find_exact_candidates,
        )
    )
    referenced_texts = _materialize_referenced_texts(texts, regions, materializer)
    passages = materializer(
        _align_regions(regions, referenced_texts, search, _align_along_chain)
    )

    exact_search = replace(
        search, seed_words=search.least_words, stride=1, longest_gap=0
    )
    seed_ranges = _find_second_pass_ranges(regions, passages, exact_search.seed_words)
    ngram_matches = seeds.match_all_ngrams(
        referenced_texts,
        seed_ranges,
        exact_search.seed_words,
        num_buckets,
        materializer,
    )
    regions = materializer(
        _find_candidate_regions(ngram_matches, num_buckets, exact_search, _build_chains)
    )
    return passages.union(
        _align_regions(
            regions,
            _materialize_referenced_texts(referenced_texts, regions, materializer),
            exact_search,
            _align_along_chain,
        )
    )


def _materialize_referenced_texts(
    texts: DataFrame, regions: DataFrame, materializer: Materializer
) -> DataFrame:
    """Materialize the texts referenced by ``regions``, so the rest are never shuffled again."""
    referenced_ids = regions.select(
        F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
    )
    return materializer(
        texts.join(
            referenced_ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi"
        )
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    sort_keys = ["start", F.desc("end"), "edits", *passages.columns]
    doc_window = Window.partitionBy("doc_id").orderBy(*sort_keys)
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outermost = F.col("end") > F.coalesce("reached", F.lit(0))
    return (
        passages.withColumn("reached", max_previous_end)
        .filter(is_outermost)
        .drop("reached")
    )


def _find_candidate_regions(
    shared_seeds: DataFrame,
    num_buckets: int,
    search: SearchConfig,
    *region_fns: Callable,
) -> DataFrame:
    """Apply ``region_fns`` to each document's seed matches to get regions in word positions."""
    schema = ddl_to_arrow_schema(_REGIONS_WITH_LEADS_SCHEMA)

    def build_regions(matches: Matches) -> pa.Table:
        is_duplicate = matches.source != matches.doc_id
        is_duplicate |= matches.source_position != matches.position
        matches = matches.take(matches.is_sought & is_duplicate)
        anchors = _build_anchors(matches, search)
        batches = [
            batch
            for region_fn in region_fns
            for batch in region_fn(matches, *anchors, search, schema)
        ]
        return pa.Table.from_batches(batches, schema)

    return occurrences.map_matches_by_document(
        shared_seeds, num_buckets, build_regions, _REGIONS_WITH_LEADS_SCHEMA
    )


def _build_anchors(
    matches: Matches, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge cross-document matches into anchors; return each one's first match index and length.

    Anchors are grouped by document and source.
    """
    diagonals = matches.source_position - matches.position
    order = np.lexsort(
        (diagonals, matches.source, flag_group_starts(matches.doc_id).cumsum())
    )
    order = order[(matches.source != matches.doc_id)[order]]
    group_keys = (
        column[order] for column in (matches.doc_id, matches.source, diagonals)
    )
    firsts, lengths = _merge_adjacent_seeds(
        matches.position[order], flag_group_starts(*group_keys), search
    )
    return order[firsts], lengths


def _merge_adjacent_seeds(
    positions: np.ndarray, is_group_start: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and length in words of each run of seeds at most a stride apart."""
    firsts = np.flatnonzero(
        is_group_start | (np.diff(positions, prepend=0) > search.stride)
    )
    return (
        firsts,
        np.maximum.reduceat(positions, firsts) - positions[firsts] + search.seed_words,
    )


def _build_chains(
    matches: Matches,
    firsts: np.ndarray,
    lengths: np.ndarray,
    search: SearchConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Chain the anchors of each document-source pair that spans at least ``least_seeded`` words."""
    first_matches = matches.take(firsts)
    is_group_start = flag_group_starts(first_matches.doc_id, first_matches.source)
    starts = np.minimum.reduceat(first_matches.position, np.flatnonzero(is_group_start))
    ends = np.maximum.reduceat(
        first_matches.position + lengths, np.flatnonzero(is_group_start)
    )
    meets_min_span = (ends - starts >= search.least_seeded)[is_group_start.cumsum() - 1]
    columns = (
        first_matches.doc_id,
        first_matches.source,
        first_matches.position,
        first_matches.source_position,
        lengths,
    )
    anchors_by_doc = groupby(
        zip(*(column[meets_min_span].tolist() for column in columns)), itemgetter(0)
    )
    rows = [
        (doc_id, *region, None)
        for doc_id, doc_anchors in anchors_by_doc
        for region in _select_best_chains(doc_anchors, search)
    ]
    yield rows_to_record_batch(rows, schema)


def _select_best_chains(
    anchors: Iterable[tuple], search: SearchConfig
) -> Iterator[tuple]:
    """Chain a document's anchors by source, and yield a minimal covering set with margins added."""
    chains = [
        (segment[0].start, segment[-1].end, source, segment)
        for source, source_anchors in groupby(anchors, itemgetter(1))
        for full_chain in chaining.chain_anchors(
            sorted(Anchor(*row[2:]) for row in source_anchors), search.gap_cost
        )
        for segment in chaining.split_at_gaps(full_chain, search.longest_gap)
        if segment[-1].end - segment[0].start >= search.least_seeded
    ]
    margin = search.least_words
    for start, end, source, chain in _min_interval_cover(chains):
        first, source_first = max(0, start - margin), max(
            0, chain[0].source_start - margin
        )
        last = end + margin
        source_last = chain[-1].source_end + margin
        anchors = [
            (pos - first, source_pos - source_first, size)
            for pos, source_pos, size in chain
        ]
        yield _CHAIN, first, last, source, source_first, source_last, anchors


def _find_exact_candidates(
    matches: Matches,
    firsts: np.ndarray,
    lengths: np.ndarray,
    search: SearchConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield ``_STRETCH`` regions with their anchors. Every exact duplicate lies within one."""
    starts, run_lengths = _merge_adjacent_seeds(
        matches.position, flag_group_starts(matches.doc_id), search
    )
    order = np.argsort(firsts)
    first_matches = matches.take(firsts[order])
    runs = matches.take(starts)
    margin = search.stride - 1
    anchor_columns = (
        first_matches.position,
        first_matches.position + lengths[order],
        first_matches.source,
        first_matches.source_position,
    )
    anchor_counts = np.diff(np.searchsorted(firsts[order], starts), append=len(firsts))
    columns = {field.name: pa.nulls(len(starts), field.type) for field in schema} | {
        "doc_id": runs.doc_id,
        "kind": np.full(len(starts), _STRETCH, np.int32),
        "first": np.maximum(0, runs.position - margin),
        "last": runs.position + run_lengths + margin,
        "leads": occurrences.as_bytes(
            np.column_stack(anchor_columns).ravel(), len(anchor_columns) * anchor_counts
        ),
    }
    yield pa.record_batch(columns, schema=schema).filter(
        run_lengths >= search.least_seeded
    )


def _min_interval_cover(spans: Iterable[tuple]) -> list[tuple]:
    """Return the smallest subset of ``(start, end, ...)`` intervals with the same coverage.

    A word repeated n times matches at every shift, and would otherwise be aligned n times.
    """
    selected: list[tuple] = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1], span[2:])):
        if not selected or span[1] > selected[-1][1]:
            if len(selected) > 1 and span[0] <= selected[-2][1]:
                selected.pop()
            selected.append(span)
    return selected


def _find_second_pass_ranges(
    regions: DataFrame, passages: DataFrame, seed_words: int
) -> DataFrame:
    """Return the ranges of n-gram start positions to seed in the second pass."""
    schema = ddl_to_arrow_schema(_RANGES_SCHEMA)
    covered_spans = passages.select(
        "doc_id",
        F.when(F.col("edits") == 0, _EXACT).otherwise(_INEXACT).alias("kind"),
        F.col("first_word").alias("first"),
        (F.col("first_word") + F.col("words")).alias("last"),
    )
    spans = regions.filter(F.col("kind") != _CHAIN).unionByName(
        covered_spans, allowMissingColumns=True
    )

    def build_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "marks"):
            doc_ids = batch["doc_id"].to_pylist()
            packed_anchors = map(b"".join, batch["leads"].to_pylist())
            documents = zip(doc_ids, _iter_triples(batch["marks"]), packed_anchors)
            rows = [
                row
                for document in documents
                for row in _runs_to_seed(*document, seed_words)
            ]
            yield rows_to_record_batch(rows, schema)

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("kind", "first", "last")).alias("marks"),
        F.collect_list("leads").alias("leads"),
    )
    return spans_by_doc.mapInArrow(build_ranges, _RANGES_SCHEMA)


def _iter_triples(list_array: pa.ListArray) -> Iterator[list[list[int]]]:
    """Iterate over lists of integer triples. This is much faster than ``to_pylist``."""
    triples = iter(list_array.flatten().flatten().to_numpy().reshape(-1, 3).tolist())
    return (
        list(islice(triples, size)) for size in list_array.value_lengths().to_numpy()
    )


def _runs_to_seed(
    doc_id: int, spans: Sequence[Sequence[int]], packed_anchors: bytes, seed_words: int
) -> Iterator[tuple]:
    """Yield the ranges of a document's query n-grams and of all potential source n-grams.

    A query n-gram lies in a ``_STRETCH`` region and has an uncovered word. If one of its seeds
    first occurs within the n-gram's first occurrence, an anchor of the query points there.
    Otherwise that occurrence lies in a ``_STRETCH`` region of its own document, but outside any
    exact passage, since it has no earlier copy.
    """
    size = max(last for _, _, last in spans)
    is_covered, is_in_stretch, is_in_exact = np.zeros((3, size), dtype=bool)
    for kind, first, last in spans:
        if kind == _STRETCH:
            is_in_stretch[first : max(0, last - seed_words + 1)] = True
        else:
            is_covered[first:last] = True
            is_in_exact[first : last - seed_words + 1] |= kind == _EXACT
    is_source_candidate = is_in_stretch & ~is_in_exact
    uncovered_cumsum = np.concatenate([[0], np.cumsum(~is_covered)])
    has_uncovered_word = (
        uncovered_cumsum.take(np.arange(size) + seed_words, mode="clip")
        > uncovered_cumsum[:-1]
    )
    query_ranges = _flags_to_ranges(is_source_candidate & has_uncovered_word)
    yield from (
        (doc_id, *span, False) for span in _flags_to_ranges(is_source_candidate)
    )
    yield from ((doc_id, *span, True) for span in query_ranges)
    if not query_ranges:
        return
    starts, ends = zip(*query_ranges)
    for first, last, source, source_first in (
        np.frombuffer(packed_anchors, np.int64).reshape(-1, 4).tolist()
    ):
        shift = source_first - first
        first = max(first - seed_words + 1, -shift)
        for start, end in query_ranges[
            bisect_right(ends, first) : bisect_left(starts, last)
        ]:
            yield source, max(start, first) + shift, min(end, last) + shift, False


def _flags_to_ranges(flags: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each run of true flags."""
    padded = np.concatenate([[False], flags, [False]])
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()


def _find_fuzzy_passages(
    matches: DataFrame,
    min_matches: int,
    texts: DataFrame,
    search: SearchConfig,
    materializer: Materializer,
) -> DataFrame:
    """Align each document pair around its clusters of at least ``min_matches`` short seeds."""
    schema = ddl_to_arrow_schema(_REGIONS_SCHEMA)

    def build_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "matches"):
            positions = np.stack(
                np.divmod(batch["matches"].flatten().to_numpy(), 1 << 32), axis=1
            )
            positions_by_pair = np.split(
                positions, np.cumsum(batch["matches"].value_lengths())
            )
            ids = batch["doc_id"].to_pylist(), batch["source"].to_pylist()
            rows = [
                (doc_id, *region)
                for doc_id, source, pair_positions in zip(*ids, positions_by_pair)
                for region in _cluster_matches(
                    source, pair_positions.tolist(), min_matches, search
                )
            ]
            yield rows_to_record_batch(rows, schema)

    # Pack both positions into one long, which takes a quarter of the space of a two-element array.
    packed_match = F.shiftleft(F.col("position").cast("long"), 32) + F.col(
        "source_position"
    )
    sorted_matches = F.sort_array(F.collect_list(packed_match)).alias("matches")
    pairs = matches.groupBy("doc_id", "source").agg(sorted_matches)
    pairs = pairs.filter(F.size("matches") >= min_matches)
    regions = materializer(pairs.mapInArrow(build_regions, _REGIONS_SCHEMA))
    return _align_regions(
        regions,
        _materialize_referenced_texts(texts, regions, materializer),
        search,
        _align_around_anchors,
    )


def _cluster_matches(
    source: int, matches: list, min_matches: int, search: SearchConfig
) -> Iterator[tuple]:
    """Cluster matches that are close in both documents, and add a margin around each cluster."""
    short_seed_words = search.short_seed_words
    margin = search.source_seeds_apart.stop + short_seed_words

    def cluster_anchors(anchors: list[Anchor], axis: int) -> list[list[Anchor]]:
        clusters, cluster_end = [], -1
        for anchor in sorted(anchors, key=lambda anchor: anchor[axis]):
            if anchor[axis] > cluster_end:
                clusters.append([])
            clusters[-1].append(anchor)
            cluster_end = max(cluster_end, anchor[axis] + anchor.length + 2 * margin)
        return clusters

    for source_cluster in cluster_anchors(
        chaining.merge_seeds(matches, short_seed_words, 1), 1
    ):
        for cluster in cluster_anchors(source_cluster, 0):
            if (
                sum(anchor.length - short_seed_words + 1 for anchor in cluster)
                >= min_matches
            ):
                first = max(0, cluster[0].start - margin)
                last = max(anchor.end for anchor in cluster) + margin
                source_first = max(
                    0, min(anchor.source_start for anchor in cluster) - margin
                )
                source_last = max(anchor.source_end for anchor in cluster) + margin
                anchors = [
                    (pos - first, source_pos - source_first, size)
                    for pos, source_pos, size in cluster
                ]
                yield _CHAIN, first, last, source, source_first, source_last, anchors


def _align_regions(
    regions: DataFrame, texts: DataFrame, search: SearchConfig, align_fn: Callable
) -> DataFrame:
    schema = ddl_to_arrow_schema(_PASSAGES_SCHEMA)
    chains = regions.filter(F.col("kind") == _CHAIN).drop("leads")
    hot_docs, hot_sources = (
        HotKeys.of(chains, [key]) for key in ("doc_id", "source_doc_id")
    )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(keep_punctuation=True)
        for batch in slices(batches, "excerpt"):
            yield rows_to_record_batch(
                list(_extract_passages(batch, tokenizer, search, align_fn)), schema
            )

    salt_columns = ["doc_id", "first"]
    chains_with_excerpts = with_excerpts(chains, texts, "", hot_docs, salt_columns)
    return with_excerpts(
        chains_with_excerpts,
        texts,
        "source_",
        hot_sources,
        salt_columns,
        align_batches,
        _PASSAGES_SCHEMA,
    )


def _align_along_chain(
    own: np.ndarray, other: np.ndarray, chain: list[Anchor], search: SearchConfig
) -> Iterator[Alignment]:
    return chaining.align_chain(own.data, other.data, chain, search.error_rate)


def _align_around_anchors(
    own: np.ndarray, other: np.ndarray, anchors: list[Anchor], search: SearchConfig
) -> Iterator[Alignment]:
    """Align through each anchor not yet covered by an alignment, starting with the best chain."""
    bigrams, source_bigrams = (
        np.sort(3 * hashes[:-1] + hashes[1:]) for hashes in (own, other)
    )
    is_shared = source_bigrams.searchsorted(bigrams) < source_bigrams.searchsorted(
        bigrams, "right"
    )
    if is_shared.sum() < search.least_shared[2] or not search.bounds.has_words_for(
        own, other
    ):
        return
    words, source_words = own.tolist(), other.tolist()
    is_covered = np.zeros(len(words), dtype=bool)
    thresholds = search.error_rate, search.least_words

    def has_uncovered_word(anchor: Anchor) -> bool:
        return not is_covered[anchor.start : anchor.end].all()

    chains = chaining.chain_anchors(anchors, search.gap_cost)
    pending_anchors = (
        anchor for chain in chains for anchor in chain if has_uncovered_word(anchor)
    )
    failures = 0
    while anchor_batch := list(
        islice(
            pending_anchors,
            1 if failures < _MAX_SINGLE_ATTEMPTS else _ANCHOR_BATCH_SIZE,
        )
    ):
        if len(anchor_batch) > _MAX_SINGLE_ATTEMPTS:
            anchor_batch = compress(
                anchor_batch,
                wavefronts.may_align(words, source_words, anchor_batch, *thresholds),
            )
        for anchor in filter(has_uncovered_word, anchor_batch):
            if alignment := chaining.align_through_anchor(
                words, source_words, anchor, *thresholds
            ):
                is_covered[alignment.start : alignment.end] = True
                yield alignment
            else:
                failures += 1


def _extract_passages(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    search: SearchConfig,
    align_fn: Callable,
) -> Iterator[tuple]:
    words, source_words = (
        tokenizer(batch[name].to_pylist()) for name in ("excerpt", "source_excerpt")
    )
    hashes = words.hashes()
    source_hashes = source_words.hashes()
    regions = batch.select(
        ["doc_id", "first", "offset", "source_doc_id", "source_offset"]
    )
    bounds_and_anchors = (
        pairwise(words.bounds),
        pairwise(source_words.bounds),
        _iter_triples(batch["anchors"]),
    )
    for region, (start, end), (source_start, source_end), anchors in zip(
        regions.to_pylist(), *bounds_and_anchors
    ):
        anchors = [Anchor(*anchor) for anchor in anchors]
        for alignment in align_fn(
            hashes[start:end], source_hashes[source_start:source_end], anchors, search
        ):
            length = alignment.end - alignment.start
            if alignment.edits <= search.most_edits(length):
                span = words.span(start + alignment.start, start + alignment.end)
                source_span = source_words.span(
                    source_start + alignment.source_start,
                    source_start + alignment.source_end,
                )
                yield (
                    region["doc_id"],
                    *(region["offset"] + pos for pos in span),
                    region["source_doc_id"],
                    *(region["source_offset"] + pos for pos in source_span),
                    region["first"] + alignment.start,
                    length,
                    alignment.edits,
                )
