"""Match n-gram seeds short enough that every edited passage still contains some unchanged.

Every n-gram is a seed, so there is about one per word in the corpus. Most occur once, or repeat
only inside known passages. These are filtered out while the seeds are still packed in arrays, and
only the rest are expanded into rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import Materializer, materialize
from stafflake.llm import occurrences
from stafflake.llm.batches import slices
from stafflake.llm.occurrences import Matches, Seeds, flag_group_starts
from stafflake.llm.seeds import hash_ngrams, find_ngram_starts
from stafflake.llm.words import Tokenizer, mix64
from stafflake.operators.skew import HotKeys

_SEED_TYPE = (
    "struct<position: int, seed: long, count: long, source: long, source_position: int>"
)
_SHARED_SEEDS_SCHEMA = (
    f"doc_id long, seeds array<{_SEED_TYPE}>, sought array<{_SEED_TYPE}>"
)
_ORIGIN_FIELDS = "position", "source", "source_position"
_MATCH_SCHEMA = "doc_id long, position int, source long, source_position int"
_PAIR_SCHEMA = "seed long, doc_id long, position int, count long, partners array<long>"
_BLOCK_PAIR_SCHEMA = "key long, doc_id long, first int, is_sought boolean, last int, other_first int, other_last int"
_BLOCK_PAIR_TYPES = dict(
    key=np.int64, doc_id=np.int64, first=np.int32, is_sought=np.bool_
)
_BLOCK_PAIR_TYPES |= dict(last=np.int32, other_first=np.int32, other_last=np.int32)
_BLOCK_WORDS = 64
_SEEDS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1 << 18


def shared_seeds(
    texts: DataFrame,
    passages: DataFrame,
    ngram_size: int,
    min_words: int,
    num_buckets: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the ordered ``seeds`` that each text of at least ``min_words`` shares with another.

    Each seed has its ``position``, hash (``seed``), corpus ``count``, and first occurrence
    (``source``, ``source_position``). A seed is dropped if all later documents contain it only
    inside known ``passages``. Seeds that ``filter_uncovered_seeds`` would keep are the query seeds,
    and are also listed in ``sought``.
    """

    def generate_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[Seeds]:
        tokenizer = Tokenizer(keep_punctuation=True)
        for batch in slices(batches):
            words = tokenizer(batch["text"].to_pylist())
            offsets = find_ngram_starts(words, ngram_size, min_words)
            hashes = hash_ngrams(words, ngram_size)[offsets]
            rows = words.text_of_word[offsets]
            doc_ids = batch["doc_id"].to_numpy()[rows]
            positions = offsets - words.bounds[rows]
            is_uncovered = _outside_spans_mask(
                batch["spans"], (rows << 32) + positions, ngram_size
            )
            yield Seeds(hashes, doc_ids, positions, is_uncovered)

    def group_by_document(matches: Matches) -> pa.Table:
        names = "position", "seed", "count", "source", "source_position"
        seeds = pa.StructArray.from_arrays(
            [getattr(matches, name) for name in names], names
        )
        bounds = np.flatnonzero(np.append(flag_group_starts(matches.doc_id), True))
        query_indices = np.flatnonzero(
            matches.is_sought & (matches.source < matches.doc_id)
        )
        columns = {
            "doc_id": matches.doc_id[bounds[:-1]],
            "seeds": pa.ListArray.from_arrays(bounds, seeds),
            "sought": pa.ListArray.from_arrays(
                np.searchsorted(query_indices, bounds), seeds.take(query_indices)
            ),
        }
        return pa.table(columns)

    shared = occurrences.find_shared_seeds(
        _with_spans(texts, passages),
        generate_seeds,
        num_buckets,
        materializer,
        np.int32,
    )
    return occurrences.map_matches_by_document(
        shared, num_buckets, group_by_document, _SHARED_SEEDS_SCHEMA
    )


def filter_uncovered_seeds(
    shared: DataFrame, passages: DataFrame, ngram_size: int
) -> DataFrame:
    """Keep seeds that occur in an earlier document and are not covered by a known passage."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "seeds"):
            seeds, rows, packed_positions = _flatten_lists(batch["seeds"])
            keep_mask = _outside_spans_mask(
                batch["spans"], packed_positions, ngram_size
            )
            keep_mask &= (
                seeds.field("source").to_numpy() < batch["doc_id"].to_numpy()[rows]
            )
            selected_rows, seed_lists = _group_by_sorted_keys(
                rows[keep_mask], seeds.filter(keep_mask)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(selected_rows), "seeds": seed_lists}
            )

    return _with_spans(shared, passages).mapInArrow(filter_partition, shared.schema)


def match_first_occurrences(sought: DataFrame, min_matches: int) -> DataFrame:
    """Match seeds to their first occurrences, requiring ``min_matches`` per document pair."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "position"):
            rows = batch["position"].value_parent_indices().to_numpy()
            columns = {
                name: batch[name].flatten().to_numpy() for name in _ORIGIN_FIELDS
            }
            order = np.lexsort((columns["source"], rows))
            pair_ids = flag_group_starts(rows, columns["source"][order]).cumsum()
            match_indices = order[np.bincount(pair_ids)[pair_ids] >= min_matches]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows), **columns}
            ).take(match_indices)

    return _select_seed_origins(sought).mapInArrow(match_partition, _MATCH_SCHEMA)


def build_block_pairs(
    sought: DataFrame,
    shared: DataFrame,
    passages: DataFrame,
    ngram_size: int,
    apart: range,
    source_distances: range,
    num_buckets: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the query and source block pairs that may contain two seeds at the required distance.

    A block groups neighbouring seeds that also first occurred together, such as those of one line.
    Occurrences of the same two seeds in the same order therefore get the same join ``key``. Most
    keys are not queried by any later document and are filtered out before being expanded into rows.
    Query seeds inside known ``passages`` are ignored.
    """

    def generate_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in slices(batches, "position"):
            for is_sought, distances in ((True, apart), (False, source_distances)):
                if side_batch := batch.filter(
                    batch["is_sought"].to_numpy(False) == is_sought
                ):
                    yield from _iter_block_pairs(
                        side_batch, ngram_size, distances, is_sought
                    )

    def to_table(
        bucket: int, columns: list[np.ndarray], is_split: np.ndarray
    ) -> pa.Table:
        return pa.table(columns, list(_BLOCK_PAIR_TYPES))

    queries = _with_spans(_select_seed_origins(sought), passages).withColumn(
        "is_sought", F.lit(True)
    )
    sources = _select_seed_origins(shared).withColumn("is_sought", F.lit(False))
    combined = queries.unionByName(sources, allowMissingColumns=True)
    pairs = materializer(
        occurrences.map_candidate_seeds(
            combined,
            generate_pairs,
            _BLOCK_PAIR_TYPES,
            num_buckets,
            to_table,
            _BLOCK_PAIR_SCHEMA,
        )
    )
    query_pairs = pairs.filter("is_sought")
    source_pairs = pairs.filter("NOT is_sought")
    return query_pairs.drop("is_sought"), source_pairs.drop("is_sought")


def match_all_occurrences(
    sought: DataFrame,
    shared: DataFrame,
    apart: range,
    source_distances: range,
    materializer: Materializer = materialize,
    among: DataFrame | None = None,
) -> DataFrame:
    """Match each pair of query seeds to all of its occurrences in earlier documents.

    The distance between the seeds must be in ``apart`` for the query and in ``source_distances``
    for the source. The rarer seed is the join key and the other is checked in the join condition,
    so documents with a frequent line match only if they share another seed at that distance.
    If given, ``among`` restricts the join to its ``doc_id`` and ``source`` pairs.
    """
    if among is None:
        join_keys = ["seed"]
        probes = materializer(_with_partners(sought, apart))
    else:
        among = among.hint("shuffle_hash")
        sought = sought.join(among, "doc_id", "left_semi")
        shared = shared.join(
            among.selectExpr("source AS doc_id"), "doc_id", "left_semi"
        )
        join_keys = ["seed", "source"]
        probes = materializer(_with_partners(sought, apart).join(among, "doc_id"))
    hot_keys = HotKeys.from_counts(
        probes.groupBy(*join_keys).agg(F.sum("count").alias("count")), join_keys
    )
    sources = _with_partners(
        _filter_to_query_seeds(shared, sought, materializer), source_distances
    )
    sources = sources.drop("count").toDF(
        "seed", "source", "source_position", "source_partners"
    )
    joined = hot_keys.join(
        sources, probes, by=["source", "source_position"], how="inner"
    )
    return joined.filter(
        "source < doc_id AND arrays_overlap(partners, source_partners)"
    )


def _select_seed_origins(shared: DataFrame) -> DataFrame:
    """Select only each document's seed positions and first occurrences, as array columns."""
    return shared.select("doc_id", *(f"seeds.{name}" for name in _ORIGIN_FIELDS))


def _with_spans(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the sorted ``spans`` of the known passages in each row's document."""
    span = F.struct(F.col("first_word").alias("position"), "words")
    spans_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return rows.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")


def _outside_spans_mask(
    spans: pa.ListArray, packed_positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag n-grams not contained in any span of their row. See ``_flatten_lists`` for packing."""
    items, _, starts = _flatten_lists(spans)
    ends = starts + items.field("words").to_numpy() - ngram_size + 1
    is_outside = np.ones(len(packed_positions), dtype=bool)
    for first, last in zip(*np.searchsorted(packed_positions, [starts, ends]).tolist()):
        is_outside[first:last] = False
    return is_outside


def _iter_block_pairs(
    batch: pa.RecordBatch, ngram_size: int, apart: range, is_sought: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``build_block_pairs`` columns for a batch of documents, in bounded chunks."""
    origin_hashes, firsts, lasts = _build_blocks(batch, ngram_size)
    window_ids = firsts // _BLOCK_WORDS
    doc_ids = batch["doc_id"].to_numpy()[firsts >> 32]
    starts = firsts.astype(np.int32)
    ends = lasts.astype(np.int32) + 1
    lows = np.searchsorted(window_ids, (firsts + apart.start) // _BLOCK_WORDS)
    highs = np.searchsorted(window_ids, (lasts + apart.stop) // _BLOCK_WORDS, "right")
    chunk_starts = np.flatnonzero(
        flag_group_starts((highs - lows).cumsum() // _PAIRS_PER_BATCH)
    )
    for chunk in np.split(np.arange(len(window_ids)), chunk_starts[1:]):
        sizes = highs[chunk] - lows[chunk]
        left = chunk.repeat(sizes)
        right = np.arange(len(left)) + (highs[chunk] - sizes.cumsum()).repeat(sizes)
        in_range = lasts[right] - firsts[left] >= apart.start
        in_range &= firsts[right] - lasts[left] < apart.stop
        left, right = left[in_range], right[in_range]
        keys = mix64(origin_hashes[left]) + origin_hashes[right]
        flags = np.full(len(left), is_sought)
        yield keys, doc_ids[left], starts[left], flags, ends[left], starts[right], ends[
            right
        ]


def _build_blocks(
    batch: pa.RecordBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's first-occurrence hash and its first and last packed positions."""
    positions, *origin_columns = (
        batch[name].flatten().to_numpy() for name in _ORIGIN_FIELDS
    )
    packed_positions = (
        batch["position"].value_parent_indices().to_numpy() << 32
    ) + positions
    is_uncovered = _outside_spans_mask(batch["spans"], packed_positions, ngram_size)
    sources, source_positions = (
        column[is_uncovered].astype(np.uint64) for column in origin_columns
    )
    origin_hashes = mix64(mix64(sources) + source_positions // _BLOCK_WORDS)
    packed_positions = packed_positions[is_uncovered]
    order = np.lexsort((origin_hashes, packed_positions // _BLOCK_WORDS))
    origin_hashes = origin_hashes[order]
    packed_positions = packed_positions[order]
    is_first = flag_group_starts(origin_hashes, packed_positions // _BLOCK_WORDS)
    return (
        origin_hashes[is_first],
        packed_positions[is_first],
        packed_positions[np.roll(is_first, -1)],
    )


def _filter_to_query_seeds(
    shared: DataFrame, sought: DataFrame, materializer: Materializer
) -> DataFrame:
    """Filter each document's seeds to those queried by any document, since no others can match."""
    query_seeds = sought.select(F.inline("seeds")).select("seed", "count")
    distinct_seeds = materializer(query_seeds.distinct())
    exploded = shared.select("doc_id", F.inline("seeds")).select(
        "doc_id", "position", "seed"
    )
    matched = HotKeys.from_counts(distinct_seeds, ["seed"]).join(
        exploded, distinct_seeds, exploded.columns, "inner"
    )
    sorted_seeds = F.sort_array(F.collect_list(F.struct("position", "seed", "count")))
    return matched.groupBy("doc_id").agg(sorted_seeds.alias("seeds"))


def _with_partners(shared: DataFrame, apart: range) -> DataFrame:
    """List seeds with their ``partners``: the hashes of seeds at a distance in ``apart``.

    Hashes of preceding partners are bitwise inverted. Only partners at least as frequent as the
    seed are included. Counts are corpus-wide, so all documents list a pair under the same seed.
    """

    def find_partners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "seeds"):
            seeds, rows, packed_positions = _flatten_lists(batch["seeds"])
            hashes, positions, counts = (
                seeds.field(name).to_numpy() for name in ("seed", "position", "count")
            )
            columns = hashes, batch["doc_id"].to_numpy()[rows], positions, counts
            for chunk in np.array_split(
                np.arange(len(seeds)), 1 + len(seeds) // _SEEDS_PER_BATCH
            ):
                centres = packed_positions[chunk, None]
                lows = np.searchsorted(
                    packed_positions, centres + [1 - apart.stop, apart.start]
                ).ravel()
                highs = np.searchsorted(
                    packed_positions, centres + [1 - apart.start, apart.stop]
                ).ravel()
                sizes = highs - lows
                seed_idx = chunk.repeat(2).repeat(sizes)
                partner_idx = np.arange(len(seed_idx)) + (
                    highs - sizes.cumsum()
                ).repeat(sizes)
                partners = np.where(
                    partner_idx < seed_idx, ~hashes[partner_idx], hashes[partner_idx]
                )
                keep_mask = counts[partner_idx] >= counts[seed_idx]
                keep_mask[1:] &= (partners[1:] != partners[:-1]) | (
                    seed_idx[1:] != seed_idx[:-1]
                )
                seed_idx, partner_lists = _group_by_sorted_keys(
                    seed_idx[keep_mask], partners[keep_mask]
                )
                names = ["seed", "doc_id", "position", "count", "partners"]
                yield pa.record_batch(
                    [*(column[seed_idx] for column in columns), partner_lists],
                    names=names,
                )

    return shared.mapInArrow(find_partners, _PAIR_SCHEMA)


def _flatten_lists(
    lists: pa.ListArray,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the flattened items, their row indices, and their packed positions.

    Positions are packed as ``(row << 32) + position`` so that different rows never overlap.
    """
    items = lists.flatten()
    rows = lists.value_parent_indices().to_numpy()
    return items, rows, (rows << 32) + items.field("position").to_numpy()


def _group_by_sorted_keys(keys: np.ndarray, *columns: np.ndarray | pa.Array) -> tuple:
    """Return the distinct keys and each column as one list per key. Keys must be ascending."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    return keys[starts], *(
        pa.ListArray.from_arrays(offsets, column) for column in columns
    )
