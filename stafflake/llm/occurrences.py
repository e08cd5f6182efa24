"""Match each occurrence of a seed to that seed's first occurrence in the corpus.

There can be one seed per word, and Spark's per-row overhead far exceeds the few numbers in a row.
Seeds are therefore packed into binary columns and shuffled twice: by hash to group equal seeds,
and then by document.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import Materializer
from stafflake.llm.words import mix64
from stafflake.operators.skew import HotKeys

_OCCURRENCE_DTYPES = {"doc_id": np.int64, "position": np.int32, "is_sought": np.bool_}
_FIRST_OCCURRENCE_DTYPES = dict(
    seed=np.int64, count=np.int64, source=np.int64, source_position=np.int32
)
_OCCURRENCES_SCHEMA = ", ".join(f"{name} binary" for name in _OCCURRENCE_DTYPES)
_BY_SEED_SCHEMA = (
    "seed long, count long, source long, source_position int, last long, is_whole boolean, "
    + _OCCURRENCES_SCHEMA
)
_BY_DOCUMENT_SCHEMA = f"bucket long, {_OCCURRENCES_SCHEMA}, " + ", ".join(
    f"{name} binary" for name in _FIRST_OCCURRENCE_DTYPES
)
_TEXT_BYTES_PER_BUCKET = 1 << 23
_SPLITS_PER_BUCKET = 8
_MAX_OCCURRENCES_PER_ROW = 4096


class Seeds(NamedTuple):
    """Hashed word n-grams and their positions.

    ``is_sought`` marks query seeds, which are looked up in earlier documents. A non-query seed can
    still be the source of a match.
    """

    seed: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    is_sought: np.ndarray


class Matches(NamedTuple):
    """Occurrences of shared seeds, with each seed's corpus-wide ``count`` and first occurrence."""

    doc_id: np.ndarray
    position: np.ndarray
    is_sought: np.ndarray
    seed: np.ndarray
    count: np.ndarray
    source: np.ndarray
    source_position: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        """Select occurrences by index array or boolean mask."""
        return Matches(*(column[selection] for column in self))


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate a bucket count at which each bucket fits in a task, even with one seed per word."""
    return (
        1
        + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // _TEXT_BYTES_PER_BUCKET
    )


def map_candidate_seeds(
    df: DataFrame,
    extract_seeds: Callable[[Iterable[pa.RecordBatch]], Iterator[Sequence[np.ndarray]]],
    dtypes: Mapping[str, type],
    num_buckets: int,
    map_fn: Callable[[int, list[np.ndarray], np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to all occurrences of seeds a later document may query; drop most others.

    ``extract_seeds`` yields columns for each slice of the input: the ``Seeds`` fields, followed by
    any extras. They are cast to ``dtypes`` for the shuffle. ``map_fn`` receives a bucket id, the
    columns of one of that bucket's splits, and a mask of the occurrences whose seed may also appear
    in other splits.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for slice_id, raw_columns in enumerate(
            extract_seeds(batches), start=partition_id
        ):
            columns = [
                column.astype(dtype)
                for column, dtype in zip(raw_columns, dtypes.values())
            ]
            seeds, _, positions, *_ = columns
            bucket_ids = _assign_buckets(raw_columns[0], num_buckets)
            repeated_idx, is_first = _group_repeated_seeds(seeds, bucket_ids)
            # Seeds that repeat within a slice pass the filter in any split, so salt them to spread
            # hot keys. Split 0 gets a sentinel (position -1) to retain their singletons elsewhere.
            yield pack_split(
                1 + slice_id % _SPLITS_PER_BUCKET,
                np.sort(repeated_idx),
                bucket_ids,
                columns,
            )
            positions[repeated_idx] = -1
            yield pack_split(
                0,
                np.delete(np.arange(len(seeds)), repeated_idx[~is_first]),
                bucket_ids,
                columns,
            )

    def pack_split(
        split_id: int, indices: np.ndarray, bucket_ids: np.ndarray, columns: tuple
    ) -> pa.RecordBatch:
        order, used_buckets, sizes = _sort_by_bucket(bucket_ids[indices])
        indices = indices[order]
        packed = {
            name: as_bytes(column[indices], sizes)
            for name, column in zip(dtypes, columns)
        }
        split_ids = np.full(len(used_buckets), split_id, np.int32)
        return pa.record_batch({"bucket": used_buckets, "piece": split_ids, **packed})

    def filter_and_map(group: pa.Table) -> pa.Table:
        columns = [
            _binary_to_numpy(group[name], dtype) for name, dtype in dtypes.items()
        ]
        repeated_idx, is_first = _group_repeated_seeds(columns[0])
        doc_ids, positions, is_sought = (
            column[repeated_idx] for column in columns[1:4]
        )
        group_ids = is_first.cumsum() - 1
        sources = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
        # A seed can be pruned only in split 0, and only if it appears in no other split.
        is_split = np.full(len(sources), group["piece"][0].as_py() > 0)
        is_split[group_ids[positions < 0]] = True
        is_candidate = is_split.copy()
        is_candidate[group_ids[is_sought & (doc_ids > sources[group_ids])]] = True
        candidate_idx = np.flatnonzero(is_candidate[group_ids] & (positions >= 0))
        indices = repeated_idx[candidate_idx]
        bucket = group["bucket"][0].as_py()
        return map_fn(
            bucket,
            [column[indices] for column in columns],
            is_split[group_ids[candidate_idx]],
        )

    packed_schema = "bucket long, piece int, " + ", ".join(
        f"{name} binary" for name in dtypes
    )
    return (
        df.mapInArrow(pack, packed_schema)
        .groupBy("bucket", "piece")
        .applyInArrow(filter_and_map, schema)
    )


def find_shared_seeds(
    texts: DataFrame,
    extract_seeds: Callable[[Iterable[pa.RecordBatch]], Iterator[Seeds]],
    num_buckets: int,
    materializer: Materializer,
    seed_dtype: type = np.int64,
) -> DataFrame:
    """Find query seeds that also occur in an earlier document, for ``map_matches_by_document``.

    Within a bucket, seeds are compared only on the bits that fit in ``seed_dtype``.
    """
    dtypes = {"seed": seed_dtype, **_OCCURRENCE_DTYPES}
    candidates = materializer(
        map_candidate_seeds(
            texts,
            extract_seeds,
            dtypes,
            num_buckets,
            _aggregate_by_seed,
            _BY_SEED_SCHEMA,
        )
    )
    partial_aggs = candidates.filter("NOT is_whole")
    first_occurrences = partial_aggs.groupBy("seed").agg(
        F.sum("count").alias("count"),
        F.min(F.struct("source", "source_position")).alias("first"),
        F.max("last").alias("last"),
    )
    first_occurrences = materializer(
        first_occurrences.filter("first.source < last").select(
            "seed", "count", "first.*"
        )
    )
    hot_keys = HotKeys.from_counts(first_occurrences, ["seed"])
    joined = hot_keys.join(
        partial_aggs.select("seed", *_OCCURRENCE_DTYPES),
        first_occurrences,
        ["doc_id", "position"],
        "inner",
    )
    return joined.unionByName(
        candidates.filter("is_whole").select(
            *_FIRST_OCCURRENCE_DTYPES, *_OCCURRENCE_DTYPES
        )
    )


def map_matches_by_document(
    seeds: DataFrame,
    num_buckets: int,
    map_fn: Callable[[Matches], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the matches in each bucket of documents, ordered by document and position."""
    num_buckets = max(
        num_buckets,
        2 * int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = {
                name: _binary_to_numpy(batch[name], dtype)
                for name, dtype in _OCCURRENCE_DTYPES.items()
            }
            order, used_buckets, sizes = _sort_by_bucket(
                _assign_buckets(
                    mix64(occurrences["doc_id"].view(np.uint64)), num_buckets
                )
            )
            row_idx = np.arange(len(batch)).repeat(batch["places"].to_numpy())[order]
            columns = {name: column[order] for name, column in occurrences.items()}
            columns |= {
                name: batch[name].to_numpy()[row_idx]
                for name in _FIRST_OCCURRENCE_DTYPES
            }
            packed = {name: as_bytes(column, sizes) for name, column in columns.items()}
            yield pa.record_batch({"bucket": used_buckets, **packed})

    def unpack_and_map(group: pa.Table) -> pa.Table:
        dtypes = _OCCURRENCE_DTYPES | _FIRST_OCCURRENCE_DTYPES
        matches = Matches(
            **{
                name: _binary_to_numpy(group[name], dtype)
                for name, dtype in dtypes.items()
            }
        )
        doc_codes = pa.array(matches.doc_id).dictionary_encode().indices.to_numpy()
        sort_keys = (doc_codes.astype(np.int64) << 32) + matches.position
        order = np.argsort(sort_keys)
        # Two seeds can have the same sort key only when texts share a document id.
        if not np.diff(sort_keys[order]).all():
            order = np.lexsort((matches.seed, sort_keys))
        return map_fn(matches.take(order))

    bucketed = seeds.withColumn("places", F.length("is_sought")).mapInArrow(
        pack, _BY_DOCUMENT_SCHEMA
    )
    return bucketed.groupBy("bucket").applyInArrow(unpack_and_map, schema)


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_group_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def as_bytes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with ``sizes[i]`` values in element ``i``.

    Spark copies binary values in bulk, unlike arrays.
    """
    offsets = (np.append(0, sizes.cumsum()) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _aggregate_by_seed(
    bucket: int, columns: list[np.ndarray], is_split: np.ndarray
) -> pa.Table:
    """Aggregate each seed's occurrences into rows of bounded size.

    ``last`` is the last document that queries the seed. ``is_whole`` marks a seed's only row.
    """
    seeds, doc_ids, positions, is_sought = columns
    starts = np.flatnonzero(
        flag_group_starts(seeds, np.arange(len(seeds)) // _MAX_OCCURRENCES_PER_ROW)
    )
    sizes = np.diff(starts, append=len(seeds))
    group_ids = flag_group_starts(seeds[starts]).cumsum()
    query_doc_ids = np.where(is_sought, doc_ids, np.iinfo(np.int64).min)
    sources = np.minimum.reduceat(doc_ids, starts).repeat(sizes)
    source_positions = np.where(doc_ids == sources, positions, np.iinfo(np.int32).max)
    occurrences = zip(_OCCURRENCE_DTYPES, (doc_ids, positions, is_sought))
    return pa.table(
        {
            "seed": seeds[starts].astype(np.int64) + (bucket << 32),
            "count": sizes,
            "source": sources[starts],
            "source_position": np.minimum.reduceat(source_positions, starts),
            "last": np.maximum.reduceat(query_doc_ids, starts),
            "is_whole": ~is_split[starts] & (np.bincount(group_ids)[group_ids] == 1),
            **{name: as_bytes(column, sizes) for name, column in occurrences},
        }
    )


def _group_repeated_seeds(
    seeds: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated seeds, grouped by value, and a mask of the group starts.

    A group is split wherever any of the ``extra_keys`` columns changes.
    """
    if seeds.itemsize == 4:
        # Sorting with the index packed into the low bits is several times faster than ``argsort``.
        packed = np.sort(seeds.astype(np.int64) << 32 | np.arange(len(seeds)))
        order = packed & 0xFFFFFFFF
        sorted_seeds = packed >> 32
    else:
        sorted_seeds = seeds[order := np.argsort(seeds)]
    duplicate_idx = np.flatnonzero(sorted_seeds[1:] == sorted_seeds[:-1]) + 1
    for column in extra_keys:
        duplicate_idx = duplicate_idx[
            column[order[duplicate_idx]] == column[order[duplicate_idx - 1]]
        ]
    equals_previous = np.zeros(len(seeds) + 1, dtype=bool)
    equals_previous[duplicate_idx] = True
    repeated_idx = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    return order[repeated_idx], ~equals_previous[repeated_idx]


def _assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket hashes by their upper 32 bits, using the smallest dtype because it sorts fastest."""
    return ((hashes >> 32).astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )


def _sort_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by bucket, the non-empty buckets, and their sizes."""
    sizes = np.bincount(bucket_ids)
    used_buckets = np.flatnonzero(sizes)
    return np.argsort(bucket_ids, kind="stable"), used_buckets, sizes[used_buckets]


def _binary_to_numpy(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat NumPy array of ``dtype``."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    combined = combined.cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:end], dtype)
