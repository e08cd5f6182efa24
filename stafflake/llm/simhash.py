"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Two fingerprints within Hamming distance d differ by at most ``d // m`` bits in at least one of
their m segments. Distinct fingerprints are indexed by segment value, with one table per segment.
Each value probes the Hamming ball of that radius, and candidates are verified on all 64 bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stafflake.frames import materialize, spread
from stafflake.llm.batches import slices
from stafflake.llm.corpus import row_struct, select_texts
from stafflake.operators.graphs import connected_components
from stafflake.operators.skew import HotKeys, salted_join

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19
_TILE_KEYS = ["segment", "value", "tile"]


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and search parameters for near-duplicate detection.

    ``segments`` and ``tile_size`` affect performance only, never the result. Buckets with more
    than ``tile_size`` fingerprints are split into tiles, which are all compared in separate tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    tile_size: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= _FINGERPRINT_BITS
        ):
            raise ValueError(
                "need shingles of a word or more, a distance, and 2 to 64 segments"
            )


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a UTF-8 text's SimHash: the bitwise strict majority of its word shingles' XXH64 hashes.

    Only A-Z are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle,
    and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and its ``simhash`` as a signed bigint ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return spread(select_texts(docs)).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id``, the minimum id in each connected component, to stored fingerprints.

    Identical fingerprints are deduplicated to their minimum id before the search. Rows that share
    an id are treated as one document. A row with a null id creates no edges; it gets the component
    of an identical fingerprint, or null if there is none.
    """
    with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    distinct = materialize(
        with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    tiles = materialize(_build_segment_tables(distinct, config))
    edges = _verify_candidates(
        _join_candidate_tiles(tiles, config), config.max_distance
    )
    components = distinct.join(
        connected_components(edges).hint("merge"), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return salted_join(fingerprints, components, ["fingerprint"], by=["doc_id"])


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Long texts are
    not truncated. See ``group_fingerprints`` for how null and duplicate ids are handled. Other
    columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(fingerprint_documents(docs, config.shingle_words))
    return group_fingerprints(fingerprints, config)


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Ties on id are broken by ascending text. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, config)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    rows = docs.select(F.col("doc_id").cast("long"), row_struct(docs))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked = rows.join(canonical_ids.hint("merge"), "doc_id", "left_semi").withColumn(
        "place", row_number
    )
    without_id = docs.filter(F.col("doc_id").isNull())
    return ranked.filter(F.col("place") == 1).select("row.*").union(without_id)


def _segment_bounds(config: SimHashConfig) -> list[tuple[int, int]]:
    """Return the bit offset and width of each segment."""
    offsets = [
        _FINGERPRINT_BITS * index // config.segments
        for index in range(config.segments + 1)
    ]
    return [(low, high - low) for low, high in zip(offsets, offsets[1:])]


def _build_segment_tables(distinct: DataFrame, config: SimHashConfig) -> DataFrame:
    """Bucket fingerprints by each segment's value, splitting buckets into tiles of bounded size."""
    segment_values = [
        F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)
        for offset, width in _segment_bounds(config)
    ]
    bucket_keys = ["segment", "value"]
    entries = distinct.select(
        "*", F.posexplode(F.array(*segment_values)).alias(*bucket_keys)
    )
    hot_buckets = (
        entries.groupBy(*bucket_keys).count().filter(F.col("count") > config.tile_size)
    )
    with_counts = HotKeys.from_counts(hot_buckets, bucket_keys).join(
        entries, hot_buckets, by=["fingerprint"]
    )
    tile_count = F.coalesce(F.ceil(F.col("count") / config.tile_size), F.lit(1))
    tiled = with_counts.withColumn("tile", F.pmod(F.hash("fingerprint"), tile_count))
    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    return tiled.groupBy(*_TILE_KEYS).agg(members, F.count("*").alias("size"))


def _hamming_ball_masks(config: SimHashConfig) -> Column:
    """Return the XOR masks that map a segment value to every value within the search radius."""
    width = max(width for _, width in _segment_bounds(config))
    radius = config.max_distance // config.segments
    bit_flips = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return F.lit(
        np.array([sum(1 << bit for bit in bits) for bits in bit_flips], dtype=np.int64)
    )


def _join_candidate_tiles(tiles: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each pair of tiles within the search radius once, as ``members`` and ``others``."""
    probes = tiles.select(
        *_TILE_KEYS, "size", F.explode(_hamming_ball_masks(config)).alias("mask")
    )
    probes = probes.withColumn("probe", F.col("value").bitwiseXOR(F.col("mask")))
    # A bucket with a single fingerprint does not need to be compared with itself.
    needs_self_join = (F.col("size") > 1) | (F.col("tile") > 0)
    probes = probes.filter(
        (F.col("probe") < F.col("value")) | ((F.col("mask") == 0) & needs_self_join)
    )
    lookup = tiles.selectExpr(
        "segment", "value AS probe", "tile AS found", "members AS others"
    )
    matches = (
        probes.select(*_TILE_KEYS, "probe")
        .join(lookup.drop("others").hint("shuffle_hash"), ["segment", "probe"])
        .filter((F.col("probe") < F.col("value")) | (F.col("found") <= F.col("tile")))
    )
    with_members = matches.join(tiles.hint("merge"), _TILE_KEYS)
    tile_pairs = with_members.join(lookup.hint("merge"), ["segment", "probe", "found"])
    return tile_pairs.select("members", "others")


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Check full Hamming distances and return a reduced edge set that connects all matching pairs."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.zeros((2, 0), dtype=np.int64)
            for close_pairs in _iter_close_pairs(
                batch["members"], batch["others"], max_distance
            ):
                edges = _reduce_to_star_edges(np.hstack([edges, close_pairs]))
            yield pa.record_batch({"source": edges[0], "target": edges[1]})

    return candidates.mapInArrow(verify_batches, "source long, target long")


def _iter_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield node pairs within ``max_distance`` across each row's two tiles, in bounded batches."""
    sides = []
    for tiles in (left, right):
        sizes = tiles.value_lengths().to_numpy().astype(np.int64)
        hashes, nodes = (field.to_numpy() for field in tiles.flatten().flatten())
        sides.append((sizes, np.cumsum(sizes) - sizes, hashes.view(np.uint64), nodes))
    (left_sizes, left_offsets, left_hashes, left_nodes), (
        right_sizes,
        right_offsets,
        right_hashes,
        right_nodes,
    ) = sides
    bounds = np.concatenate([[0], np.cumsum(left_sizes * right_sizes)])
    for start in range(0, bounds[-1], _PAIRS_PER_BATCH):
        pair_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, bounds[-1]))
        tile_idx = np.searchsorted(bounds, pair_idx, side="right") - 1
        row, column = np.divmod(pair_idx - bounds[tile_idx], right_sizes[tile_idx])
        left_idx = left_offsets[tile_idx] + row
        right_idx = right_offsets[tile_idx] + column
        is_close = (
            np.bitwise_count(left_hashes[left_idx] ^ right_hashes[right_idx])
            <= max_distance
        )
        yield np.stack(
            [left_nodes[left_idx[is_close]], right_nodes[right_idx[is_close]]]
        )


def _reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with edges pointing to its minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
