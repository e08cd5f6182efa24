"""Mix data sources to exact target weights without processing a whole source in one task.

Each source's documents are concatenated in a seeded order and split into blocks of words. Its
target is converted to an exact block quota, which ``block_draws`` distributes across the output
shards. Only ids and sizes are shuffled until the texts are requested.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake.frames import materialize, create_small_df
from stafflake.llm.block_draws import SplittingTree, SourceStream
from stafflake.llm.corpus import WORD_PATTERN, row_struct, text_or_empty, split_words
from stafflake.operators.joins import attach

SourceWeights = Mapping[str | None, float]

# The plan has one row per source and is broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = (
    "source string, source_size long, target double, origin long, lanes long"
)
_DRAW_COLUMNS = ["shard", "position", "block", "epoch", "words"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings, including output size as a ``share`` of all words and max epochs per source."""

    share: float = 1.0
    max_epochs: float = 3
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mix plan: documents split at block boundaries and joined to each block's samples."""

    layout: DataFrame
    pieces: DataFrame
    shards: int
    positions_per_shard: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row.

        ``taken`` is the number of words sampled from the row, including repeats. Per ``source``,
        it sums to the target rounded down, and at most one row is partially sampled.
        """
        columns = ["doc_id", "size", "source_size", "target", "source"]
        usage_df = self.pieces.groupBy("start", *columns).agg(
            F.sum("words").alias("taken")
        )
        empty_docs = self.layout.filter(F.col("size") == 0).select(
            *columns, F.lit(0).alias("taken")
        )
        return (
            usage_df.drop("start")
            .union(empty_docs)
            .select(*columns[:-1], "taken", "source")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` in full, with all their columns, in mix order.

        A document appears once each time its middle word is sampled. A source's word count can
        therefore miss its target by up to half a document, whereas ``passages`` is exact.
        """
        midpoint = F.floor(F.col("size") / 2) - F.col("first_word")
        selected_pieces = self.pieces.filter(
            (midpoint >= 0) & (midpoint < F.col("words"))
        )
        return self._in_order(
            _join_pieces_to_rows(selected_pieces, _key_and_deduplicate(docs))
        ).select("row.*")

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the ``text`` slices sampled for each ``shard`` and ``position``, in mix order."""
        word_and_space = F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")
        spaced_words = F.regexp_extract_all("row.text", word_and_space, 0).alias(
            "spaced"
        )
        texts = _key_and_deduplicate(docs).select("identity", spaced_words)
        sampled_df = _join_pieces_to_rows(self.pieces.filter(F.col("words") > 0), texts)
        text = F.array_join(F.slice("spaced", F.col("first_word") + 1, "words"), "")
        return self._in_order(sampled_df.withColumn("text", text)).select(
            "shard",
            "position",
            "epoch",
            "source",
            "doc_id",
            "first_word",
            "words",
            "text",
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Sort by shard and position. Shards are balanced, so range bounds need no sampling."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        relative_position = (
            F.col("shard") + F.col("position") / self.positions_per_shard
        ) / self.shards
        partitioned_df = df.repartitionById(
            num_partitions, (relative_position * num_partitions).cast("int")
        )
        return partitioned_df.sortWithinPartitions("shard", "position", "start")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> SourceWeights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    names = [
        row.source
        for row in _collect_per_source(docs.select(_source_column()).distinct())
    ]
    return dict(zip(names, cycle(weights)))


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], config: MixConfig = MixConfig()
) -> list[Fraction]:
    """Allocate the word budget to sources by weight.

    Each source is capped at ``max_epochs``, and the excess is redistributed by weight.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(config.share) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        uncapped_target = remaining_words * nonzero_weights[i] / remaining_weight
        targets[i] = min(uncapped_target, Fraction(config.max_epochs) * sizes[i])
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return targets


def plan_mix(
    docs: DataFrame, weights: SourceWeights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a deterministic plan for mixing documents by ``source``.

    Document size is measured in words. Null is treated as a regular source, and sources without a
    weight are excluded. Null, empty and blank texts are never sampled. Duplicate rows and rows
    with null ids each count separately. Long texts span multiple blocks. Other columns are ignored,
    and empty input gives an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(
            F.col("doc_id").cast("long"), _source_column(), _row_digest(), word_count
        )
    )
    totals = _collect_per_source(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    )
    sizes = [num_words for _, num_words, _ in totals]
    targets = compute_source_targets(
        sizes, [weights.get(row.source, 0) for row in totals], config
    )

    streams, sources, first_block = [], [], 0
    for (name, num_words, num_rows), target in zip(totals, targets, strict=True):
        streams.append(
            SourceStream(first_block, config.block_words, num_words, math.floor(target))
        )
        source_offset = first_block * config.block_words
        sources.append(
            (name, num_words, float(target), source_offset, math.isqrt(num_rows))
        )
        first_block += streams[-1].blocks
    num_positions = max(1, sum(stream.quota for stream in streams))
    num_shards = math.ceil(num_positions / config.blocks_per_shard)

    sources_df = F.broadcast(
        create_small_df(spark, sources, StructType.fromDDL(_SOURCES_SCHEMA))
    )
    layout = attach(doc_sizes, sources_df, ["source"], "inner")
    sampled_blocks = _sample_blocks(
        spark, SplittingTree(streams, num_shards, config.seed)
    )
    pieces = _split_at_block_boundaries(
        _with_start_offsets(layout, config.seed), sampled_blocks, config.block_words
    )
    return MixPlan(layout, pieces, num_shards, math.ceil(num_positions / num_shards))


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _row_digest() -> Column:
    """Hash the id, source and text to distinguish rows with duplicate or null ids."""
    return F.xxhash64(
        F.col("doc_id").cast("long"), _source_column(), text_or_empty()
    ).alias("digest")


def _collect_per_source(df: DataFrame) -> list[Row]:
    rows = df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix can have {MAX_SOURCES} sources; group them first")
    return rows


def _with_start_offsets(layout: DataFrame, seed: int) -> DataFrame:
    """Add each document's starting word offset as ``start``.

    A source with n rows is hashed into about sqrt(n) buckets to keep the window partitions of both
    running totals small.
    """

    def sum_preceding_words(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_keys = ["origin", "lane"]
    docs = layout.filter(F.col("size") > 0).withColumn(
        "turn", F.xxhash64("digest", F.lit(seed))
    )
    docs = docs.withColumn("lane", F.pmod("turn", "lanes"))
    bucket_sizes = docs.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    offsets = bucket_sizes.select(
        *bucket_keys, sum_preceding_words(["origin"], "lane").alias("offset")
    )
    start = F.col("origin") + F.col("offset") + sum_preceding_words(bucket_keys, "turn")
    return docs.join(offsets.hint("merge"), bucket_keys).withColumn("start", start)


def _sample_blocks(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_shard = batch["id"][0].as_py()
            for shard, samples in tree.draws(
                range(first_shard, first_shard + len(batch))
            ):
                positions = np.arange(samples.shape[1])
                yield pa.record_batch(
                    [np.full_like(positions, shard), positions, *samples], _DRAW_COLUMNS
                )

    return spark.range(tree.shards).mapInArrow(
        sample_partition, ", ".join(f"{name} long" for name in _DRAW_COLUMNS)
    )


def _split_at_block_boundaries(
    doc_offsets: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Split documents at block boundaries and left-join each piece to its block's samples.

    Unsampled pieces are kept with ``words`` set to 0.
    """
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    pieces = doc_offsets.withColumn("block", F.explode(blocks)).join(
        sampled_blocks.hint("merge"), "block", "left"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    piece_end = F.least(end, block_start + F.coalesce("words", F.lit(0)))
    return pieces.withColumns(
        {
            "first_word": piece_start - start,
            "words": F.greatest(piece_end - piece_start, F.lit(0)),
        }
    )


def _key_and_deduplicate(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and deduplicate on its ``identity`` join key."""
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _row_digest()
    ).alias("identity")
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return (
        docs.select(join_key, row_struct(docs))
        .withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
    )


def _join_pieces_to_rows(pieces: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    keyed_pieces = pieces.withColumn("identity", F.struct("doc_id", "digest"))
    return keyed_pieces.join(keyed_docs.hint("merge"), "identity")
