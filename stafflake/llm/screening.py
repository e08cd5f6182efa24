"""Screen documents that share two seeds for repeated passages, avoiding an all-pairs join.

Thousands of documents may contain the same two lines a passage's length apart and have nothing
else in common. The context words of each occurrence are therefore tested against many earlier
documents at once. Only a group that could jointly contain a matching passage is recursively
bisected, down to individual sources.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, groupby, islice
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.frames import Materializer, materialize
from stafflake.llm.batches import ddl_to_arrow_schema, rows_to_record_batch, slices
from stafflake.llm.edit_bounds import EditBounds, AnchorContext
from stafflake.llm.words import Tokenizer

_OCCURRENCES_SCHEMA = "key long, is_source boolean, pieces int, copies int, doc_id long, words binary, anchors binary"
_PAIRS_SCHEMA = "doc_id long, source long"
_PLACES_PER_PIECE = 1024
_OCCURRENCE_BATCH_SIZE = 64
# A key's occurrences in a document are merged if they start in the same window of this many words.
_MERGED_WORDS = 256

# One chunk of a key's query occurrences, paired with one chunk of its source occurrences.
_Tile = tuple[list[AnchorContext], list[AnchorContext]]


def find_candidate_pairs(
    queries: DataFrame,
    sources: DataFrame,
    texts: DataFrame,
    bounds: EditBounds,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return pairs of ``doc_id`` and earlier ``source`` whose common seeds may form a passage.

    ``queries`` and ``sources`` come from ``short_seeds.build_block_pairs`` and are read twice. Both
    sides of a hot key are split into bounded chunks, and a task holds one chunk of each at a time.
    """
    schema = ddl_to_arrow_schema(_PAIRS_SCHEMA)

    def screen_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_tile_batches(batches):
            if pairs := set(_candidate_pairs_for_tiles(tiles, bounds)):
                yield rows_to_record_batch(sorted(pairs), schema)

    contexts = _with_context_words(
        _filter_shared_keys(queries, sources, materializer), texts, bounds
    )
    chunk_id = F.pmod(F.hash("doc_id", "words"), "pieces")
    replicated = contexts.withColumn("own", chunk_id).withColumn(
        "other", _explode_range(F.col("copies"))
    )
    tile_id = F.expr(
        "if(is_source, other * bigint(pieces) + own, own * bigint(copies) + other)"
    )
    tiled = replicated.withColumn("tile", tile_id).repartition("key", "tile")
    return (
        tiled.sortWithinPartitions("key", "tile", "doc_id")
        .mapInArrow(screen_partition, _PAIRS_SCHEMA)
        .distinct()
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _filter_shared_keys(
    queries: DataFrame, sources: DataFrame, materializer: Materializer
) -> DataFrame:
    """Keep occurrences whose key appears in both a source document and a later query document.

    Adds the chunk counts of the row's own side (``pieces``) and of the opposite side (``copies``).
    """
    is_source = F.col("is_source")
    doc_id = F.col("doc_id")
    tagged_sources = sources.withColumn("is_source", F.lit(True))
    occurrences = queries.withColumn("is_source", F.lit(False)).union(tagged_sources)
    key_stats = occurrences.groupBy("key").agg(
        F.min(F.when(is_source, doc_id)).alias("earliest"),
        F.max(F.when(~is_source, doc_id)).alias("latest"),
        F.ceil(F.count_if(is_source) / _PLACES_PER_PIECE).cast("int").alias("offered"),
        F.ceil(F.count_if(~is_source) / _PLACES_PER_PIECE).cast("int").alias("asked"),
    )
    joined = occurrences.join(
        materializer(key_stats.filter("earliest < latest")).hint("shuffle_hash"), "key"
    )
    return joined.filter(
        "if(is_source, doc_id < latest, doc_id > earliest)"
    ).withColumns(
        {
            "pieces": F.expr("if(is_source, offered, asked)"),
            "copies": F.expr("if(is_source, asked, offered)"),
        }
    )


def _with_context_words(
    occurrences: DataFrame, texts: DataFrame, bounds: EditBounds
) -> DataFrame:
    """Add each occurrence's hashed context ``words`` and an ``anchors`` mask of its blocks.

    Hashes are salted with the key so that occurrences of different keys can be tested together.
    """
    schema = ddl_to_arrow_schema(_OCCURRENCES_SCHEMA)

    def iter_context_rows(
        doc_id: int, word_hashes: np.ndarray, doc_occurrences: list[list[int]]
    ) -> Iterator[tuple]:
        merged = defaultdict(list)
        for *group_key, first, last, other_first, other_last in doc_occurrences:
            merged[(*group_key, first // _MERGED_WORDS)] += (first, last), (
                other_first,
                other_last,
            )
        for (key, is_source, num_chunks, num_replicas, _), blocks in merged.items():
            start = max(0, min(first for first, _ in blocks) - bounds.margin(is_source))
            context = word_hashes[
                start : max(last for _, last in blocks) + bounds.margin(is_source)
            ]
            is_anchor = np.zeros(len(context), dtype=bool)
            for first, last in blocks:
                is_anchor[first - start : last - start] = True
            if len(context):
                group_key = key, bool(is_source), num_chunks, num_replicas
                yield *group_key, doc_id, (
                    context ^ key & 0xFFFFFFFF
                ).tobytes(), is_anchor.tobytes()

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(keep_punctuation=True)
        for batch in slices(batches):
            words = tokenizer(batch["text"].to_pylist())
            hashes = np.split(words.hashes().astype(np.uint32), words.bounds[1:])
            fields = (
                batch["places"].flatten().flatten().to_numpy().reshape(-1, len(names))
            )
            fields_by_doc = np.split(fields, np.cumsum(batch["places"].value_lengths()))
            rows = (
                row
                for doc_id, word_hashes, doc_fields in zip(
                    batch["doc_id"].to_pylist(), hashes, fields_by_doc
                )
                for row in iter_context_rows(doc_id, word_hashes, doc_fields.tolist())
            )
            while chunk := list(islice(rows, _PLACES_PER_PIECE)):
                yield rows_to_record_batch(chunk, schema)

    names = [
        "key",
        "is_source",
        "pieces",
        "copies",
        "first",
        "last",
        "other_first",
        "other_last",
    ]
    occurrence = F.array(*(F.col(name).cast("long") for name in names))
    occurrences_by_doc = occurrences.groupBy("doc_id").agg(
        F.collect_list(occurrence).alias("places")
    )
    grouped_docs = texts.join(occurrences_by_doc.hint("merge"), "doc_id").groupBy(
        "doc_id"
    )
    deduplicated = grouped_docs.agg(
        F.max("text").alias("text"), F.first("places").alias("places")
    )
    return deduplicated.mapInArrow(extract_contexts, _OCCURRENCES_SCHEMA)


def _iter_tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Tile]]:
    """Group sorted occurrences into complete tiles, batching small tiles together."""
    names = "key", "tile", "is_source", "doc_id", "words", "anchors"
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in names))
    )
    tiles, count = [], 0
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        tiles.append(([], []))
        for _, _, is_source, doc_id, words, anchors in tile_rows:
            context = AnchorContext(
                doc_id, np.frombuffer(words, np.uint32), np.frombuffer(anchors, bool)
            )
            tiles[-1][is_source].append(context)
            count += 1
        if count >= _OCCURRENCE_BATCH_SIZE:
            yield tiles
            tiles, count = [], 0
    yield tiles


def _candidate_pairs_for_tiles(
    tiles: Sequence[_Tile], bounds: EditBounds
) -> Iterator[tuple[int, int]]:
    all_queries = [query for queries, _ in tiles for query in queries]
    all_sources = sorted(
        (source for _, sources in tiles for source in sources), key=attrgetter("doc_id")
    )
    if all_queries and all_sources:
        flags = iter(bounds.may_repeat(all_queries, all_sources))
        for queries, sources in tiles:
            yield from _candidate_pairs(
                [query for query in queries if next(flags)], sources, bounds
            )


def _candidate_pairs(
    queries: Sequence[AnchorContext],
    sources: Sequence[AnchorContext],
    bounds: EditBounds,
) -> Iterator[tuple[int, int]]:
    queries = [
        query for query in queries if sources and sources[0].doc_id < query.doc_id
    ]
    if not queries:
        return
    queries = list(compress(queries, bounds.may_repeat(queries, sources)))
    if mid := len(sources) // 2:
        yield from _candidate_pairs(queries, sources[:mid], bounds)
        yield from _candidate_pairs(queries, sources[mid:], bounds)
    else:
        for query in queries:
            if bounds.has_words_for(query.words, sources[0].words):
                yield query.doc_id, sources[0].doc_id
