"""Predefined ``(spark, data_dir) -> DataFrame`` queries over the documents in a data directory.

Each query runs one operator on the whole corpus. Long outputs are replaced with digests so that
results are easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stafflake.llm import (
    bpe,
    exact_dedup,
    mixing,
    passages,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from stafflake.llm.corpus import read_documents, read_labels
from stafflake.operators.joins import attach

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labelled documents, holding out a third of them."""
    labels = read_labels(spark, data_dir, "quality").filter(~_in_fold(1, 3))
    return quality.fit_quality_model(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored = quality.score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, held_out=_in_fold(1, 3))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its toxic spans. A fifth of labels is held out."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return _select_predictions(
        scored.withColumn("spans", F.array_join(spans, ",")), held_out
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked = exact_dedup.mark_exact_duplicates(
        read_documents(spark, data_dir), keep="largest"
    )
    return marked.withColumn("text_sha256", F.sha2("content", 256)).drop("content")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group.

    Groups are connected components of fingerprints within a Hamming distance of three.
    """
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each occurrence of a passage of at least 50 words that appears in another document.

    For a repeat, ``other_doc_id`` is its source. A source is marked ``kept`` and references its
    first repeat.
    """
    repeats = passages.find_passages(read_documents(spark, data_dir))
    first_repeat = F.min(F.struct("doc_id", "start", "end", "words", "edits")).alias(
        "first"
    )
    sources = repeats.groupBy("source_doc_id", "source_start", "source_end").agg(
        first_repeat
    )
    occurrences = repeats.withColumn("kept", F.lit(False)).union(
        sources.select(
            "source_doc_id", "source_start", "source_end", "first.*", F.lit(True)
        )
    )
    return occurrences.toDF(
        *(name.replace("source_", "other_") for name in occurrences.columns)
    )


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with source weights cycling through 5, 2 and 1."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    return plan_default_mix(read_documents(spark, data_dir)).usage()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_documents(spark, data_dir)
    encoded = bpe.encode_documents(docs, bpe.Codec(TOKENIZER_FILE), decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets as ``kind:start:end``.

    Uses ``source`` as the owner and ``lang`` as the repository. Base detector matches are always
    listed. Each value classified as live also adds a span of kind ``live``.
    """
    docs = read_documents(spark, data_dir)
    findings = secret_scan.scan_secrets(
        docs, owner=F.col("source"), repository=F.col("lang")
    )
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    kinds = F.lit([*base_kinds, "live"])

    def collect_spans(condition: Column, kind: Column, start: str, end: str) -> Column:
        rank = F.array_position(kinds, kind).alias("rank")
        text = F.concat_ws(":", kind, start, end).alias("text")
        return F.collect_set(
            F.when(condition, F.struct(F.col(start).alias("start"), rank, text))
        )

    def format_spans(*span_arrays: Column) -> Column:
        return F.array_join(F.sort_array(F.concat(*span_arrays))["text"], ",")

    def count_base_spans(rank: int) -> Column:
        return F.size(F.filter(base, lambda span: span["rank"] == rank)).cast("long")

    kind, verdict = F.col("kind"), F.col("verdict")
    spans_by_doc = findings.groupBy("doc_id").agg(
        collect_spans(kind.isin(base_kinds), kind, "start", "end").alias("base"),
        collect_spans(verdict == "live", verdict, "value_start", "value_end").alias(
            "live"
        ),
        collect_spans(verdict == "example", verdict, "value_start", "value_end").alias(
            "example"
        ),
    )
    base, live, example = (
        F.coalesce(name, F.array()) for name in ("base", "live", "example")
    )
    return attach(docs.select("doc_id"), spans_by_doc.hint("merge"), ["doc_id"]).select(
        "doc_id",
        *(
            count_base_spans(rank).alias(f"n_{name}")
            for rank, name in enumerate(base_kinds, start=1)
        ),
        F.sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(base, live).alias("spans"),
        F.size(live).cast("long").alias("n_live"),
        F.size(example).cast("long").alias("n_example"),
    )
