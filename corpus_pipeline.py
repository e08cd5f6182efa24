"""Corpus pipeline: quality filtering, deduplication, source mixing, and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves the input columns,
including nulls and arbitrarily named extra columns. Text is never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stafflake.frames import materialize
from stafflake.llm.bpe import Codec, encode_documents
from stafflake.llm.corpus import read_documents
from stafflake.llm.exact_dedup import drop_exact_duplicates
from stafflake.llm.quality import filter_by_score
from stafflake.llm.queries import TOKENIZER_FILE, train_quality_model, plan_default_mix
from stafflake.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Keep all rows if there are no labels.

    Each row is scored independently on its text. Null text is treated as empty.
    """
    return filter_by_score(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Null text is treated as empty, null ids rank last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked if their SimHashes over 3-word shingles are within Hamming distance 3.
    Texts with no words form one cluster. Identical rows are reduced to one, but rows with a null
    id are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the default source mix, emitting each up to three times.

    Documents with no words are dropped. Null is treated as a separate source. Duplicate rows and
    rows with a null id are counted individually.
    """
    return plan_default_mix(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row, including duplicates.

    Null or empty text produces no tokens. Null ids are preserved.
    """
    encoded_df = encode_documents(docs, Codec(TOKENIZER_FILE))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the work directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
