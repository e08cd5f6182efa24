"""Test the corpus pipeline stages on sample documents, edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from stafflake.frames import materialize
from tests.llm.support import documents, read_stored_rows, text_of


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    sample = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_stored_rows(small_dir, "documents")
    ]
    high_quality_ids = {
        row["doc_id"] for row in read_stored_rows(small_dir, "labels") if row["quality"]
    }
    long_text = " ".join(
        text for doc_id, text, _ in sample if doc_id in high_quality_ids
    )
    edge_cases = [
        (900, None),
        (901, ""),
        (902, long_text),
        (902, long_text),
        (903, long_text + " end"),
    ]
    edge_cases += [(None, text_of(1, 9))]
    docs_df = documents(spark, sample + edge_cases)
    results = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, small_dir))
        results.append(docs_df.collect())
    counts = (Counter(row.doc_id for row in rows) for rows in results)
    filtered, exact_deduped, near_deduped, mixed, encoded = counts

    assert len(high_quality_ids - set(filtered)) <= 0.05 * len(
        high_quality_ids
    ) and len(filtered) < len(sample)
    assert exact_deduped <= filtered
    filtered_texts = {row.text or "" for row in results[0]}
    assert sorted(row.text or "" for row in results[1]) == sorted(filtered_texts)
    assert near_deduped <= exact_deduped and (
        near_deduped[902],
        exact_deduped[903],
        near_deduped[903],
    ) == (1, 1, 0)
    assert set(results[3]) < set(results[2]) and 1 < max(mixed.values()) <= 3
    assert encoded == mixed
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in results[4])


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
