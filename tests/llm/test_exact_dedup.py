"""Compare exact deduplication with Python and SQL reference implementations."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from stafflake.llm import exact_dedup, queries
from stafflake.session import scoped_settings
from tests.llm.support import documents, uses_python_udf
from tests.support import row_multiset

LONG_TEXT = "é" * 1_000_000
ROWS = [
    *((doc_id, "the hot text") for doc_id in range(100, 700)),
    *[(699, "the hot text"), (100, "the hot text"), (None, "the hot text")],
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (5, "A"),
        (None, "alone"),
        (None, "alone"),
    ],
    *[(6, LONG_TEXT + "x"), (7, LONG_TEXT + "y"), (-(2**63), LONG_TEXT + "x")],
]


def expected_marks(rows, pick):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        keep_id = pick((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_keeps_exactly_one_row_per_text(spark, keep, pick):
    marked_df = exact_dedup.mark_exact_duplicates(documents(spark, ROWS), keep=keep)
    assert not uses_python_udf(marked_df)
    assert row_multiset(marked_df.drop("content")) == expected_marks(ROWS, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    rows = [(doc_id, "x" * 50 + str(doc_id % 7)) for doc_id in range(300)]
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.length(*columns).cast("long"))
    marked_df = exact_dedup.mark_exact_duplicates(documents(spark, rows))
    assert row_multiset(marked_df.drop("content")) == expected_marks(rows, min)


def test_retained_rows_are_unchanged(spark):
    docs_df = documents(
        spark, [(1, " Some\n\xa0TEXT"), (2, "some text"), (3, None), (4, "\t")]
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        docs_df, exact_dedup.fold_case_and_spacing
    )
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df) == row_multiset(
        docs_df.filter("doc_id IN (1, 3)")
    )


def test_hot_key_is_spread_across_partitions(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 2 = 0, 0, id)) AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts = row_multiset(
            exact_dedup.mark_exact_duplicates(docs_df),
            F.spark_partition_id(),
            "group_size",
        )
    assert (
        len([partition_id for partition_id, group_size in counts if group_size == 4500])
        >= 3
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert row_multiset(queries.exact_duplicates(spark, medium_dir)) == Counter(
        expected
    )
