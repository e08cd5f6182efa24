"""Tests that hot key salting uses a bounded number of buckets and preserves join results."""

from pyspark.sql import functions as F

from stafflake.operators.skew import SALT_COLUMN, HotKeys
from stafflake.plans.quality import invalid_employees
from stafflake.session import scoped_settings
from tests.support import DAY_1, row_multiset


def test_hot_null_key_is_salted_and_still_matches_in_join(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 30) AS key"
    )
    lookup_df = spark.range(20).selectExpr("nullif(id, 0) AS key", "-id AS value")
    hot_keys = HotKeys.of(skewed_df, ["key"])
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        sum(num_buckets for _, num_buckets in hot_keys.pieces.collect())
        <= 2 * num_partitions
    )
    assert (
        max(
            row_multiset(
                hot_keys.scatter(skewed_df, ["id"]), "key", SALT_COLUMN
            ).values()
        )
        < 6000 / num_partitions
    )
    expected_value = F.when(
        F.coalesce("key", F.lit(0)) < 20, -F.coalesce("key", F.lit(0))
    )
    assert row_multiset(hot_keys.join(skewed_df, lookup_df, ["id"])) == row_multiset(
        skewed_df.withColumn("value", expected_value)
    )


def test_null_and_duplicate_ids_do_not_skew_partitions_without_aqe(spark):
    num_rows = 9000
    bronze_df = spark.range(num_rows).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS id",
        "string(id) AS nome",
        *(
            f"string(NULL) AS {name}"
            for name in ("idade", "cargo", "data_de_admissao", "area")
        ),
        f"'{DAY_1}' AS dt_ingestao",
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with scoped_settings(spark, settings):
        invalid_df = invalid_employees(bronze_df).withColumn(
            "task", F.spark_partition_id()
        )
        assert max(row_multiset(invalid_df, "task").values()) < num_rows / 10
        assert row_multiset(invalid_df, "faults") == {
            ("missing_id",): 3000,
            ("repeated_id",): 3000,
        }
