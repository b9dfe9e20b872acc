from pyspark.sql import Window
from pyspark.sql import functions as F

from dustvane.llm.frames import salted_join, with_exclusive_prefix_sum
from dustvane.session import scoped_settings
from tests.comparing import assert_rows, collect_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def make_skewed_df(spark):
    """Create a DataFrame in which half of the rows have key 0."""
    return spark.range(20_000).withColumn("key", F.col("id") % 2 * F.col("id"))


def largest_partition_share(df) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_salted_join_matches_unsalted_join_and_avoids_skew(spark, as_if_large):
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        joined_df = salted_join(make_skewed_df(spark), lookup_df, ["key"], "left")
        assert_rows(
            joined_df,
            collect_rows(make_skewed_df(spark).join(lookup_df, "key", "left")),
        )
        assert largest_partition_share(joined_df) < 0.2


def test_prefix_sum_matches_window_sum_and_avoids_skew(spark, as_if_large):
    sort_hash = F.xxhash64(F.col("id") % 5000)
    amount = F.col("id") % 7
    expected_sum = (
        F.sum(amount).over(Window.partitionBy("key").orderBy(sort_hash, "id")) - amount
    )
    with scoped_settings(spark, MANY_PARTITIONS_CONF):
        result_df = with_exclusive_prefix_sum(
            make_skewed_df(spark), "key", sort_hash, "id", amount, "before"
        )
        assert_rows(
            result_df,
            collect_rows(make_skewed_df(spark).withColumn("before", expected_sum)),
        )
        assert largest_partition_share(result_df) < 0.2
