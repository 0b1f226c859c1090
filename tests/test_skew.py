"""Test that joins on skewed keys match a regular join and produce balanced partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.operators.skew import fits_broadcast, salted_left_join, look_up
from tests.compare import largest_partition_share, rows_of


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_regular_join(cluster, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -1 WHEN 2 THEN id END AS key"
    fact_df = cluster.range(20_000).selectExpr("id", key_expr)
    lookup_df = cluster.range(9000).selectExpr("int(id div 2) AS key", "id AS value")
    joined_df = look_up(fact_df, lookup_df, "key", ["id"], how)
    assert rows_of(joined_df) == rows_of(fact_df.join(lookup_df, "key", how))
    assert largest_partition_share(joined_df) < 0.2


def test_duplicate_rows_are_salted_by_input_partition_id(cluster):
    duplicates_df = cluster.range(0, 20_000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = cluster.range(20_000).toDF("key")
    assert (
        largest_partition_share(
            look_up(duplicates_df, lookup_df, "key", [spark_partition_id()])
        )
        < 0.2
    )


def test_only_tables_within_threshold_are_broadcast(spark, cluster):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9)) and not fits_broadcast(
        cluster.range(10)
    )


def test_left_join_salts_null_keys(cluster):
    fact_df = cluster.range(20_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    lookup_df = cluster.range(9000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(fact_df, lookup_df, "key", ["id"])
    assert rows_of(joined_df) == rows_of(fact_df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined_df) < 0.1
