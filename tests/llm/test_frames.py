from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from rollcall.llm.frames import join_skewed_annotations
from rollcall.operators.frames import create_literal_df
from rollcall.storage.scratch import materialize


@pytest.fixture
def fixed_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("hot_host", ["hot", None])
def test_skewed_key_is_spread_across_partitions_without_aqe(
    spark, as_if_large, fixed_plans, hot_host
):
    hosts = [hot_host] * 300 + ["small", "unlisted"] * 2
    docs_df = create_literal_df(
        spark, list(enumerate(hosts)), "doc_id long, host string"
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("text", "group", "blocks"), lit("same"))
    )
    value_by_host = {hot_host: 1, "small": 2, "absent": 3}
    annotations_df = materialize(
        create_literal_df(spark, list(value_by_host.items()), "host string, value long")
    )

    result_df = join_skewed_annotations(
        docs_df,
        annotations_df,
        {"host": col("host")},
        lambda annotation: struct(annotation["value"].alias("value")),
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert result_df.columns == [*docs_df.columns, "value"]
    assert sorted((row.doc_id, row.value) for row in rows) == list(
        enumerate(map(value_by_host.get, hosts))
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
