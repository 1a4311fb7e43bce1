from collections import Counter

import pytest

from foldcast.llm import frames

EAGER_SPLIT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_skewed_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    for name, value in EAGER_SPLIT_CONF.items():
        session.conf.set(name, value)
    df = session.range(0, 6_000, 1, 4).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = frames.join_skewed_aggregate(df, df.groupBy("key").count(), "key")
    assert sum(row["count"] == 2_000 for row in joined_df.collect()) == 2_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(frames.with_join_hint(df), "id")
    )
    assert "SortMergeJoin" in get_executed_plan(
        df.join(frames.with_join_hint(df, frames.BROADCAST_BYTES // 10), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left"])
@pytest.mark.parametrize("words", [1, 16])
def test_bloom_filter_join_matches_plain_join_regardless_of_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "SIEVE_WORDS", words)
    df = spark.range(900).selectExpr(
        "id AS `odd.name`", "int(nullif(id % 600, 7)) AS key"
    )
    lookup_df = spark.range(0, 600, 3).selectExpr(
        "IF(id = 0, 1e12, id)::bigint AS key", "-id AS value"
    )
    assert Counter(frames.join_sparse(df, lookup_df, "key", how).collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_bloom_filter_has_low_false_positive_rate_at_ten_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1_024)
    bloom_filter_df, might_contain = frames._build_bloom_filter(
        spark.range(10_000), "id"
    )
    assert (
        spark.range(10_000).join(bloom_filter_df, might_contain, "left_semi").count()
        == 10_000
    )
    assert (
        spark.range(10_000, 20_000)
        .join(bloom_filter_df, might_contain, "left_semi")
        .count()
        < 700
    )
