"""Sketch-based statistics: approximate percentiles and distinct counts.

``percentile_approx`` keeps a mergeable quantile summary per group and
``approx_count_distinct`` a HyperLogLog++ sketch, so both aggregate map-side
and merge after the shuffle: memory per group is bounded however many rows a
group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare.functions import month_of, normalize_statement, utc_date

# Rank error of the quantile summaries is about 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_query_cost_percentiles(enriched: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of statement cost per account and warehouse."""
    q = F.percentile_approx("query_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.where(F.col("ran_on_warehouse") & F.col("query_cost").isNotNull())
        .groupBy("account_locator", "warehouse_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("account_locator", "warehouse_id", "n",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_duration_percentiles(history_clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile of execution time per warehouse and day."""
    q = F.percentile_approx("execution_time", [0.5, 0.95], accuracy)
    return (
        history_clean.where(F.col("warehouse_size").isNotNull() & F.col("execution_time").isNotNull())
        .groupBy("account_locator", "warehouse_id", utc_date("start_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("account_locator", "warehouse_id", "date", "n",
                F.col("_q")[0].cast("bigint").alias("p50_ms"), F.col("_q")[1].cast("bigint").alias("p95_ms"))
    )


def approx_distinct_users_daily(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active users (exact spelling) per account and day."""
    return history.groupBy("account_locator", utc_date("start_time").alias("date")).agg(
        F.approx_count_distinct("user_name", rsd).alias("distinct_users")
    )


def approx_distinct_statements(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct statements per account and month, ignoring case and white space."""
    return history.groupBy("account_locator", month_of(utc_date("start_time")).alias("month")).agg(
        F.approx_count_distinct(normalize_statement("query_text"), rsd).alias("distinct_statements")
    )


#: Size parameters of the stored sketches: distinct counts within about 1%, quantile ranks within about 0.5%.
DISTINCT_SKETCH_SIZE = 14
QUANTILE_SKETCH_SIZE = 800


def daily_usage_summaries(history: DataFrame) -> DataFrame:
    """One mergeable summary per account and day: statements, and sketches of users, statements and run times.

    Statement texts are hashed before any shuffle.
    """
    narrow = history.select(
        "account_locator", "query_id", utc_date("start_time").alias("date"), "user_name",
        F.xxhash64(normalize_statement("query_text")).alias("_statement"),
        F.when(F.col("warehouse_size").isNotNull(), F.col("execution_time")).alias("_run_ms"),
    )
    return narrow.dropDuplicates(["account_locator", "query_id"]).groupBy("account_locator", "date").agg(
        F.count(F.lit(1)).alias("queries"),
        F.count("_run_ms").alias("runs"),
        F.hll_sketch_agg("user_name", DISTINCT_SKETCH_SIZE).alias("users"),
        F.hll_sketch_agg("_statement", DISTINCT_SKETCH_SIZE).alias("statements"),
        F.kll_sketch_agg_bigint("_run_ms", QUANTILE_SKETCH_SIZE).alias("run_ms"),
    )


def trailing_usage_profile(summaries: DataFrame, window_days: int = 28) -> DataFrame:
    """Users, statements and run times of each account over the ``window_days`` days up to each day with statements.

    Merges the days' summaries, so a user or statement of several days counts once,
    and never reads the history.
    """
    recent = Window.partitionBy("account_locator").orderBy(F.unix_date("date")).rangeBetween(1 - window_days, 0)
    merged = summaries.select(
        "account_locator", "date",
        F.sum("queries").over(recent).alias("queries"),
        F.sum("runs").over(recent).alias("_runs"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(recent)).alias("distinct_users"),
        F.hll_sketch_estimate(F.hll_union_agg("statements").over(recent)).alias("distinct_statements"),
        F.kll_merge_agg_bigint("run_ms").over(recent).alias("_run_ms"),
    )
    at = lambda rank: F.when(F.col("_runs") > 0, F.kll_sketch_get_quantile_bigint("_run_ms", F.lit(rank)))
    return merged.select(
        "account_locator", "date", "queries", "distinct_users", "distinct_statements", at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms")
    )
