"""Reports on users, repositories, pushes and files, from flattened events without placeholders.

All distinct counts are exact. Spark shuffles on both the grouping key and the counted value, so
hot keys such as bot accounts or popular repositories are distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.execution import checkpoint_to_parquet
from cupel.functions.times import epoch_hour, utc_date
from cupel.operators.cleaning import MISSING_TEXT, all_not_null
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import top_n_per_group
from cupel.operators.sequences import build_scd2_history
from cupel.plans.archive.gold import PUSH_EVENT_TYPE


def compute_user_totals(flat_events: DataFrame) -> DataFrame:
    """Aggregate each user's activity across the whole archive."""
    is_push = F.col("event_type") == PUSH_EVENT_TYPE
    return (
        flat_events.fillna(MISSING_TEXT, ["actor_login"])
        .groupBy("actor_login")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("unique_id").alias("n_events"),
            F.count_if(is_push).alias("n_pushes"),
            F.coalesce(F.sum(F.when(is_push, F.col("size"))), F.lit(0)).alias(
                "n_commits"
            ),
            F.count_distinct("pull_request.id").alias("n_pull_requests"),
            F.count_distinct("repo_id").alias("n_repos"),
            F.count_distinct(epoch_hour(F.col("created_at"))).alias("n_active_hours"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def compute_push_size_distribution(flat_events: DataFrame) -> DataFrame:
    """Compute the daily distribution of commits per push, deduplicating redelivered events."""
    pushes = (
        flat_events.where(
            (F.col("event_type") == PUSH_EVENT_TYPE)
            & all_not_null("unique_id", "size", "created_at")
        )
        .select("unique_id", _event_date(), F.col("size").alias("num_commits"))
        .distinct()
    )
    size_counts = pushes.groupBy("event_date", "num_commits").agg(
        F.count("*").alias("n_pushes")
    )
    day_window = Window.partitionBy("event_date")
    daily_total = F.sum("n_pushes").over(day_window)
    running_total = F.sum("n_pushes").over(day_window.orderBy("num_commits"))
    shares = {
        "share": F.col("n_pushes") / daily_total,
        "cumulative_share": running_total / daily_total,
    }
    return size_counts.withColumns(shares)


def rank_busiest_repositories(flat_events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` repositories by distinct events for each day and event type.

    Names and users are aggregated in a second pass over only the top repositories, which avoids
    shuffling those columns for all the others.
    """
    group_keys = ["event_date", "event_type"]
    repo_keys = [*group_keys, "repo_id"]
    events = (
        flat_events.where(all_not_null("unique_id", "repo_id", "created_at"))
        .fillna(MISSING_TEXT, ["event_type"])
        .select("*", _event_date())
    )
    event_counts = events.groupBy(*repo_keys).agg(
        F.count_distinct("unique_id").alias("n_events")
    )
    top_repos = top_n_per_group(
        event_counts, group_keys, [F.desc("n_events"), "repo_id"], count, "repo_rank"
    )
    return (
        lookup_join(
            events, checkpoint_to_parquet(top_repos, "busiest"), repo_keys, "inner"
        )
        .groupBy(*top_repos.columns)
        .agg(
            F.max("repo_name").alias("repo_name"),
            F.count_distinct("actor_login").alias("n_actors"),
        )
        .select(
            *group_keys, "repo_rank", "repo_id", "repo_name", "n_events", "n_actors"
        )
    )


def build_repository_name_history(flat_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of repository names with their validity intervals."""
    valid_events = flat_events.where(all_not_null("repo_id", "repo_name", "created_at"))
    return build_scd2_history(valid_events, "repo_id", "created_at", "repo_name")


def audit_files(flat_events: DataFrame) -> DataFrame:
    """Count null ids, null timestamps, late rows, new ids and redeliveries per hourly file."""
    lag_seconds = F.unix_seconds("file_hour") - F.unix_seconds("created_at")
    late_seconds = F.when(F.col("created_at") < F.col("file_hour"), lag_seconds)
    file_stats = flat_events.groupBy("file_hour").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("unique_id").isNull()).alias("n_null_ids"),
        F.count_if(F.col("created_at").isNull()).alias("n_bad_times"),
        F.count(late_seconds).alias("n_late"),
        F.max(late_seconds).alias("max_late_seconds"),
    )
    new_id_counts = (
        flat_events.where(all_not_null("unique_id"))
        .groupBy("unique_id")
        .agg(F.min("file_hour").alias("file_hour"))
        .groupBy("file_hour")
        .agg(F.count("*").alias("n_new_ids"))
    )
    audit = file_stats.join(new_id_counts, "file_hour", "left").fillna(0, ["n_new_ids"])
    n_redelivered = F.col("n_rows") - F.col("n_null_ids") - F.col("n_new_ids")
    return audit.withColumn("n_redelivered", n_redelivered)


def _event_date() -> Column:
    return utc_date(F.col("created_at")).alias("event_date")
