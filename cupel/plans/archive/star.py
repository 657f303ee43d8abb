"""Build a star schema from the silver events: one fact table and six dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.execution import run_concurrently
from cupel.functions.times import DAY_PARTS, utc_date
from cupel.operators.cleaning import MISSING_NUMBER, fill_placeholders
from cupel.operators.shaping import unpivot_records
from cupel.sinks.table import Table

_EVENT_COLUMNS = ("unique_id", "event_type", "created_at", *DAY_PARTS)
_COMMIT_ARRAY_COLUMNS = ("commits_author", "commits_distinct", "commits_message")
_PUSH_COLUMNS = ("push_id", *_COMMIT_ARRAY_COLUMNS, "ref", "ref_type", "size")

FACT_COLUMNS = (*_EVENT_COLUMNS, "actor_login", "org_id", "repo_id", *_PUSH_COLUMNS)
# Dimensions that consist of a key column and a name column.
NAME_DIMENSIONS = {
    "actor": ("actor_login", "actor_display"),
    "org": ("org_id", "org_login"),
    "repo": ("repo_id", "repo_name"),
}
DIMENSIONS = {
    "event": _EVENT_COLUMNS,
    **NAME_DIMENSIONS,
    "commits": _PUSH_COLUMNS,
    "payload": (
        "push_id",
        "action",
        "comment",
        "description",
        "master_branch",
        "pull_request",
    ),
}


def build_fact(silver: DataFrame) -> DataFrame:
    """Build one fact row per event, filling null keys so every row joins to every dimension."""
    return fill_placeholders(silver.select(*FACT_COLUMNS))


def build_dimension(silver: DataFrame, name: str) -> DataFrame:
    """Return the distinct rows of the dimension defined by ``DIMENSIONS[name]``."""
    return fill_placeholders(silver.select(*DIMENSIONS[name])).distinct()


def build_star_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the fact table and all six dimensions, keyed by folder name."""
    return {
        "fact": build_fact(silver),
        **{f"dim_{name}": build_dimension(silver, name) for name in DIMENSIONS},
    }


def write_dimension(silver: DataFrame, name: str, gold_folder: str) -> DataFrame:
    """Overwrite one dimension table and return the stored rows."""
    return Table(silver.sparkSession, f"{gold_folder}/dim_{name}").store(
        build_dimension(silver, name)
    )


def write_star(silver: DataFrame, gold_folder: str) -> dict[str, DataFrame]:
    """Overwrite all seven tables and return the stored rows, keyed by table name.

    Each write scans only its own columns, which is cheaper than caching the wide silver rows.
    """
    spark = silver.sparkSession
    tables = build_star_tables(silver)
    writes = (
        partial(Table(spark, f"{gold_folder}/{name}").store, tables[name])
        for name in tables
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def extract_dimension_members(silver: DataFrame) -> DataFrame:
    """Unpivot each event's name dimensions to (``dimension``, ``member_key``, ``member_name``)."""
    members = unpivot_records(
        {
            "dimension": F.lit(dimension),
            "member_key": F.col(key_col).cast("string"),
            "member_name": name_col,
        }
        for dimension, (key_col, name_col) in NAME_DIMENSIONS.items()
    )
    return silver.select(members)


def find_key_conflicts(members: DataFrame) -> DataFrame:
    """Find dimension keys with multiple names, which would fan out fact rows in a join."""
    keys = ("dimension", "member_key")
    name_counts = members.groupBy(*keys, "member_name").count()
    key_stats = name_counts.groupBy(*keys).agg(
        F.count("*").alias("n_names"),
        F.min("member_name").alias("least_name"),
        F.max("member_name").alias("greatest_name"),
        F.sum("count").alias("n_rows"),
    )
    return key_stats.where(F.col("n_names") > 1)


def build_org_daily_report(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Aggregate activity per organisation and day.

    Both sides are aggregated before the join, so an organisation with multiple names gets an
    array of names instead of duplicated fact rows.
    """
    activity = (
        facts.where(
            (F.col("org_id") != MISSING_NUMBER) & F.col("created_at").isNotNull()
        )
        .groupBy("org_id", utc_date(F.col("created_at")).alias("event_date"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("actor_login").alias("n_actors"),
            F.count_distinct("repo_id").alias("n_repos"),
            F.sum("size").alias("n_commits"),
        )
    )
    logins = F.sort_array(F.collect_set("org_login")).alias("org_logins")
    return activity.join(orgs.groupBy("org_id").agg(logins), "org_id").select(
        "org_id",
        "event_date",
        "org_logins",
        "n_events",
        "n_actors",
        "n_repos",
        "n_commits",
    )
