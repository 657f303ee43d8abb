"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cupel.operators.joins import lookup_join
from cupel.plans.air import facts
from cupel.plans.air.readings import filter_for_gold
from cupel.plans.archive import bronze, estimates, gold, silver
from cupel.plans.language.model import LanguageModel
from cupel.plans.shipping import gold as shipping_gold
from cupel.plans.shipping import queries as shipping
from cupel.plans.shipping.silver import clean, read_manifests
from cupel.sources.inputs import read_input, read_years
from tests.support import write_text_files


@pytest.fixture
def plan(capsys, settings):
    """Return a function that captures physical plans, with auto-broadcast off to mimic large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_hourly_counts_read_two_columns_and_shuffle_once(spark, odd_dir, plan):
    events_df = silver.silver_events(read_input(spark, odd_dir, "archive_events"))
    plan_text = plan(gold.event_type_per_hour(events_df))
    assert "ReadSchema: struct<type:string,created_at:string>" in plan_text
    assert plan_text.count("Exchange") == 1


def test_three_manifest_tables_are_deduplicated_and_joined_in_one_shuffle(
    spark, odd_dir, plan
):
    plan_text = plan(
        shipping_gold.build_shipments(clean(read_manifests(spark, odd_dir)))
    )
    assert plan_text.count("Exchange") == 1 and "partial_min" in plan_text
    assert plan_text.count("PushedFilters: [IsNotNull(identifier)") == 3
    assert "vessel_name" not in plan_text


def test_read_years_prunes_partitions_and_numbers_csv_rows_without_shuffle(
    spark, tmp_path, plan
):
    write_text_files(
        tmp_path, {"ship_cargo/identifier_year=2019/1.csv": "identifier\n1\n"}
    )
    plan_text = plan(read_years(spark, str(tmp_path), "ship_cargo", [2019]))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2019", plan_text)
    assert "hashpartitioning" not in plan_text


def test_period_means_push_down_filters_and_aggregate_before_window(
    spark, odd_dir, plan
):
    readings_df = filter_for_gold(read_input(spark, odd_dir, "air_readings"))
    plan_text = plan(facts.compute_period_means(readings_df, facts.DATE_PART_KEYS))
    assert "EqualTo(utc_year,2022)" in plan_text and "In(utc_month, [8,9])" in plan_text
    assert plan_text.count("Exchange") == 2
    assert plan_text.rindex("Window") < plan_text.index("HashAggregate")


def test_sketch_aggregation_coalesces_input_and_prunes_nested_fields(
    spark, odd_dir, plan
):
    flat_df = silver.flatten(read_input(spark, odd_dir, "archive_events"))
    plan_text = plan(estimates.build_hourly_summaries(flat_df))
    assert re.search(r"partial_hll_sketch_agg.*Coalesce", plan_text, re.DOTALL)
    assert "actor:struct<login:string>,repo:struct<id:bigint>>" in plan_text


def test_filter_does_not_duplicate_json_parsing(spark, odd_dir, plan):
    parsed_df = bronze.parse_lines(read_input(spark, odd_dir, "archive_lines"))
    plan_text = plan(parsed_df.where("event.id > '1'").select("event.*"))
    fallback_parse, primary_parse = (
        line for line in plan_text.splitlines() if "from_json" in line
    )
    assert primary_parse.count("from_json") == 1
    assert fallback_parse.index("CASE WHEN") < fallback_parse.index("from_json")


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(shipping.hazmat_sorted_preview(spark, odd_dir))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan_text, re.DOTALL)


def test_classify_uses_no_shuffle_or_python_udf(spark, odd_dir, plan):
    samples_df = read_input(spark, odd_dir, "message_samples")
    assert not re.search(
        "Exchange|Python", plan(LanguageModel.learn(samples_df).classify(samples_df))
    )


def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(spark, settings, plan):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    df = spark.range(60_000).select(skewed_key, F.xxhash64("id").alias("value"))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)
