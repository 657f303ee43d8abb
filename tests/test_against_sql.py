"""Check every job expressible in SQL against its DuckDB reference query on the same inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cupel.plans.air import queries as air
from cupel.plans.air import sql as air_sql
from cupel.plans.archive import queries as archive
from cupel.plans.archive import sql as archive_sql
from cupel.plans.language import queries as language
from cupel.plans.language import sql as language_sql
from cupel.plans.notices import queries as notices
from cupel.plans.notices import sql as notices_sql
from cupel.plans.shipping import queries as shipping
from cupel.plans.shipping import sql as shipping_sql
from cupel.plans.weather import queries as weather
from cupel.plans.weather import sql as weather_sql
from cupel.sources.schemas import INPUTS
from cupel.streaming import queries as streaming
from cupel.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, write_inputs

SQL_BY_JOB = {
    shipping.ship_raw_profile: shipping_sql.COLUMN_COMPLETENESS,
    shipping.ship_header_describe: shipping_sql.HEADER_STATISTICS,
    shipping.hazmat_sorted_preview: shipping_sql.HAZMAT_PREVIEW,
    shipping.ship_header_silver: shipping_sql.SILVER_HEADERS,
    shipping.ship_hazmat_silver: shipping_sql.SILVER_HAZMAT,
    shipping.ship_cargo_silver: shipping_sql.SILVER_CARGO,
    shipping.ship_gold: shipping_sql.GOLD_SHIPMENTS,
    shipping.ship_container_gold: shipping_sql.GOLD_CONTAINERS,
    shipping.ship_header_warehouse: shipping_sql.WAREHOUSE_HEADERS,
    shipping.ship_warehouse_load: shipping_sql.WAREHOUSE_TOTALS,
    shipping.ship_lake_run: shipping_sql.LAYER_COUNTS,
    shipping.ship_header_upsert: shipping_sql.CURRENT_SHIPMENTS,
    shipping.ship_gold_refresh: shipping_sql.LATE_HAZMAT_CHANGES,
    shipping.hazmat_delay_summary: shipping_sql.DELAY_BY_MONTH,
    shipping.hazmat_class_delay: shipping_sql.DELAY_BY_CLASS,
    shipping.ship_date_audit: shipping_sql.DATE_AUDIT,
    shipping.ship_join_coverage: shipping_sql.JOIN_COVERAGE,
    shipping.ship_dedupe_losses: shipping_sql.DEDUPE_LOSSES,
    archive.archive_json_ingest: archive_sql.INGESTED_EVENTS,
    archive.archive_schema_discovery: archive_sql.JSON_PATH_TYPES,
    archive.archive_silver_full: archive_sql.SILVER_EVENTS,
    archive.archive_silver_payload: archive_sql.SILVER_PAYLOADS,
    archive.event_payload_join: archive_sql.EVENTS_WITH_PAYLOADS,
    archive.commit_rows: archive_sql.COMMITS,
    archive.event_type_per_hour: archive_sql.EVENT_TYPE_PER_HOUR,
    archive.events_per_user_hour: archive_sql.EVENTS_PER_USER_HOUR,
    archive.commits_per_push: archive_sql.COMMITS_PER_PUSH,
    archive.archive_star_schema: archive_sql.STAR_FACT,
    archive.star_event_dimension: archive_sql.EVENT_DIMENSION,
    archive.star_name_dimensions: archive_sql.NAME_DIMENSIONS,
    archive.star_commits_dimension: archive_sql.COMMITS_DIMENSION,
    archive.star_payload_dimension: archive_sql.PAYLOAD_DIMENSION,
    archive.star_org_daily_report: archive_sql.ORG_DAILY_REPORT,
    archive.star_key_conflicts: archive_sql.KEY_CONFLICTS,
    archive.archive_lake_run: archive_sql.TABLE_COUNTS,
    archive.archive_silver_merge: archive_sql.DEDUPLICATED_EVENTS,
    archive.archive_gold_late_refresh: archive_sql.REFRESHED_HOURS,
    archive.user_activity_totals: archive_sql.USER_TOTALS,
    archive.push_size_breakdown: archive_sql.PUSH_SIZES,
    archive.top_repos_daily: archive_sql.BUSIEST_REPOSITORIES,
    archive.repo_name_history: archive_sql.REPOSITORY_NAME_HISTORY,
    archive.archive_file_audit: archive_sql.FILE_AUDIT,
    language.language_token_profile: language_sql.TOKEN_PROFILE,
    weather.city_coordinates: weather_sql.CITY_COORDINATES,
    weather.weather_bronze: weather_sql.BRONZE_RESPONSES,
    weather.weather_bronze_to_silver: weather_sql.SILVER_OBSERVATIONS,
    weather.weather_gold: weather_sql.GOLD_OBSERVATIONS,
    weather.weather_daily_summary: weather_sql.DAILY_SUMMARY,
    weather.weather_field_drift: weather_sql.FIELD_DRIFT,
    weather.weather_poll_coverage: weather_sql.POLL_COVERAGE,
    air.air_feed_to_silver: air_sql.SILVER_READINGS,
    air.air_feed_rejections: air_sql.REJECTED_LINES,
    air.new_silver_files: air_sql.NEW_FILES,
    air.air_gold_increment: air_sql.NEW_FACTS,
    air.air_fact_rebuild: air_sql.ALL_FACTS,
    air.air_fact_true_calendar: air_sql.FACTS_BY_CALENDAR_PERIOD,
    air.air_fact_upsert: air_sql.CORRECTED_FACTS,
    air.air_location_dimension: air_sql.LOCATION_DIMENSION,
    air.air_time_dimension: air_sql.TIME_DIMENSION,
    air.air_weather_lake_run: air_sql.GOLD_STATUS,
    air.air_period_means: air_sql.MEANS_BY_PERIOD,
    air.air_city_daily_ranking: air_sql.MOST_POLLUTED_CITIES,
    air.air_reporting_gaps: air_sql.REPORTING_GAPS,
    air.air_load_audit: air_sql.LOAD_AUDIT,
    air.air_station_identity: air_sql.STATION_IDENTITIES,
    air.air_nearest_poll_site: air_sql.NEAREST_POLL_SITES,
    air.air_weather_hourly: air_sql.AIR_WEATHER_JOIN,
    air.air_weather_correlation: air_sql.CORRELATIONS,
    notices.object_event_lookup: notices_sql.OBJECT_LOOKUPS,
    notices.feed_reconciliation: notices_sql.FEED_FILE_STATUSES,
    streaming.stream_event_type_per_hour: streaming_sql.HOURLY_COUNTS,
    streaming.stream_closed_hours: streaming_sql.CLOSED_HOURS,
    streaming.stream_archive_silver: streaming_sql.DISTINCT_EVENTS,
    streaming.stream_air_daily_means: streaming_sql.DAILY_MEANS,
    streaming.stream_weather_gold: streaming_sql.LATEST_WEATHER,
    streaming.stream_air_weather_join: streaming_sql.PM25_WITH_WEATHER,
    streaming.feed_landing: streaming_sql.LANDED_FILES,
    streaming.air_feed_to_gold: streaming_sql.FACTS_FROM_FEED,
    archive.archive_silver_to_gold: archive_sql.HOURLY_GOLD_TOTALS,
    weather.weather_replies_to_gold: weather_sql.GOLD_FROM_RESPONSES,
    air.air_weather_warehouse_load: air_sql.WAREHOUSE_TOTALS,
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, odd_dir, tmp_path_factory
) -> Iterator[dict]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    empty_dir = write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUTS, ())
    )
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(job, tables: str) -> None:
        assert_matches_sql(
            job(spark, data_dirs[tables]), SQL_BY_JOB[job], data_dirs[tables]
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        futures: dict[str, Future] = {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(request, comparisons, job, tables):
    comparisons[request.node.name].result()
