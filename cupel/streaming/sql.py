"""DuckDB reference queries that compute each streaming job's final output from the full inputs."""

from __future__ import annotations

from cupel.plans.air import sql as air
from cupel.plans.archive.sql import PARSED_LINES, TIMESTAMPED_EVENTS
from cupel.plans.notices.sql import FEED_NOTICES
from cupel.plans.sql_fragments import format_each, time_id_at
from cupel.plans.weather import sql as weather

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', happened) AS hour_start, coalesce(type, 'None') AS event_type,
       count(*) AS n_events, max(happened) AS last_event_at
FROM {TIMESTAMPED_EVENTS} WHERE happened IS NOT NULL GROUP BY ALL
"""

CLOSED_HOURS = f"""
SELECT hour_start, coalesce(type, 'None') AS event_type,
       count(*) FILTER (file_hour <= hour_start + INTERVAL 2 HOUR) AS n_in_time,
       count(*) FILTER (file_hour > hour_start + INTERVAL 2 HOUR) AS n_too_late
FROM (SELECT *, date_trunc('hour', happened) AS hour_start FROM {TIMESTAMPED_EVENTS})
WHERE happened IS NOT NULL GROUP BY ALL
"""

DISTINCT_EVENTS = f"""
SELECT DISTINCT unique_id, coalesce(event_type, 'None') AS event_type, created_at,
       coalesce(actor_login, 'None') AS actor_login, coalesce(org_id, 0) AS org_id,
       coalesce(repo_id, 0) AS repo_id, coalesce(repo_name, 'None') AS repo_name,
       coalesce(push_id, 0) AS push_id
FROM ({PARSED_LINES}) WHERE unique_id IS NOT NULL AND created_at IS NOT NULL
"""

DAILY_MEANS = f"""
SELECT location, utc_year, utc_month, utc_day, count(*) AS n_rows,
       {format_each('avg({0}_ppm) AS {0}_ppm_daily')}
FROM air_readings WHERE {air.GOLD_FILTER} GROUP BY ALL
"""

LATEST_WEATHER = f"""
SELECT {weather.LOCATION_ID} AS location_id, {time_id_at(weather.OBSERVED_AT)} AS time_id,
       {weather.OBSERVED_AT} AS observed_at, temp AS temperature, feels_like, humidity,
       sea_level AS above_sea_level, wind_speed, wind_gust
FROM weather_readings WHERE {weather.POSITIONED} AND datetime IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id, time_id
    ORDER BY datetime DESC, file_modified_at DESC, temp DESC NULLS LAST, feels_like DESC NULLS LAST,
             humidity DESC NULLS LAST, sea_level DESC NULLS LAST, wind_speed DESC NULLS LAST,
             wind_gust DESC NULLS LAST) = 1
"""

PM25_WITH_WEATHER = f"""
WITH a AS (
    SELECT {air.LOCATION_ID} AS location_id, {air.HOUR_START} AS hour_start, location, pm25_ppm
    FROM air_readings WHERE pm25_ppm IS NOT NULL
),
w AS (
    SELECT {weather.LOCATION_ID} AS location_id, {weather.OBSERVED_AT} AS observed_at,
           temp AS temperature, humidity, wind_speed
    FROM weather_readings
)
SELECT DISTINCT a.*, observed_at, temperature, humidity, wind_speed
FROM a JOIN w ON a.location_id = w.location_id AND observed_at >= hour_start
             AND observed_at < hour_start + INTERVAL 1 HOUR
"""

LANDED_FILES = f"""
SELECT string_split(object_key, '/')[-1] AS base_name, bucket_name, object_key, body,
       count(*) OVER (PARTITION BY base_name) AS n_notices
FROM ({FEED_NOTICES}) JOIN feed_objects USING (bucket_name, object_key)
QUALIFY row_number() OVER (PARTITION BY base_name ORDER BY published_at DESC, message_id DESC) = 1
"""

FACTS_FROM_FEED = f"WITH landed AS ({LANDED_FILES}) {air.FACTS_FROM_LANDED}"
