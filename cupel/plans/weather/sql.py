"""Reference DuckDB queries for the weather jobs, over views named after the inputs."""

from __future__ import annotations

from collections.abc import Callable

from cupel.plans.sql_fragments import (
    has_position,
    hour_parts,
    json_integer,
    json_number,
    json_object,
    json_text,
    location_id,
    time_id_at,
)

LOCATION_ID = location_id("lat", "lon")
POSITIONED = has_position("lat", "lon")
OBSERVED_AT = "make_timestamp(datetime * 1000000)"

_PARSED_RESPONSES = (
    f"(SELECT site_id, run_at, {json_object('body')} AS j FROM weather_responses)"
)
_IS_SUCCESS = (
    f"coalesce({json_number('j', 'cod')} = 200, {json_text('j', 'cod')} = '200')"
)
_DISTINCT_READINGS = f"""(
SELECT DISTINCT * EXCLUDE (source_file, file_modified_at) FROM weather_readings
WHERE {POSITIONED} AND {{condition}})
"""


def _fields(extract: Callable[[str, str], str], paths: str) -> str:
    return ", ".join(
        f"{extract('j', path)} AS {path.replace('.', '_')}" for path in paths.split()
    )


CITY_COORDINATES = """
WITH offers AS (
    SELECT site_id, state, country, unnest(candidates) AS c,
           generate_subscripts(candidates, 1) AS place
    FROM poll_sites
),
matches AS (
    SELECT site_id, CAST(place AS INT) AS candidate_rank, c.lat AS city_lat, c.lon AS city_lon
    FROM offers
    WHERE place <= 5
      AND CASE WHEN country <> 'US' THEN c.country = country ELSE c.state = state END
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY place) = 1
)
SELECT site_id, city, candidate_rank, city_lat, city_lon
FROM poll_sites LEFT JOIN matches USING (site_id)
"""

BRONZE_RESPONSES = f"""
SELECT site_id, list_index, {hour_parts('run_at')},
       CASE WHEN json_type(j, '$.weather') = 'ARRAY' THEN [
           struct_pack(id := TRY_CAST({json_integer('w', 'id')} AS INT),
                       main := {json_text('w', 'main')},
                       description := {json_text('w', 'description')})
           FOR w IN json_extract(j, '$.weather[*]')] END AS weather,
       {_fields(json_text, 'base')}, {_fields(json_integer, 'visibility dt timezone id')},
       {_fields(json_text, 'name cod')},
       {_fields(json_number, 'coord.lon coord.lat main.temp main.feels_like main.temp_min')},
       {_fields(json_number, 'main.temp_max main.pressure main.humidity')},
       {_fields(json_number, 'wind.speed wind.deg wind.gust clouds.all')},
       {_fields(json_integer, 'sys.type sys.id')}, {_fields(json_text, 'sys.country')},
       {_fields(json_integer, 'sys.sunrise sys.sunset')}
FROM {_PARSED_RESPONSES} LEFT JOIN poll_sites USING (site_id) WHERE j IS NOT NULL
"""

SILVER_OBSERVATIONS = f"""
SELECT {json_number('j', 'coord.lon')} AS lon, {json_number('j', 'coord.lat')} AS lat,
       {json_number('j', 'main.temp')} AS temp, {json_number('j', 'main.feels_like')} AS feels_like,
       {json_number('j', 'main.humidity')} AS humidity,
       {json_number('j', 'main.sea_level')} AS sea_level,
       {json_number('j', 'main.grnd_level')} AS grnd_level,
       {_fields(json_number, 'wind.speed wind.gust')}, {json_integer('j', 'dt')} AS datetime,
       min(run_at) AS first_run_at
FROM {_PARSED_RESPONSES} WHERE {_IS_SUCCESS} GROUP BY ALL
"""

GOLD_OBSERVATIONS = f"""
SELECT temp AS temperature, feels_like, humidity, sea_level AS above_sea_level, wind_speed,
       wind_gust, {time_id_at(OBSERVED_AT)} AS time_id, {LOCATION_ID} AS location_id
FROM {_DISTINCT_READINGS.format(condition="file_modified_at > TIMESTAMP '2012-08-30'")}
"""

GOLD_FROM_RESPONSES = f"""
SELECT temp AS temperature, feels_like, humidity, sea_level AS above_sea_level, wind_speed,
       wind_gust, {time_id_at(OBSERVED_AT)} AS time_id, {LOCATION_ID} AS location_id
FROM ({SILVER_OBSERVATIONS}) WHERE {POSITIONED}
"""

DAILY_SUMMARY = f"""
SELECT {LOCATION_ID} AS location_id, CAST({OBSERVED_AT} AS DATE) AS weather_date,
       count(*) AS n_readings, count(DISTINCT hour({OBSERVED_AT})) AS n_hours,
       min(temp) AS min_temperature, avg(temp) AS mean_temperature, max(temp) AS max_temperature,
       avg(humidity) AS mean_humidity, avg(wind_speed) AS mean_wind_speed,
       max(wind_gust) AS max_wind_gust
FROM {_DISTINCT_READINGS.format(condition='datetime IS NOT NULL')} GROUP BY ALL
"""

FIELD_DRIFT = f"""
WITH RECURSIVE replies AS (SELECT * FROM {_PARSED_RESPONSES} WHERE j IS NOT NULL),
nodes(site_id, run_at, path, j) AS (
    SELECT site_id, run_at, CAST(NULL AS VARCHAR), j FROM replies
    UNION ALL
    SELECT site_id, run_at, unnest([concat_ws('.', path, k) FOR k IN json_keys(j)]),
           unnest(json_extract(j, '$.*'))
    FROM nodes WHERE json_type(j) = 'OBJECT'
)
SELECT path AS field_path, count(*) AS n_replies, count(DISTINCT site_id) AS n_sites,
       count(*) / (SELECT count(*) FROM replies) AS "share",
       min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM nodes WHERE json_type(j) NOT IN ('OBJECT', 'NULL') GROUP BY path
"""

POLL_COVERAGE = f"""
WITH replies AS (
    SELECT date_trunc('hour', run_at) AS run_hour, site_id,
           bool_or(coalesce({_IS_SUCCESS}, false)) AS answered
    FROM {_PARSED_RESPONSES} GROUP BY ALL
),
expected AS (
    SELECT site_id, list_index, unnest((SELECT list(DISTINCT run_hour) FROM replies)) AS run_hour
    FROM poll_sites
)
SELECT run_hour, list_index, count(*) AS n_sites, count(*) FILTER (answered) AS n_answered,
       count(*) FILTER (NOT answered) AS n_failed, count(*) FILTER (answered IS NULL) AS n_skipped
FROM expected LEFT JOIN replies USING (run_hour, site_id) GROUP BY ALL
"""
