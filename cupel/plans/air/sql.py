"""DuckDB reference queries for the air-quality jobs, run over views named after the inputs."""

from __future__ import annotations

from cupel.plans.sql_fragments import (
    format_each,
    parse_timestamp_strict,
    round_coordinate,
    has_position,
    json_number,
    json_object,
    json_text,
    location_id,
    time_id_at,
)
from cupel.plans.weather import sql as weather

READING_COLUMNS = format_each("{0}_ppm")
LOCATION_ID = location_id("latitude", "longitude")
HAS_POSITION = has_position("latitude", "longitude")
GOLD_FILTER = f"utc_year = 2022 AND utc_month IN (8, 9) AND {HAS_POSITION}"
HOUR_START = parse_timestamp_strict(
    "printf('%04d-%02d-%02d %02d', utc_year, utc_month, utc_day, utc_hour)",
    "%Y-%m-%d %H",
)

_TIME_ID = "(utc_year || '-' || utc_month || '-' || utc_day || '-' || utc_hour)"
_WATERMARK = "TIMESTAMP '2022-09-01'"
_DISTINCT_AIR = (
    "(SELECT DISTINCT * EXCLUDE (source_file, file_modified_at) FROM air_readings)"
)
_DEDUPE_COLUMNS = f"location, city, country, utc_year, utc_month, utc_day, utc_hour, {READING_COLUMNS}"
_POLLUTANT_NAMES = format_each("'{0}'")
_UNPIVOT_POLLUTANTS = (
    f"unnest([{_POLLUTANT_NAMES}]) AS pollutant, unnest([{READING_COLUMNS}]) AS reading"
)


def _period_means_sql(**partition_cols_by_period: str) -> str:
    return ", ".join(
        format_each(
            f"avg({{0}}_ppm) OVER (PARTITION BY location, {partition_cols}) AS {{0}}_ppm_{period}"
        )
        for period, partition_cols in partition_cols_by_period.items()
    )


def _facts_sql(condition: str, readings: str = "air_readings") -> str:
    return f"""
SELECT {_TIME_ID} AS time_id, utc_year, {LOCATION_ID} AS location_id, {READING_COLUMNS},
       {_period_means_sql(daily='utc_day', monthly='utc_month', yearly='utc_year')}
FROM {readings} WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY location_id, {_DEDUPE_COLUMNS}) = 1
"""


ALL_FACTS = _facts_sql(GOLD_FILTER)
NEW_FACTS = _facts_sql(f"{GOLD_FILTER} AND file_modified_at > {_WATERMARK}")

FACTS_BY_CALENDAR_PERIOD = f"""
SELECT {_TIME_ID} AS time_id, utc_year, location_id, {READING_COLUMNS},
       {_period_means_sql(daily='utc_month, utc_day', monthly='utc_month', yearly='utc_year')}
FROM (SELECT DISTINCT {LOCATION_ID} AS location_id, {_DEDUPE_COLUMNS} FROM air_readings WHERE {GOLD_FILTER})
"""

CORRECTED_FACTS = f"""
WITH latest AS (
    SELECT *, {LOCATION_ID} AS location_id, {_TIME_ID} AS time_id FROM air_readings
    WHERE {GOLD_FILTER} AND location IS NOT NULL AND utc_day IS NOT NULL AND utc_hour IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location, location_id, time_id
                         ORDER BY file_modified_at DESC) = 1
),
merged AS (
    SELECT location, location_id, time_id, utc_year, utc_month, utc_day,
           {format_each('max({0}_ppm) AS {0}_ppm')}
    FROM latest GROUP BY ALL
)
SELECT location, location_id, time_id, utc_year, {READING_COLUMNS},
       {_period_means_sql(daily='utc_month, utc_day', monthly='utc_month', yearly='utc_year')}
FROM merged
"""

_FEED_LINES = f"""
WITH lines AS (
    SELECT bucket_name, object_key, unnest(string_split(body, chr(10))) AS line FROM feed_objects
),
documents AS (SELECT *, {json_object('line')} AS j FROM lines WHERE line <> ''),
fields AS (
    SELECT bucket_name, object_key, j IS NOT NULL AS is_object,
           {json_text('j', 'location')} AS location,
           {json_text('j', 'city')} AS city, {json_text('j', 'country')} AS country,
           {json_number('j', 'coordinates.latitude')} AS latitude,
           {json_number('j', 'coordinates.longitude')} AS longitude,
           {parse_timestamp_strict(json_text('j', 'date.utc'))} AS t, {json_number('j', 'value')} AS v,
           {json_text('j', 'parameter')} AS pollutant, {json_text('j', 'unit')} AS unit
    FROM documents
)
"""

_UTC_PARTS = format_each(
    "CAST({0}(t) AS INT) AS utc_{0}", ("year", "month", "day", "hour")
)
_MEAN_PER_POLLUTANT = format_each("avg(v) FILTER (pollutant = '{0}') AS {0}_ppm")

SILVER_READINGS = f"""{_FEED_LINES}
SELECT location, city, country, latitude, longitude, {_UTC_PARTS}, {_MEAN_PER_POLLUTANT}
FROM (SELECT DISTINCT * EXCLUDE (bucket_name, object_key) FROM fields)
WHERE t IS NOT NULL AND v IS NOT NULL AND unit = 'ppm' AND pollutant IN ({_POLLUTANT_NAMES})
GROUP BY ALL
"""

FACTS_FROM_LANDED = _facts_sql(
    f"utc_year = 2022 AND utc_month = 10 AND {HAS_POSITION}",
    f"({SILVER_READINGS.replace('feed_objects', 'landed')})",
)

REJECTED_LINES = f"""{_FEED_LINES}
SELECT bucket_name,
       CASE WHEN NOT is_object THEN 'not_an_object' WHEN t IS NULL THEN 'unreadable_time'
            WHEN v IS NULL THEN 'no_number' WHEN unit IS DISTINCT FROM 'ppm' THEN 'other_unit'
            WHEN (pollutant IN ({_POLLUTANT_NAMES})) IS NOT TRUE THEN 'other_parameter'
       END AS reason,
       count(*) AS n_lines, count(DISTINCT object_key) AS n_files
FROM fields WHERE reason IS NOT NULL GROUP BY ALL
"""

NEW_FILES = f"""
WITH files AS (
    SELECT 'air' AS source, source_file, max(file_modified_at) AS modified_at, count(*) AS n_rows
    FROM air_readings GROUP BY ALL
    UNION ALL
    SELECT 'weather', source_file, max(file_modified_at), count(*)
    FROM weather_readings GROUP BY ALL
)
SELECT *, max(modified_at) OVER (PARTITION BY source) AS next_watermark
FROM files WHERE modified_at > {_WATERMARK}
"""

LOCATION_DIMENSION = f"""
SELECT DISTINCT {LOCATION_ID} AS location_id,
       CAST({round_coordinate('latitude')} AS DOUBLE) AS latitude,
       CAST({round_coordinate('longitude')} AS DOUBLE) AS longitude, location, city, country
FROM air_readings WHERE {GOLD_FILTER}
"""

TIME_DIMENSION = f"""
SELECT DISTINCT {_TIME_ID} AS time_id, utc_hour, utc_day, utc_month, utc_year
FROM air_readings WHERE {GOLD_FILTER}
"""

GOLD_STATUS = f"""
SELECT unnest(['location', 'time', 'fact']) AS gold_table,
       unnest([(SELECT count(*) FROM ({LOCATION_DIMENSION})),
               (SELECT count(*) FROM ({TIME_DIMENSION})),
               (SELECT count(*) FROM ({ALL_FACTS}))]) AS n_rows,
       (SELECT max(file_modified_at) FROM air_readings) AS watermark
UNION ALL
SELECT 'weather', count(*), (SELECT max(file_modified_at) FROM weather_readings)
FROM (SELECT DISTINCT * EXCLUDE (source_file, file_modified_at) FROM weather_readings
      WHERE {weather.POSITIONED})
"""

WAREHOUSE_TOTALS = f"""
SELECT 'location' AS warehouse_table, CAST(NULL AS VARCHAR) AS time_id, count(*) AS n_rows,
       count(DISTINCT location_id) AS n_positions, CAST(NULL AS DOUBLE) AS control_sum
FROM ({LOCATION_DIMENSION}) HAVING count(*) > 0
UNION ALL
SELECT 'time', time_id, count(*), NULL, NULL FROM ({TIME_DIMENSION}) GROUP BY time_id
UNION ALL
SELECT 'fact', time_id, count(*), count(DISTINCT location_id), sum(pm25_ppm_yearly)
FROM ({ALL_FACTS}) GROUP BY time_id
UNION ALL
SELECT 'weather', {time_id_at(weather.OBSERVED_AT)} AS time_id, count(*),
       count(DISTINCT {weather.LOCATION_ID}), sum(temp)
FROM (SELECT DISTINCT * EXCLUDE (source_file, file_modified_at) FROM weather_readings
      WHERE {weather.POSITIONED})
GROUP BY time_id
"""

MEANS_BY_PERIOD = f"""
SELECT location, pollutant,
       ['day', 'month', NULL, 'year'][grouping(utc_month, utc_day) + 1] AS period_kind,
       utc_year, utc_month, utc_day, count(*) AS n_values, avg(reading) AS mean_ppm,
       min(reading) AS min_ppm, max(reading) AS max_ppm
FROM (SELECT *, {_UNPIVOT_POLLUTANTS} FROM {_DISTINCT_AIR})
WHERE location IS NOT NULL AND utc_year IS NOT NULL AND utc_month IS NOT NULL
  AND utc_day IS NOT NULL AND reading IS NOT NULL
GROUP BY location, pollutant, utc_year, ROLLUP (utc_month, utc_day)
"""

MOST_POLLUTED_CITIES = f"""
WITH cities AS (
    SELECT CAST(hour_start AS DATE) AS reading_date, pollutant, country, city,
           count(*) AS n_values, avg(reading) AS mean_ppm, max(reading) AS peak_ppm
    FROM (SELECT *, {HOUR_START} AS hour_start, {_UNPIVOT_POLLUTANTS} FROM {_DISTINCT_AIR})
    WHERE city IS NOT NULL AND country IS NOT NULL AND hour_start IS NOT NULL AND reading >= 0
    GROUP BY ALL
)
SELECT reading_date, pollutant,
       CAST(row_number() OVER (PARTITION BY reading_date, pollutant
                               ORDER BY peak_ppm DESC, country, city) AS INT) AS city_rank,
       country, city, n_values, mean_ppm, peak_ppm
FROM cities QUALIFY city_rank <= 10
"""

REPORTING_GAPS = f"""
WITH hours AS (
    SELECT DISTINCT location, {HOUR_START} AS h FROM air_readings
    WHERE location IS NOT NULL AND coalesce({READING_COLUMNS}) IS NOT NULL
)
SELECT location, lag(h) OVER (PARTITION BY location ORDER BY h) + INTERVAL 1 HOUR AS gap_start,
       h AS gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours
FROM hours WHERE h IS NOT NULL QUALIFY missing_hours > 0
"""

LOAD_AUDIT = f"""
WITH judged AS (
    SELECT CAST(file_modified_at AS DATE) AS file_date,
           {format_each('{0}_ppm < 0', separator=' OR ')} AS negative,
           CASE WHEN (utc_year = 2022 AND utc_month IN (8, 9)) IS NOT TRUE THEN 'out_of_period'
                WHEN NOT ({HAS_POSITION}) THEN 'no_position'
                WHEN row_number() OVER (PARTITION BY {LOCATION_ID}, {_DEDUPE_COLUMNS}
                                        ORDER BY file_modified_at) = 1 THEN 'loaded'
                ELSE 'repeat' END AS outcome
    FROM air_readings
)
SELECT file_date, outcome, count(*) AS n_rows, count(*) FILTER (negative) AS n_negative
FROM judged GROUP BY ALL
"""

STATION_IDENTITIES = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT location, {LOCATION_ID} AS location_id
    FROM air_readings WHERE location IS NOT NULL AND {HAS_POSITION}
),
links AS (
    SELECT DISTINCT a.location AS one, b.location AS other
    FROM pairs a JOIN pairs b USING (location_id)
),
reachable(location, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT r.location, l.other FROM reachable r JOIN links l ON l.one = r.other
),
stations AS (
    SELECT r.location, min(p.location_id) AS station_id, count(DISTINCT p.location) AS n_names,
           count(DISTINCT p.location_id) AS n_positions
    FROM reachable r JOIN pairs p ON p.location = r.other GROUP BY ALL
)
SELECT * FROM pairs JOIN stations USING (location)
"""

NEAREST_POLL_SITES = f"""
WITH points AS (
    SELECT DISTINCT {LOCATION_ID} AS location_id,
           CAST({round_coordinate('latitude')} AS DOUBLE) AS north,
           CAST({round_coordinate('longitude')} AS DOUBLE) AS east
    FROM air_readings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
distances AS (
    SELECT location_id, site_id,
           CAST(floor(0.5 + 2 * 6371000 * asin(sqrt(least(1, sin(radians(lat - north) / 2) ** 2
               + cos(radians(north)) * cos(radians(lat)) * sin(radians(lon - east) / 2) ** 2))))
               AS BIGINT) AS distance_m
    FROM points JOIN poll_sites ON lat BETWEEN north - 1 AND north + 1
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
nearest AS (
    SELECT * FROM distances WHERE distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_m, site_id) = 1
)
SELECT location_id, site_id, distance_m FROM points LEFT JOIN nearest USING (location_id)
"""

AIR_WEATHER_JOIN = f"""
WITH air AS (
    SELECT {LOCATION_ID} AS location_id, {_TIME_ID} AS time_id, count(*) AS n_air,
           {format_each('avg({0}_ppm) AS {0}_ppm')}
    FROM {_DISTINCT_AIR} WHERE {GOLD_FILTER} AND utc_day IS NOT NULL AND utc_hour IS NOT NULL
    GROUP BY ALL
),
weather AS (
    SELECT {weather.LOCATION_ID} AS location_id, {time_id_at(weather.OBSERVED_AT)} AS time_id,
           count(*) AS n, avg(temp) AS temperature, avg(humidity) AS humidity,
           avg(wind_speed) AS wind_speed
    FROM (SELECT DISTINCT * EXCLUDE (source_file, file_modified_at) FROM weather_readings)
    GROUP BY ALL
)
SELECT location_id, time_id, n_air, coalesce(n, 0) AS n_weather, {READING_COLUMNS},
       temperature, humidity, wind_speed
FROM air LEFT JOIN weather USING (location_id, time_id)
"""

HOURLY_OBSERVATIONS = f"""
WITH air AS (
    SELECT country, {LOCATION_ID} AS location_id, {HOUR_START} AS h,
           {format_each('avg({0}_ppm) FILTER ({0}_ppm >= 0) AS {0}_ppm')}
    FROM air_readings WHERE country IS NOT NULL GROUP BY ALL
),
weather AS (
    SELECT {weather.LOCATION_ID} AS location_id, date_trunc('hour', {weather.OBSERVED_AT}) AS h,
           avg(temp) AS temp, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed
    FROM weather_readings GROUP BY ALL
)
SELECT * FROM air JOIN weather USING (location_id, h)
"""

CORRELATIONS = f"""
WITH pairs AS (
    SELECT country, pollutant, reading,
           unnest(['temp', 'humidity', 'wind_speed']) AS weather_measure,
           unnest([temp, humidity, wind_speed]) AS v
    FROM (SELECT *, {_UNPIVOT_POLLUTANTS} FROM ({HOURLY_OBSERVATIONS}))
)
SELECT country, pollutant, weather_measure, count(*) AS n_pairs,
       CASE WHEN min(reading) < max(reading) AND min(v) < max(v) THEN corr(reading, v) END
           AS correlation
FROM pairs WHERE reading IS NOT NULL AND v IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
"""
