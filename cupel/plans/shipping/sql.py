"""Reference DuckDB queries for the shipping manifest jobs, over views named after the inputs."""

from __future__ import annotations

from cupel.plans.sql_fragments import parse_timestamp_strict
from cupel.sources.schemas import INPUTS


def _parse_arrival_sql(column: str) -> str:
    with_time = parse_timestamp_strict(column, "%Y-%m-%d %H:%M:%S")
    return f"coalesce({with_time}, {parse_timestamp_strict(column, '%Y-%m-%d')}) AS {column}"


_ARRIVAL_COLUMNS = f"{_parse_arrival_sql('estimated_arrival_date')}, {_parse_arrival_sql('actual_arrival_date')}"
_QUALIFY_FIRST_LINE = "QUALIFY row_number() OVER (PARTITION BY identifier, identifier_year ORDER BY line_id) = 1"

COLUMN_COMPLETENESS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, identifier_year, '{field.name}' AS column_name,
       {position} AS column_position, '{field.dataType.simpleString()}' AS column_type,
       count(*) AS n_rows, count({field.name}) AS n_filled
FROM {table} GROUP BY identifier_year"""
    for table in ("ship_headers", "ship_hazmat", "ship_cargo")
    for position, field in enumerate(INPUTS[table].fields[1:], start=1)
)

HEADER_STATISTICS = """
WITH measures AS (
    SELECT identifier_year,
           unnest(['manifest_quantity', 'weight', 'measurement']) AS column_name,
           unnest([CAST(manifest_quantity AS DOUBLE), weight, measurement]) AS raw
    FROM ship_headers
), numbers AS (SELECT *, CASE WHEN NOT isnan(raw) THEN raw END AS v FROM measures)
SELECT identifier_year, column_name, count(v) AS n_values, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS minimum, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS maximum
FROM numbers GROUP BY ALL
"""

HAZMAT_PREVIEW = """
WITH head AS (
    SELECT * FROM ship_hazmat
    QUALIFY row_number() OVER (PARTITION BY identifier_year ORDER BY line_id) <= 100
)
SELECT identifier_year,
       CAST(row_number() OVER (PARTITION BY identifier_year
                               ORDER BY hazmat_contact NULLS LAST, line_id) AS INT) AS preview_rank,
       line_id, identifier, container_number, hazmat_code, hazmat_class, hazmat_contact,
       hazmat_description
FROM head
"""

SILVER_HEADERS = f"""
SELECT line_id, identifier, identifier_year, {_ARRIVAL_COLUMNS}
FROM ship_headers WHERE identifier IS NOT NULL
"""

SILVER_HAZMAT = """
SELECT line_id, identifier, identifier_year, container_number,
       coalesce(hazmat_code, 'Empty') AS hazmat_code,
       coalesce(hazmat_class, 'Empty') AS hazmat_class,
       coalesce(hazmat_code_qualifier, 'Empty') AS hazmat_code_qualifier,
       coalesce(hazmat_description, 'Empty') AS hazmat_description
FROM ship_hazmat WHERE identifier IS NOT NULL AND container_number IS NOT NULL
"""

SILVER_CARGO = """
SELECT line_id, identifier, identifier_year, container_number,
       CASE WHEN identifier_year = 2020 THEN description_sequence_number END
           AS description_sequence_number,
       coalesce(description_text, CASE WHEN identifier_year = 2018 THEN 'Empty' END)
           AS description_text
FROM ship_cargo WHERE identifier IS NOT NULL AND container_number IS NOT NULL
"""

_SILVER = f"""
WITH headers AS ({SILVER_HEADERS}), hazmat AS ({SILVER_HAZMAT}), cargo AS ({SILVER_CARGO}),
first_header AS (
    SELECT *, (epoch(actual_arrival_date) - epoch(estimated_arrival_date)) / 86400 AS days_deviation
    FROM headers {_QUALIFY_FIRST_LINE}
),
first_hazmat AS (SELECT * FROM hazmat {_QUALIFY_FIRST_LINE}),
first_cargo AS (SELECT * FROM cargo {_QUALIFY_FIRST_LINE})
"""

GOLD_SHIPMENTS = f"""{_SILVER}
SELECT identifier, identifier_year AS file_year,
       CAST(h.identifier_year AS DOUBLE) AS identifier_year,
       estimated_arrival_date, actual_arrival_date, z.container_number, hazmat_code, hazmat_class,
       hazmat_code_qualifier, hazmat_description, description_text, days_deviation
FROM first_header h
FULL JOIN first_hazmat z USING (identifier, identifier_year)
FULL JOIN first_cargo c USING (identifier, identifier_year)
"""

GOLD_CONTAINERS = f"""{_SILVER},
goods AS (
    SELECT identifier, identifier_year, container_number, count(*) AS n,
           list_sort(list_distinct(list(description_text))) AS texts
    FROM ship_cargo GROUP BY ALL
),
hazards AS (
    SELECT identifier, identifier_year, container_number, count(*) AS n,
           list_sort(list_distinct(list(hazmat_class))) AS texts
    FROM ship_hazmat GROUP BY ALL
)
SELECT identifier, identifier_year, container_number,
       coalesce(g.n, 0) AS n_cargo_lines, coalesce(z.n, 0) AS n_hazmat_lines,
       coalesce(g.texts, []) AS descriptions, coalesce(z.texts, []) AS hazmat_classes,
       days_deviation
FROM goods g FULL JOIN hazards z USING (identifier, identifier_year, container_number)
LEFT JOIN first_header USING (identifier, identifier_year)
WHERE identifier IS NOT NULL AND container_number IS NOT NULL
"""

WAREHOUSE_HEADERS = f"""
SELECT identifier AS "Identifier", identifier_year AS "Identifier_Year",
       estimated_arrival_date AS "Estimated_Arrival_Date",
       actual_arrival_date AS "Actual_Arrival_Date"
FROM ({SILVER_HEADERS})
"""

WAREHOUSE_TOTALS = f"""
SELECT file_year, count(*) AS n_shipments, count(identifier_year) AS n_with_header,
       count(hazmat_code) AS n_with_hazmat, count(days_deviation) AS n_with_deviation,
       sum(days_deviation) AS sum_days_deviation
FROM ({GOLD_SHIPMENTS}) GROUP BY ALL
"""

LAYER_COUNTS = f"""
WITH members(file_year, dataset) AS (
    SELECT identifier_year, 'raw_header' FROM ship_headers
    UNION ALL SELECT identifier_year, 'raw_hazmat' FROM ship_hazmat
    UNION ALL SELECT identifier_year, 'raw_cargo' FROM ship_cargo
    UNION ALL SELECT identifier_year, 'silver_header' FROM ({SILVER_HEADERS})
    UNION ALL SELECT identifier_year, 'silver_hazmat' FROM ({SILVER_HAZMAT})
    UNION ALL SELECT identifier_year, 'silver_cargo' FROM ({SILVER_CARGO})
    UNION ALL SELECT file_year, unnest(['gold', 'warehouse']) FROM ({GOLD_SHIPMENTS})
),
expected AS (
    SELECT file_year, unnest(['raw_header', 'raw_hazmat', 'raw_cargo', 'silver_header',
                              'silver_hazmat', 'silver_cargo', 'gold', 'warehouse']) AS dataset
    FROM (SELECT DISTINCT file_year FROM members)
)
SELECT file_year, dataset, count(members.dataset) AS n_rows
FROM expected LEFT JOIN members USING (file_year, dataset) GROUP BY ALL
"""

CURRENT_SHIPMENTS = f"""
SELECT identifier, identifier_year, line_id, record_status_indicator, {_ARRIVAL_COLUMNS}
FROM ship_headers WHERE identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY identifier_year DESC, line_id DESC) = 1
    AND record_status_indicator IS DISTINCT FROM 'Deleted'
"""

LATE_HAZMAT_CHANGES = f"""{_SILVER}
SELECT identifier, identifier_year AS file_year,
       CASE WHEN h.line_id IS NULL AND c.line_id IS NULL THEN 'insert' ELSE 'update' END
           AS change_type,
       z.container_number, hazmat_code, hazmat_class, hazmat_code_qualifier, hazmat_description
FROM first_hazmat z
LEFT JOIN first_header h USING (identifier, identifier_year)
LEFT JOIN first_cargo c USING (identifier, identifier_year)
"""

DELAY_BY_MONTH = f"""{_SILVER}
SELECT CAST(date_trunc('month', estimated_arrival_date) AS DATE) AS due_month,
       z.line_id IS NOT NULL AS is_hazmat, count(*) AS n_shipments,
       count(*) FILTER (days_deviation > 0) AS n_late,
       count(*) FILTER (days_deviation < 0) AS n_early,
       avg(days_deviation) AS mean_days, median(days_deviation) AS median_days
FROM first_header LEFT JOIN first_hazmat z USING (identifier, identifier_year)
WHERE days_deviation IS NOT NULL GROUP BY ALL
"""

DELAY_BY_CLASS = f"""{_SILVER}
SELECT identifier_year, hazmat_class, count(*) AS n_shipments, count(days_deviation) AS n_timed,
       avg(days_deviation) AS mean_days, quantile_cont(days_deviation, 0.9) AS p90_days,
       max(days_deviation) AS max_days
FROM (SELECT DISTINCT identifier, identifier_year, hazmat_class FROM hazmat)
LEFT JOIN first_header USING (identifier, identifier_year) GROUP BY ALL
"""

DATE_AUDIT = f"""
WITH dates AS (
    SELECT identifier_year,
           unnest(['estimated_arrival_date', 'actual_arrival_date']) AS column_name,
           unnest([estimated_arrival_date, actual_arrival_date]) AS arrival
    FROM ship_headers WHERE identifier IS NOT NULL
)
SELECT identifier_year, column_name, count(*) AS n_filings,
       count(*) FILTER (filed IS NULL) AS n_missing,
       count(filed) FILTER (arrival IS NULL) AS n_unreadable,
       count(*) FILTER (abs(year(arrival) - identifier_year) > 1) AS n_implausible
FROM (SELECT identifier_year, column_name, arrival AS filed, {_parse_arrival_sql('arrival')} FROM dates)
GROUP BY ALL
"""

JOIN_COVERAGE = f"""{_SILVER},
h AS (SELECT identifier, identifier_year, count(*) AS n FROM headers GROUP BY ALL),
z AS (SELECT identifier, identifier_year, count(*) AS n FROM hazmat GROUP BY ALL),
c AS (SELECT identifier, identifier_year, count(*) AS n FROM cargo GROUP BY ALL)
SELECT identifier_year, h.n IS NOT NULL AS in_header, z.n IS NOT NULL AS in_hazmat,
       c.n IS NOT NULL AS in_cargo, count(*) AS n_shipments,
       CAST(coalesce(sum(h.n), 0) AS BIGINT) AS n_header_rows,
       CAST(coalesce(sum(z.n), 0) AS BIGINT) AS n_hazmat_rows,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_cargo_rows
FROM h FULL JOIN z USING (identifier, identifier_year)
FULL JOIN c USING (identifier, identifier_year) GROUP BY ALL
"""

DEDUPE_LOSSES = """
WITH lines AS (
    SELECT 'ship_headers' AS table_name, identifier, identifier_year, line_id,
           to_json([estimated_arrival_date, actual_arrival_date]) AS content
    FROM ship_headers
    UNION ALL
    SELECT 'ship_hazmat', identifier, identifier_year, line_id,
           to_json([container_number, hazmat_code, hazmat_class, hazmat_code_qualifier,
                    hazmat_description])
    FROM ship_hazmat WHERE container_number IS NOT NULL
    UNION ALL
    SELECT 'ship_cargo', identifier, identifier_year, line_id,
           to_json([container_number, description_text])
    FROM ship_cargo WHERE container_number IS NOT NULL
),
compared AS (
    SELECT *, content = first_value(content) OVER (
        PARTITION BY table_name, identifier, identifier_year ORDER BY line_id) AS same
    FROM lines WHERE identifier IS NOT NULL
)
SELECT table_name, identifier, identifier_year, min(line_id) AS kept_line_id,
       count(*) FILTER (same) - 1 AS n_repeats, count(*) FILTER (NOT same) AS n_conflicts
FROM compared GROUP BY ALL HAVING count(*) > 1
"""
