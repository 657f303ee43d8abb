"""DuckDB reference queries for the event archive jobs, over views named after the inputs."""

from __future__ import annotations

from cupel.plans.sql_fragments import (
    parse_timestamp_strict,
    has_position,
    hour_parts,
    json_integer,
    json_object,
    json_text,
    location_id,
)

TIMESTAMPED_EVENTS = f"(SELECT *, {parse_timestamp_strict('created_at')} AS happened FROM archive_events)"
_HOUR_COLUMNS = hour_parts("happened")

PARSED_LINES = f"""
WITH documents AS (SELECT line_id, {json_object('raw_line')} AS j FROM archive_lines)
SELECT line_id, {json_text('j', 'id')} AS unique_id, {json_text('j', 'type')} AS event_type,
       {parse_timestamp_strict(json_text('j', 'created_at'))} AS created_at,
       {json_text('j', 'actor.login')} AS actor_login,
       {json_text('j', 'actor.display_login')} AS actor_display,
       {json_integer('j', 'org.id')} AS org_id, {json_text('j', 'org.login')} AS org_login,
       {json_integer('j', 'repo.id')} AS repo_id, {json_text('j', 'repo.name')} AS repo_name,
       {json_integer('j', 'payload.push_id')} AS push_id,
       {json_integer('j', 'payload.size')} AS size,
       CASE WHEN json_type(j, '$.payload.commits') = 'ARRAY'
            THEN [{json_text('c', 'message')} FOR c IN json_extract(j, '$.payload.commits[*]')]
       END AS commits_message
FROM documents WHERE j IS NOT NULL
"""

INGESTED_EVENTS = f"SELECT * EXCLUDE (actor_display, org_login) FROM ({PARSED_LINES})"

JSON_PATH_TYPES = f"""
WITH RECURSIVE nodes(line_id, path, j) AS (
    SELECT line_id, CAST(NULL AS VARCHAR), {json_object('raw_line')} FROM archive_lines
    UNION ALL
    SELECT line_id,
           unnest(CASE json_type(j)
               WHEN 'OBJECT' THEN [concat_ws('.', path, k) FOR k IN json_keys(j)]
               ELSE [path || '[]' FOR e IN json_extract(j, '$[*]')] END),
           unnest(CASE json_type(j)
               WHEN 'OBJECT' THEN json_extract(j, '$.*') ELSE json_extract(j, '$[*]') END)
    FROM nodes WHERE json_type(j) IN ('OBJECT', 'ARRAY')
)
SELECT path,
       CASE coalesce(json_type(j), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(DISTINCT line_id) AS n_lines
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""

_PAYLOAD_COLUMNS = """
coalesce(payload.action, 'None') AS "action", payload.comment AS "comment",
[c.author FOR c IN payload.commits] AS commits_author,
[c."distinct" FOR c IN payload.commits] AS commits_distinct,
[c.message FOR c IN payload.commits] AS commits_message,
[c.sha FOR c IN payload.commits] AS commits_sha,
coalesce(payload.description, 'None') AS description,
coalesce(payload.master_branch, 'None') AS master_branch,
payload.member AS member, payload.pull_request AS pull_request,
coalesce(payload.push_id, 0) AS push_id, coalesce(payload.pusher_type, 'None') AS pusher_type,
coalesce(payload.ref, 'None') AS "ref", coalesce(payload.ref_type, 'None') AS ref_type,
payload.size AS size
"""

SILVER_EVENTS = f"""
SELECT * EXCLUDE ("hour", commits_sha, member) FROM (
    SELECT id AS unique_id, coalesce(type, 'None') AS event_type, happened AS created_at,
           coalesce(actor.login, 'None') AS actor_login,
           coalesce(actor.display_login, 'None') AS actor_display,
           coalesce(org.id, 0) AS org_id, coalesce(org.login, 'None') AS org_login,
           coalesce(repo.id, 0) AS repo_id, coalesce(repo.name, 'None') AS repo_name,
           {_HOUR_COLUMNS}, {_PAYLOAD_COLUMNS}
    FROM {TIMESTAMPED_EVENTS})
"""

SILVER_PAYLOADS = f"""
SELECT id AS unique_id, type AS event_type, happened AS payload_created_at, {_PAYLOAD_COLUMNS}
FROM {TIMESTAMPED_EVENTS}
"""

EVENTS_WITH_PAYLOADS = f"""
SELECT e.unique_id, e.event_type, e.actor_login, e.created_at, p.unique_id IS NOT NULL AS matched,
       p.action, p.push_id, p.member.login AS member_login, p.commits_sha
FROM ({SILVER_EVENTS}) e LEFT JOIN ({SILVER_PAYLOADS}) p
  ON e.unique_id = p.unique_id AND e.event_type = p.event_type
"""

COMMITS = f"""
SELECT id AS unique_id, happened AS created_at, coalesce(repo.id, 0) AS repo_id,
       coalesce(payload.push_id, 0) AS push_id, CAST(place AS INT) AS commit_position,
       c.sha AS sha, c.author.name AS author_name, c.author.email AS author_email,
       c."distinct" AS is_distinct, c.message AS message
FROM (SELECT *, unnest(payload.commits) AS c, generate_subscripts(payload.commits, 1) AS place
      FROM {TIMESTAMPED_EVENTS})
"""

EVENT_TYPE_PER_HOUR = f"""
SELECT {_HOUR_COLUMNS}, coalesce(type, 'None') AS event_type, count(*) AS n_events
FROM {TIMESTAMPED_EVENTS} GROUP BY ALL
"""

EVENTS_PER_USER_HOUR = f"""
SELECT {_HOUR_COLUMNS}, coalesce(actor.login, 'None') AS actor_login, count(*) AS n_events,
       count(*) AS n_push_ids, count(payload.pull_request) AS n_pull_requests,
       count(payload.size) AS n_sizes,
       avg(TRY_CAST(payload.ref AS DOUBLE))
           FILTER (regexp_full_match(payload.ref, '[0-9]+([.][0-9]+)?')) AS mean_ref,
       avg(TRY_CAST(payload.ref_type AS DOUBLE))
           FILTER (regexp_full_match(payload.ref_type, '[0-9]+([.][0-9]+)?')) AS mean_ref_type
FROM {TIMESTAMPED_EVENTS} GROUP BY ALL
"""

COMMITS_PER_PUSH = f"""
SELECT {_HOUR_COLUMNS}, id AS unique_id, type AS event_type, payload.size AS num_commits, count(*) AS n_rows
FROM {TIMESTAMPED_EVENTS} WHERE type = 'PushEvent' GROUP BY ALL
"""

_STAR_SOURCE = f"""(
SELECT * REPLACE (coalesce(unique_id, 'None') AS unique_id, coalesce("year", 0) AS "year",
                  coalesce("month", 0) AS "month", coalesce("day", 0) AS "day",
                  coalesce(size, 0) AS size)
FROM ({SILVER_EVENTS}))
"""

STAR_FACT = f"""
SELECT unique_id, event_type, created_at, "year", "month", "day", actor_login, org_id, repo_id,
       push_id, commits_author, commits_distinct, commits_message, "ref", ref_type, size
FROM {_STAR_SOURCE}
"""

_HOUR_START = 'make_timestamp("year", "month", "day", "hour", 0, 0) AS hour_start'

HOURLY_GOLD_TOTALS = f"""
SELECT dataset, hour_start, CASE WHEN dataset <> 'events_by_language' THEN count(*) END AS n_rows,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM (
    SELECT 'event_type_per_hour' AS dataset, {_HOUR_START}, n_events AS amount
    FROM ({EVENT_TYPE_PER_HOUR})
    UNION ALL SELECT 'events_per_user_hour', {_HOUR_START}, n_events FROM ({EVENTS_PER_USER_HOUR})
    UNION ALL SELECT 'commits_per_push', {_HOUR_START}, num_commits FROM ({COMMITS_PER_PUSH})
    UNION ALL SELECT 'fact', date_trunc('hour', created_at), size FROM ({STAR_FACT})
    UNION ALL SELECT 'events_by_language', date_trunc('hour', happened), len(payload.commits)
    FROM {TIMESTAMPED_EVENTS} WHERE len(payload.commits) > 0
)
GROUP BY dataset, hour_start
"""

EVENT_DIMENSION = f"""
SELECT DISTINCT unique_id, event_type, created_at, "year", "month", "day" FROM {_STAR_SOURCE}
"""

COMMITS_DIMENSION = f"""
SELECT DISTINCT push_id, commits_author, commits_distinct, commits_message, "ref", ref_type, size
FROM {_STAR_SOURCE}
"""

PAYLOAD_DIMENSION = f"""
SELECT DISTINCT push_id, "action", "comment", description, master_branch, pull_request
FROM {_STAR_SOURCE}
"""

_DIMENSION_MEMBERS = f"""
SELECT unnest(['actor', 'org', 'repo']) AS dimension,
       unnest([actor_login, CAST(org_id AS VARCHAR), CAST(repo_id AS VARCHAR)]) AS member_key,
       unnest([actor_display, org_login, repo_name]) AS member_name
FROM ({SILVER_EVENTS})
"""

NAME_DIMENSIONS = f"SELECT DISTINCT * FROM ({_DIMENSION_MEMBERS})"

KEY_CONFLICTS = f"""
WITH members AS (
    {_DIMENSION_MEMBERS}
    UNION ALL
    SELECT 'location', {location_id('latitude', 'longitude')}, coalesce(location, 'None')
    FROM air_readings
    WHERE utc_year = 2022 AND utc_month IN (8, 9) AND {has_position('latitude', 'longitude')}
)
SELECT dimension, member_key, count(DISTINCT member_name) AS n_names,
       min(member_name) AS least_name, max(member_name) AS greatest_name, count(*) AS n_rows
FROM members GROUP BY ALL HAVING n_names > 1
"""

ORG_DAILY_REPORT = f"""
WITH logins AS (
    SELECT org_id, list_sort(list(DISTINCT org_login)) AS org_logins
    FROM {_STAR_SOURCE} GROUP BY ALL
)
SELECT org_id, CAST(created_at AS DATE) AS event_date, org_logins, count(*) AS n_events,
       count(DISTINCT actor_login) AS n_actors, count(DISTINCT repo_id) AS n_repos,
       CAST(sum(size) AS BIGINT) AS n_commits
FROM {_STAR_SOURCE} JOIN logins USING (org_id)
WHERE org_id <> 0 AND created_at IS NOT NULL GROUP BY ALL
"""

TABLE_COUNTS = f"""
WITH e AS (SELECT *, date_trunc('hour', created_at) AS h FROM ({PARSED_LINES}))
SELECT 'quarantine' AS dataset, (SELECT count(*) FROM archive_lines) - count(*) AS n_rows FROM e
UNION ALL SELECT unnest(['silver_full', 'silver_payload', 'fact']), count(*) FROM e
UNION ALL SELECT 'event_type_per_hour', count(DISTINCT (h, coalesce(event_type, 'None'))) FROM e
UNION ALL SELECT 'events_per_user_hour', count(DISTINCT (h, coalesce(actor_login, 'None'))) FROM e
UNION ALL SELECT 'commits_per_push', count(DISTINCT (h, unique_id, size))
          FROM e WHERE event_type = 'PushEvent'
UNION ALL SELECT 'dim_actor',
          count(DISTINCT (coalesce(actor_login, 'None'), coalesce(actor_display, 'None'))) FROM e
UNION ALL SELECT 'dim_org',
          count(DISTINCT (coalesce(org_id, 0), coalesce(org_login, 'None'))) FROM e
UNION ALL SELECT 'dim_repo',
          count(DISTINCT (coalesce(repo_id, 0), coalesce(repo_name, 'None'))) FROM e
"""

DEDUPLICATED_EVENTS = f"""
SELECT id AS unique_id, coalesce(type, 'None') AS event_type, happened AS created_at,
       coalesce(actor.login, 'None') AS actor_login, coalesce(repo.id, 0) AS repo_id,
       min(file_hour) OVER (PARTITION BY id) AS first_file_hour, file_hour AS last_file_hour
FROM {TIMESTAMPED_EVENTS} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour DESC, happened DESC NULLS LAST,
                           event_type DESC, actor_login DESC, repo_id DESC) = 1
"""

REFRESHED_HOURS = f"""
WITH e AS (
    SELECT *, date_trunc('hour', happened) AS h, file_hour >= TIMESTAMP '2020-01-02' AS is_new
    FROM {TIMESTAMPED_EVENTS} WHERE happened IS NOT NULL
)
SELECT {_HOUR_COLUMNS}, coalesce(type, 'None') AS event_type,
       count(*) FILTER (NOT is_new) AS n_before, count(*) AS n_after
FROM e WHERE h IN (SELECT h FROM e WHERE is_new) GROUP BY ALL
"""

USER_TOTALS = f"""
SELECT coalesce(actor.login, 'None') AS actor_login, count(*) AS n_rows,
       count(DISTINCT id) AS n_events, count(*) FILTER (type = 'PushEvent') AS n_pushes,
       CAST(coalesce(sum(payload.size) FILTER (type = 'PushEvent'), 0) AS BIGINT) AS n_commits,
       count(DISTINCT payload.pull_request.id) AS n_pull_requests,
       count(DISTINCT repo.id) AS n_repos,
       count(DISTINCT date_trunc('hour', happened)) AS n_active_hours,
       min(happened) AS first_seen, max(happened) AS last_seen
FROM {TIMESTAMPED_EVENTS} GROUP BY ALL
"""

PUSH_SIZES = f"""
WITH sizes AS (
    SELECT CAST(happened AS DATE) AS event_date, payload.size AS num_commits,
           count(DISTINCT id) AS n_pushes
    FROM {TIMESTAMPED_EVENTS}
    WHERE type = 'PushEvent' AND id IS NOT NULL AND payload.size IS NOT NULL
      AND happened IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_pushes / sum(n_pushes) OVER (PARTITION BY event_date) AS "share",
       sum(n_pushes) OVER (PARTITION BY event_date ORDER BY num_commits)
           / sum(n_pushes) OVER (PARTITION BY event_date) AS cumulative_share
FROM sizes
"""

BUSIEST_REPOSITORIES = f"""
WITH activity AS (
    SELECT CAST(happened AS DATE) AS event_date, coalesce(type, 'None') AS event_type,
           repo.id AS repo_id, max(repo.name) AS repo_name, count(DISTINCT id) AS n_events,
           count(DISTINCT actor.login) AS n_actors
    FROM {TIMESTAMPED_EVENTS} WHERE id IS NOT NULL AND repo.id IS NOT NULL AND happened IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, event_type,
       CAST(row_number() OVER (PARTITION BY event_date, event_type
                               ORDER BY n_events DESC, repo_id) AS INT) AS repo_rank,
       repo_id, repo_name, n_events, n_actors
FROM activity QUALIFY repo_rank <= 10
"""

REPOSITORY_NAME_HISTORY = f"""
WITH instants AS (
    SELECT repo.id AS repo_id, happened, max(repo.name) AS repo_name
    FROM {TIMESTAMPED_EVENTS}
    WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL AND happened IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM instants
    QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY happened)
)
SELECT repo_id, CAST(row_number() OVER w AS INT) AS version, repo_name, happened AS valid_from,
       lead(happened) OVER w AS valid_to, lead(happened) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY repo_id ORDER BY happened)
"""

FILE_AUDIT = f"""
SELECT file_hour, count(*) AS n_rows, count(*) - count(id) AS n_null_ids,
       count(*) - count(happened) AS n_bad_times, count(*) FILTER (happened < file_hour) AS n_late,
       max(date_diff('second', happened, file_hour)) FILTER (happened < file_hour)
           AS max_late_seconds,
       count(DISTINCT id) FILTER (file_hour = debut) AS n_new_ids,
       n_rows - n_null_ids - n_new_ids AS n_redelivered
FROM (SELECT *, min(file_hour) OVER (PARTITION BY id) AS debut FROM {TIMESTAMPED_EVENTS})
GROUP BY file_hour
"""
