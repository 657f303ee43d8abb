"""Reference DuckDB SQL for the notification jobs, run against views named after the inputs."""

from __future__ import annotations

from cupel.plans.sql_fragments import json_object, json_string

_BUCKET = json_string("j", "Records[0].s3.bucket.name")
_KEY = json_string("j", "Records[0].s3.object.key")

OBJECT_LOOKUPS = f"""
WITH events AS (
    SELECT message_id, {_BUCKET} AS bucket, {_KEY} AS encoded
    FROM (SELECT DISTINCT message_id, {json_object('envelope')} AS j
          FROM notifications WHERE channel = 'store')
),
decoded AS (
    SELECT message_id, CASE WHEN encoded IS NOT NULL THEN bucket END AS bucket_name,
           CASE WHEN bucket IS NOT NULL THEN url_decode(replace(encoded, '+', ' ')) END
               AS object_key
    FROM events
)
SELECT message_id, bucket_name, object_key,
       CASE WHEN object_key IS NULL THEN 'unreadable' WHEN body IS NULL THEN 'missing'
            ELSE 'found' END AS status,
       content_type
FROM decoded LEFT JOIN feed_objects USING (bucket_name, object_key)
"""

FEED_NOTICES = f"""
WITH relayed AS (
    SELECT DISTINCT message_id, published_at,
           {json_string(json_object('envelope'), 'Records[0].Sns.Message')} AS message
    FROM notifications WHERE channel = 'feed'
)
SELECT message_id, published_at, {_BUCKET} AS bucket_name, {_KEY} AS object_key
FROM (SELECT *, {json_object('message')} AS j FROM relayed)
WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL
"""

FEED_FILE_STATUSES = f"""
WITH notices AS ({FEED_NOTICES}),
counts AS (SELECT bucket_name, object_key, count(*) AS n FROM notices GROUP BY ALL),
winners AS (
    SELECT bucket_name, object_key, true AS won
    FROM notices JOIN feed_objects USING (bucket_name, object_key)
    QUALIFY row_number() OVER (PARTITION BY string_split(object_key, '/')[-1]
                               ORDER BY published_at DESC, message_id DESC) = 1
)
SELECT bucket_name, object_key,
       CASE WHEN body IS NULL THEN 'missing' WHEN n IS NULL THEN 'unannounced'
            WHEN won THEN 'landed' ELSE 'overwritten' END AS status,
       coalesce(n, 0) AS n_notices
FROM feed_objects FULL JOIN counts USING (bucket_name, object_key)
LEFT JOIN winners USING (bucket_name, object_key)
"""
