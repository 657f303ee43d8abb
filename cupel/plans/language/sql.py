"""Reference DuckDB SQL for the token profile, run against a view named after the input."""

TOKEN_PROFILE = r"""
WITH votes AS (
    SELECT token, lang, count(DISTINCT sample_id) AS n
    FROM (
        SELECT sample_id, lang,
               unnest(regexp_extract_all(lower(message), '[^\PL\x{3040}-\x{10FFFF}]+|\pL')) AS token
        FROM message_samples WHERE lang IS NOT NULL)
    GROUP BY ALL
)
SELECT token, first(lang ORDER BY n DESC, lang) AS language, max(n) AS n_votes,
       CAST(sum(n) AS BIGINT) AS n_samples, count(*) AS n_languages
FROM votes GROUP BY token
"""
