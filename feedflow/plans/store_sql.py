"""Reference SQL (DuckDB dialect) for the store jobs, used by the tests."""

from feedflow.plans.feed_sql import LATEST_FEED_SQL
from feedflow.plans.ingest_sql import _KEPT_ROWS_SQL, _PUBLISHED, DECODED_TOPIC_SQL
from feedflow.plans.producer_sql import _MESSAGES_SQL

STORE_ID_MIGRATION_SQL = """
SELECT category, publishedat, target AS new_id, title, description, url, source FROM (
  SELECT *, row_number() OVER (PARTITION BY category, publishedat, target ORDER BY new_id = target DESC, new_id DESC) AS rn
  FROM (SELECT *, md5(coalesce(url, '')) AS target FROM news_articles)
) WHERE rn = 1
"""

DELIVERY_TRACE_SQL = f"""
WITH f AS (SELECT url, count(*) AS n, min(fetched_at) AS first FROM ({_MESSAGES_SQL}) GROUP BY url),
     t AS (SELECT url, count(*) AS n, min(arrived_at) AS first, count(*) FILTER (WHERE reason IS NULL) AS accepted
           FROM ({DECODED_TOPIC_SQL}) WHERE parsed GROUP BY url),
     s AS (SELECT url, count(*) AS n FROM news_articles GROUP BY url)
SELECT url, coalesce(f.n, 0) AS fetched, f.first AS first_fetched, coalesce(t.n, 0) AS arrived, t.first AS first_arrived,
       coalesce(t.accepted, 0) AS accepted, coalesce(s.n, 0) AS stored,
       CASE WHEN s.n > 0 THEN NULL WHEN t.n IS NULL THEN 'topic' WHEN t.accepted = 0 THEN 'ingest' ELSE 'store' END AS lost_at
FROM f FULL JOIN t USING (url) FULL JOIN s USING (url) WHERE url <> ''
"""

_MAIL_DATE = r"^[A-Za-z]+, (\d{1,2}) ([A-Z][a-z]{2}) (\d{4}) (\d{2}:\d{2}:\d{2}) (GMT|[+-]\d{4})$"
_ISO_TIME = f"""
CASE WHEN regexp_full_match(t, '{_PUBLISHED}') THEN try_cast(
    regexp_extract(t, '{_PUBLISHED}', 1) || 'T' || coalesce(nullif(regexp_extract(t, '{_PUBLISHED}', 2), ''), '00:00:00')
    || CASE WHEN regexp_extract(t, '{_PUBLISHED}', 3) = '' THEN '' ELSE '.' || regexp_extract(t, '{_PUBLISHED}', 3) END
    || coalesce(nullif(regexp_extract(t, '{_PUBLISHED}', 4), ''), 'Z') AS TIMESTAMPTZ)
  WHEN regexp_full_match(t, '{_MAIL_DATE}') THEN try_cast(
    try_strptime(regexp_extract(t, '{_MAIL_DATE}', 1) || ' ' || regexp_extract(t, '{_MAIL_DATE}', 2) || ' ' || regexp_extract(t, '{_MAIL_DATE}', 3), '%d %b %Y')::DATE
    || 'T' || regexp_extract(t, '{_MAIL_DATE}', 4)
    || replace(regexp_replace(regexp_extract(t, '{_MAIL_DATE}', 5), '(..)$', ':\\1'), 'G:MT', 'Z') AS TIMESTAMPTZ) END
"""

# A reject's text, with a byte E9 that begins no UTF-8 character (the é of an older encoding) read as U+FFFD.
_RAW_TEXT = "coalesce(try(decode(msg_value)), try(decode(unhex(regexp_replace(hex(msg_value), '^((?:..)*?)E9([0-7].)', '\\1EFBFBD\\2')))))"

REJECTS_REPROCESS_SQL = f"""
WITH decoded AS (SELECT * FROM ({DECODED_TOPIC_SQL})),
read AS (
  SELECT *, {_ISO_TIME} AS ts FROM (
    SELECT partition_no, offset_no, coalesce(json_type(j) = 'OBJECT', false) AS parsed, j ->> '$.title' AS title,
           j ->> '$.description' AS description, j ->> '$.url' AS url, j ->> '$.source' AS source, j ->> '$.category' AS category,
           CASE WHEN list_contains(json_keys(j), 'publishedAt') THEN j ->> '$.publishedAt' ELSE j ->> '$.publishedat' END AS t
    FROM (SELECT *, try_cast({_RAW_TEXT} AS JSON) AS j FROM decoded WHERE reason IS NOT NULL)
  )
),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY arrived_at, partition_no, offset_no) AS rn
                 FROM decoded WHERE reason IS NULL AND url <> '') WHERE rn = 1
),
filled AS (
  SELECT r.partition_no, r.offset_no, coalesce(nullif(r.category, ''), f.category, r.category) AS category,
         coalesce(r.ts, f.published_ts) AS published_ts, coalesce(r.title, f.title) AS title,
         coalesce(r.description, f.description) AS description, r.url, coalesce(r.source, f.source) AS source, r.parsed
  FROM read r LEFT JOIN first f ON f.url = r.url
)
SELECT partition_no, offset_no, CASE WHEN ok THEN 'recovered' ELSE 'dead' END AS status, category, published_ts,
       CASE WHEN ok THEN md5(coalesce(url, '')) END AS new_id, title, description, url, source
FROM (SELECT *, coalesce(parsed AND category <> '' AND published_ts IS NOT NULL, false) AS ok FROM filled)
"""

# Rows of the topic, and below them those of the saved responses, by key.
STORE_REBUILD_SQL = f"""
SELECT category, publishedat, new_id, title, description, url, source FROM (
  SELECT *, row_number() OVER (PARTITION BY category, publishedat, new_id ORDER BY src DESC, moment DESC, a DESC, b DESC) AS rn
  FROM (
    SELECT category, publishedat, new_id, title, description, url, source, 1 AS src, arrived_at AS moment, partition_no AS a, offset_no AS b
    FROM ({_KEPT_ROWS_SQL})
    UNION ALL
    SELECT category, ts, md5(coalesce(url, '')), title, description, url, source, 0, fetched_at, request_id, position
    FROM (SELECT *, CASE WHEN regexp_full_match(t, '{_PUBLISHED}') THEN {_ISO_TIME} END AS ts
          FROM (SELECT *, "publishedAt" AS t FROM ({_MESSAGES_SQL})))
    WHERE category <> '' AND ts IS NOT NULL
  )
) WHERE rn = 1
"""

STORE_ARCHIVE_SQL = f"""
SELECT s.*, max(s.publishedat) OVER (PARTITION BY s.category, s.url) < TIMESTAMPTZ '2026-03-16 00:00:00+00' AND f.category IS NULL AS archived
FROM news_articles s LEFT JOIN ({LATEST_FEED_SQL}) f ON f.category = s.category AND f.url IS NOT DISTINCT FROM s.url
"""
