"""Reference SQL (DuckDB dialect) for the producer jobs, used by the tests."""

from feedflow.plans.feed_sql import _time_ago

# Each request with its last logged attempt, status and article count.
ANSWERED_REQUESTS_SQL = """
SELECT r.request_id, r.category, r.country, r.page_size, u.fetched_at,
       coalesce(u.attempts, 0) AS attempts, u.http_status, u.j,
       CASE WHEN u.request_id IS NULL OR u.http_status IS NULL OR u.http_status NOT BETWEEN 200 AND 299
                 OR coalesce(json_type(u.j) <> 'OBJECT', true) THEN 'failed'
            WHEN coalesce(json_type(u.j -> '$.articles'), 'NULL') = 'NULL'
                 OR (json_type(u.j -> '$.articles') = 'ARRAY' AND json_array_length(u.j -> '$.articles') = 0) THEN 'empty'
            ELSE 'ok' END AS status
FROM headline_requests r
LEFT JOIN (
  SELECT request_id, fetched_at, http_status, try_cast(body AS JSON) AS j, attempts FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) AS rn,
           count(DISTINCT attempt) OVER (PARTITION BY request_id) AS attempts
    FROM api_responses
  ) WHERE rn = 1
) u ON u.request_id = r.request_id
"""

FETCH_STATUS_REPORT_SQL = f"""
SELECT request_id, category, country, status, CAST(attempts AS INTEGER) AS attempts, http_status,
       CAST(CASE WHEN status = 'ok' THEN least(page_size, json_array_length(j -> '$.articles')) ELSE 0 END
            AS INTEGER) AS articles
FROM ({ANSWERED_REQUESTS_SQL})
"""

FETCH_CATEGORY_SUMMARY_SQL = f"""
SELECT category, country, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(sum(articles) AS BIGINT) AS messages
FROM ({FETCH_STATUS_REPORT_SQL}) GROUP BY category, country
"""

# Messages of ok requests, one per article within page_size, with their arrival time.
_MESSAGES_SQL = f"""
SELECT request_id, CAST(pos AS INTEGER) AS position, category,
       a ->> '$.title' AS title, a ->> '$.description' AS description, a ->> '$.url' AS url,
       a ->> '$.publishedAt' AS "publishedAt", a ->> '$.source.name' AS source, fetched_at,
       a ->> '$.author' AS author, a ->> '$.urlToImage' AS image_url, a ->> '$.content' AS content
FROM (
  SELECT request_id, category, fetched_at, pos, j -> ('$.articles[' || pos || ']') AS a
  FROM (
    SELECT *, unnest(range(0, CAST(least(page_size, json_array_length(j -> '$.articles')) AS BIGINT))) AS pos
    FROM ({ANSWERED_REQUESTS_SQL}) WHERE status = 'ok'
  )
)
"""

HEADLINE_FETCH_TO_TOPIC_FIELDS_SQL = f"""
SELECT request_id, position, category, title, description, url, "publishedAt", source FROM ({_MESSAGES_SQL})
"""

_PUBLISHED = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,3})\d*)?(Z|[+-]\d{2}:\d{2})?)?$"

RESPONSES_TO_FEED_SQL = f"""
WITH msgs AS (
  SELECT *,
    CAST(floor(epoch_us(fetched_at) / 600000000.0) AS BIGINT) AS batch_id,
    CASE WHEN regexp_full_match("publishedAt", '{_PUBLISHED}') THEN try_cast(
        regexp_extract("publishedAt", '{_PUBLISHED}', 1) || 'T'
        || coalesce(nullif(regexp_extract("publishedAt", '{_PUBLISHED}', 2), ''), '00:00:00')
        || CASE WHEN regexp_extract("publishedAt", '{_PUBLISHED}', 3) = '' THEN ''
                ELSE '.' || regexp_extract("publishedAt", '{_PUBLISHED}', 3) END
        || coalesce(nullif(regexp_extract("publishedAt", '{_PUBLISHED}', 4), ''), 'Z')
      AS TIMESTAMPTZ) END AS published_ts
  FROM ({_MESSAGES_SQL})
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, url ORDER BY fetched_at, request_id, position) AS rn
    FROM msgs WHERE category IS NOT NULL AND category <> '' AND published_ts IS NOT NULL
  ) WHERE rn = 1
), store AS (
  SELECT category, publishedat, new_id, title, description, url, source FROM (
    SELECT category, published_ts AS publishedat, md5(coalesce(url, '')) AS new_id, title, description, url, source,
           row_number() OVER (PARTITION BY category, published_ts, md5(coalesce(url, ''))
                              ORDER BY fetched_at DESC, request_id DESC, position DESC) AS win
    FROM kept
  ) WHERE win = 1
)
SELECT category, rank, publishedat, new_id, title, description, source, url,
       {_time_ago("(SELECT max(publishedat) FROM store)")} AS time_ago
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY publishedat DESC, new_id ASC) AS BIGINT) AS rank
  FROM (SELECT *, row_number() OVER (PARTITION BY category, url ORDER BY publishedat, new_id) AS url_rn FROM store)
  WHERE url_rn = 1
) WHERE rank <= 20
"""

# The same messages with their JSON value; compact JSON, keys in message order, nulls kept.
HEADLINE_FETCH_TO_TOPIC_SQL = f"""
SELECT request_id, position, category, title, description, url, "publishedAt", source,
       encode(CAST(json_object('title', title, 'description', description, 'url', url,
                               'publishedAt', "publishedAt", 'source', source, 'category', category) AS VARCHAR))
         AS value
FROM ({_MESSAGES_SQL})
"""

# A message is new when none of its category with its url was fetched before it.
POLL_YIELD_SQL = f"""
WITH m AS (
  SELECT *, coalesce(url, '') <> '' AND row_number() OVER (PARTITION BY category, url ORDER BY fetched_at, request_id, position) = 1 AS new
  FROM ({_MESSAGES_SQL})
), page AS (SELECT request_id, count(*) AS sent, count(*) FILTER (WHERE new) AS new FROM m GROUP BY request_id)
SELECT category, hour, requests, messages, new_stories, full_pages, new_stories / requests AS new_per_request FROM (
  SELECT category, CAST(extract(hour FROM requested_at) AS INTEGER) AS hour, count(*) AS requests,
         CAST(coalesce(sum(sent), 0) AS BIGINT) AS messages, CAST(coalesce(sum(new), 0) AS BIGINT) AS new_stories,
         count(*) FILTER (WHERE sent = page_size AND new = sent) AS full_pages
  FROM headline_requests LEFT JOIN page USING (request_id) GROUP BY ALL
)
"""

ARTICLE_DETAILS_SQL = f"""
SELECT s.*, d.author, d.image_url, d.content, d.fetched_at AS details_at
FROM news_articles s LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC, position DESC) AS rn
  FROM ({_MESSAGES_SQL}) WHERE url <> ''
) d ON d.url = s.url AND d.rn = 1
"""
