"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests."""

from feedflow.plans.feed_sql import _STORE_CLOCK, _time_ago
from feedflow.plans.ingest_sql import DECODED_TOPIC_SQL, TOPIC_DECODE_AUDIT_SQL

_ACCEPTED = f"(SELECT * FROM ({DECODED_TOPIC_SQL}) WHERE reason IS NULL)"

# Lag in seconds between publication and arrival.
_LAG = "((epoch_us(arrived_at) - epoch_us(published_ts)) / 1000000.0)"

STORE_URL_LATEST_SQL = """
SELECT category, url, publishedat, new_id, title, description, source, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY category, url ORDER BY publishedat DESC, new_id DESC) AS rn,
         count(*) OVER (PARTITION BY category, url) AS copies
  FROM news_articles
) WHERE rn = 1
"""

CROSS_CATEGORY_URLS_SQL = """
SELECT url, list_sort(list(DISTINCT category)) AS categories,
       count(DISTINCT category) AS n_categories, count(*) AS stored_rows
FROM news_articles WHERE url IS NOT NULL AND url <> ''
GROUP BY url HAVING count(DISTINCT category) >= 2
"""

PUBLISHER_DAILY_VOLUME_SQL = """
SELECT source, category, CAST(timezone('UTC', publishedat) AS DATE) AS day,
       count(*) AS rows, count(DISTINCT url) AS urls
FROM news_articles GROUP BY ALL
"""

STORE_PARTITION_STATS_SQL = """
SELECT category, count(*) AS rows, count(DISTINCT url) AS distinct_urls,
       count(*) FILTER (WHERE url IS NULL) AS null_urls,
       count(*) FILTER (WHERE coalesce(title, '') = '') AS no_title,
       count(*) FILTER (WHERE coalesce(description, '') = '') AS no_description,
       min(publishedat) AS first_published, max(publishedat) AS last_published
FROM news_articles GROUP BY category
"""

CATEGORY_LIST_SQL = "SELECT DISTINCT category FROM news_articles"

CATEGORY_FRESHNESS_SQL = f"""
SELECT category, stored_rows, newest,
       (epoch_us({_STORE_CLOCK}) - epoch_us(newest)) / 1000000.0 AS age_seconds,
       {_time_ago(_STORE_CLOCK, "newest")} AS time_ago
FROM (SELECT category, count(*) AS stored_rows, max(publishedat) AS newest FROM news_articles GROUP BY category)
"""

TOPIC_PARTITION_SUMMARY_SQL = f"""
SELECT partition_no, count(*) AS records, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       max(offset_no) - min(offset_no) + 1 - count(*) AS gaps,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       count(*) FILTER (WHERE NOT parsed) AS unparsed
FROM ({DECODED_TOPIC_SQL}) GROUP BY partition_no
"""

INGEST_LAG_STATS_SQL = f"""
SELECT category, count(*) AS records, count(*) FILTER (WHERE lag < 0) AS early,
       min(lag) AS min_lag,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN lag END) AS median_lag,
       avg(lag) AS mean_lag, max(lag) AS max_lag
FROM (
  SELECT category, lag, row_number() OVER (PARTITION BY category ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY category) AS n
  FROM (SELECT category, {_LAG} AS lag FROM {_ACCEPTED})
) GROUP BY category
"""

RESEND_REPORT_SQL = f"""
WITH acc AS (SELECT * FROM {_ACCEPTED})
SELECT c.category, c.records, c.exact_resends,
       coalesce(u.distinct_urls, 0) AS distinct_urls, coalesce(u.cross_batch_urls, 0) AS cross_batch_urls
FROM (
  SELECT category, sum(n) AS records, sum(n - 1) AS exact_resends
  FROM (SELECT category, msg_value, count(*) AS n FROM acc GROUP BY category, msg_value) GROUP BY category
) c
LEFT JOIN (
  SELECT category, count(*) AS distinct_urls, count(*) FILTER (WHERE batches >= 2) AS cross_batch_urls
  FROM (SELECT category, url, count(DISTINCT batch_id) AS batches FROM acc WHERE url IS NOT NULL GROUP BY category, url)
  GROUP BY category
) u ON u.category = c.category
"""

CATEGORY_VARIANT_AUDIT_SQL = f"""
WITH t AS (SELECT category, count(*) AS n FROM {_ACCEPTED} GROUP BY category),
     s AS (SELECT category, count(*) AS n FROM news_articles GROUP BY category),
     v AS (
       SELECT lower(regexp_replace(coalesce(t.category, s.category), '^\\s+|\\s+$', '', 'g')) AS folded,
              coalesce(t.category, s.category) AS variant,
              coalesce(t.n, 0) AS topic_records, coalesce(s.n, 0) AS stored_rows
       FROM t FULL OUTER JOIN s ON t.category = s.category)
SELECT folded, variant, topic_records, stored_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY folded) AS variants FROM v
) WHERE variants >= 2
"""

PALETTE_DARKEN_SQL = r"""
SELECT palette, category, color,
       CASE WHEN ok THEN '#' || lower(digits) END AS normalized,
       CASE WHEN ok THEN printf('#%02x%02x%02x',
              greatest(0, ('0x' || substr(digits, 1, 2))::INTEGER - 40),
              greatest(0, ('0x' || substr(digits, 3, 2))::INTEGER - 40),
              greatest(0, ('0x' || substr(digits, 5, 2))::INTEGER - 40)) END AS dark_color
FROM (
  SELECT *, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{6}'), false) AS ok
  FROM (SELECT *, regexp_replace(regexp_replace(color, '^\s+|\s+$', '', 'g'), '^#+', '') AS digits FROM palette_entries)
)
"""

APPROX_TOP_PUBLISHERS_EXACT_SQL = f"""
SELECT category, rank, source, count_estimate FROM (
  SELECT category, source, count(*) AS count_estimate,
         CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, source ASC) AS BIGINT) AS rank
  FROM {_ACCEPTED} WHERE source IS NOT NULL GROUP BY category, source
) WHERE rank <= 10
"""

__all__ = [
    "TOPIC_DECODE_AUDIT_SQL",
    "STORE_URL_LATEST_SQL",
    "CROSS_CATEGORY_URLS_SQL",
    "PUBLISHER_DAILY_VOLUME_SQL",
    "STORE_PARTITION_STATS_SQL",
    "CATEGORY_LIST_SQL",
    "CATEGORY_FRESHNESS_SQL",
    "TOPIC_PARTITION_SUMMARY_SQL",
    "INGEST_LAG_STATS_SQL",
    "RESEND_REPORT_SQL",
    "CATEGORY_VARIANT_AUDIT_SQL",
    "PALETTE_DARKEN_SQL",
    "APPROX_TOP_PUBLISHERS_EXACT_SQL",
]

ARTICLE_REVISION_HISTORY_SQL = f"""
SELECT url, row_number() OVER w AS version, title, description, first_seen, last_seen,
       lead(first_seen) OVER w AS replaced_at, records
FROM (
  SELECT url, title, description, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
         count(*) AS records, min((arrived_at, partition_no, offset_no)) AS first_record
  FROM {_ACCEPTED} WHERE url <> '' GROUP BY url, title, description
)
WINDOW w AS (PARTITION BY url ORDER BY first_record)
"""

TRENDING_WORDS_SQL = rf"""
WITH daily AS (
  SELECT category, day, word, count(DISTINCT url) AS stories
  FROM (
    SELECT category, url, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
           unnest(regexp_split_to_array(lower(title), '[^\p{{L}}\p{{Nd}}]+')) AS word
    FROM {_ACCEPTED} WHERE url <> ''
  ) WHERE word <> '' GROUP BY category, day, word
), compared AS (
  SELECT d.category, d.day, d.word, d.stories, coalesce(sum(b.stories), 0) AS earlier,
         least(7, d.day - (SELECT min(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE)) FROM topic_records)) AS days
  FROM daily d LEFT JOIN daily b
    ON b.category = d.category AND b.word = d.word AND b.day >= d.day - 7 AND b.day < d.day
  GROUP BY d.category, d.day, d.word, d.stories
)
SELECT category, day, rank, word, stories, CAST(earlier AS DOUBLE) / days AS baseline,
       stories - CAST(earlier AS DOUBLE) / days AS rise
FROM (
  SELECT *, row_number() OVER (PARTITION BY category, day ORDER BY stories * days - earlier DESC, word) AS rank
  FROM compared WHERE days > 0 AND stories * days > earlier
) WHERE rank <= 10
"""
