"""Reference SQL (DuckDB dialect) for the feed jobs, used by the tests.

The feed clock defaults to the newest publishedat of the store being served.
"""

from feedflow.plans.ingest_sql import _KEPT_ROWS_SQL, STORE_AFTER_INGEST_SQL


def _time_ago(clock: str, column: str = "publishedat") -> str:
    age = f"(epoch_us({clock}) - epoch_us({column}))"
    hours = f"floor({age} / 3600000000.0)"
    return (
        f"CAST(CAST({hours} AS BIGINT) AS VARCHAR) || 'h ' || "
        f"CAST(CAST(floor(({age} - 3600000000 * {hours}) / 60000000.0) AS BIGINT) AS VARCHAR) || 'm ago'"
    )


def _latest_feed_over(store: str, groups: str = "category", limit: int = 20, clock: str | None = None) -> str:
    clock = clock or f"(SELECT max(publishedat) FROM {store} AS clock_src)"
    return f"""
SELECT {groups}, rank, publishedat, new_id, title, description, {'source, ' if 'source' not in groups else ''}url,
       {_time_ago(clock)} AS time_ago
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {groups} ORDER BY publishedat DESC, new_id ASC) AS BIGINT) AS rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {groups}, url ORDER BY publishedat, new_id) AS url_rn
    FROM {store} AS feed_src
  ) WHERE url_rn = 1
) WHERE rank <= {limit}
"""


LATEST_FEED_SQL = _latest_feed_over("news_articles")

TOPIC_TO_LATEST_FEED_SQL = _latest_feed_over(f"({STORE_AFTER_INGEST_SQL})")

_STORE_CLOCK = "(SELECT max(publishedat) FROM news_articles)"

PUBLISHER_FEED_SQL = _latest_feed_over(
    "(SELECT * FROM news_articles WHERE source IS NOT NULL)", groups="category, source", clock=_STORE_CLOCK
)

# The single-category feed for its default category, 'general'.
SINGLE_CATEGORY_FEED_SQL = _latest_feed_over(
    "(SELECT * FROM news_articles WHERE category = 'general')",
    clock="(SELECT max(publishedat) FROM news_articles WHERE category = 'general')",
)

CATEGORY_FEED_AS_WRITTEN_SQL = f"""
SELECT category, rank, publishedat, new_id, title, description, source, url,
       {_time_ago(_STORE_CLOCK)} AS time_ago
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY publishedat DESC, new_id ASC) AS BIGINT) AS rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY category, url ORDER BY publishedat, new_id) AS url_rn
    FROM (
      SELECT *, row_number() OVER (PARTITION BY category ORDER BY publishedat, new_id) AS pos
      FROM news_articles
    ) WHERE pos <= 20
  ) WHERE url_rn = 1
)
"""

CATEGORY_FEED_COUNTS_SQL = f"""
WITH latest AS ({LATEST_FEED_SQL}), written AS ({CATEGORY_FEED_AS_WRITTEN_SQL})
SELECT s.category, s.stored_rows,
       coalesce(l.n, 0) AS latest_rows, coalesce(w.n, 0) AS as_written_rows
FROM (SELECT category, count(*) AS stored_rows FROM news_articles GROUP BY category) s
LEFT JOIN (SELECT category, count(*) AS n FROM latest GROUP BY category) l ON l.category = s.category
LEFT JOIN (SELECT category, count(*) AS n FROM written GROUP BY category) w ON w.category = s.category
"""

FEED_Q1_DIFFERENCE_SQL = f"""
WITH latest AS ({LATEST_FEED_SQL}), written AS ({CATEGORY_FEED_AS_WRITTEN_SQL})
SELECT c.category,
       (SELECT count(*) FROM latest l WHERE l.category = c.category AND NOT EXISTS (
          SELECT 1 FROM written w WHERE w.category = l.category AND w.url IS NOT DISTINCT FROM l.url)) AS missing_urls,
       (SELECT max(publishedat) FROM latest l WHERE l.category = c.category) AS newest_latest,
       (SELECT max(publishedat) FROM written w WHERE w.category = c.category) AS newest_as_written
FROM (SELECT DISTINCT category FROM news_articles) c
"""

# Brute force: every hour boundary joined with every row version visible by then.
HOURLY_FEED_REPLAY_SQL = f"""
WITH kept AS (
  SELECT category, publishedat, new_id, title, description, url, source, arrived_at, partition_no, offset_no,
         CAST(floor(epoch_us(arrived_at) / 600000000.0) AS BIGINT) AS batch_id
  FROM ({_KEPT_ROWS_SQL})
), vers AS (
  SELECT *, (CAST(floor(batch_id * 600 / 3600.0) AS BIGINT) + 1) * 3600 AS from_s FROM kept
), hours AS (
  SELECT unnest(range(
    (CAST(floor(epoch_us(min(arrived_at)) / 3600000000.0) AS BIGINT) + 1) * 3600,
    (CAST(floor(epoch_us(max(arrived_at)) / 3600000000.0) AS BIGINT) + 1) * 3600 + 1, 3600)) AS h_s
  FROM topic_records
), store_at AS (
  SELECT * FROM (
    SELECT hours.h_s, vers.*, row_number() OVER (
        PARTITION BY hours.h_s, category, publishedat, new_id
        ORDER BY batch_id DESC, arrived_at DESC, partition_no DESC, offset_no DESC) AS v_rn
    FROM hours JOIN vers ON vers.from_s <= hours.h_s
  ) WHERE v_rn = 1
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY h_s, category, url ORDER BY publishedat, new_id) AS u_rn FROM store_at
  ) WHERE u_rn = 1
)
SELECT to_timestamp(h_s) AS as_of, category, rank, publishedat, new_id, title, description, source, url,
       {_time_ago("to_timestamp(h_s)")} AS time_ago
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY h_s, category ORDER BY publishedat DESC, new_id ASC) AS BIGINT) AS rank
  FROM firsts
) WHERE rank <= 20
"""

FEED_CHURN_HOURLY_SQL = f"""
WITH feeds AS (SELECT as_of, category, url FROM ({HOURLY_FEED_REPLAY_SQL})),
     cur AS (SELECT DISTINCT as_of, category, url FROM feeds),
     prev AS (
       SELECT DISTINCT as_of + INTERVAL 1 HOUR AS as_of, category, url FROM feeds
       WHERE as_of + INTERVAL 1 HOUR <= (SELECT max(as_of) FROM feeds)
     )
SELECT coalesce(c.as_of, p.as_of) AS as_of, coalesce(c.category, p.category) AS category,
       count(c.as_of) AS shown,
       count(*) FILTER (WHERE p.as_of IS NULL) AS entered,
       count(*) FILTER (WHERE c.as_of IS NULL) AS "left"
FROM cur c FULL OUTER JOIN prev p
  ON c.as_of = p.as_of AND c.category = p.category AND c.url IS NOT DISTINCT FROM p.url
GROUP BY 1, 2
"""
