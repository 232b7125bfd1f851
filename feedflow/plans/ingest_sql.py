"""Reference SQL (DuckDB dialect) for the ingest jobs, used by the tests.

Each constant states what a job returns over tables registered as views
under their own names (topic_records, news_articles, ...). They are
independent statements of the rules, written as plain window queries.
"""

# Accepted publication time forms, with the date, time, fraction (first three
# digits) and zone captured in groups 1 to 4.
_PUBLISHED = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,3})\d*)?(Z|[+-]\d{2}:\d{2})?)?$"

# Every topic record decoded, with published_ts, batch_id and reject reason.
DECODED_TOPIC_SQL = f"""
SELECT partition_no, offset_no, arrived_at, msg_value, parsed,
       title, description, url, "publishedAt", source, category, published_ts,
       CAST(floor(epoch_us(arrived_at) / 600000000.0) AS BIGINT) AS batch_id,
       CASE WHEN NOT parsed THEN 'malformed'
            WHEN category IS NULL OR category = '' THEN 'bad_category'
            WHEN published_ts IS NULL THEN 'bad_timestamp' END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match("publishedAt", '{_PUBLISHED}') THEN try_cast(
        regexp_extract("publishedAt", '{_PUBLISHED}', 1) || 'T'
        || coalesce(nullif(regexp_extract("publishedAt", '{_PUBLISHED}', 2), ''), '00:00:00')
        || CASE WHEN regexp_extract("publishedAt", '{_PUBLISHED}', 3) = '' THEN ''
                ELSE '.' || regexp_extract("publishedAt", '{_PUBLISHED}', 3) END
        || coalesce(nullif(regexp_extract("publishedAt", '{_PUBLISHED}', 4), ''), 'Z')
      AS TIMESTAMPTZ) END AS published_ts
  FROM (
    SELECT partition_no, offset_no, arrived_at, msg_value, parsed,
           CASE WHEN parsed THEN j->>'$.title' END AS title,
           CASE WHEN parsed THEN j->>'$.description' END AS description,
           CASE WHEN parsed THEN j->>'$.url' END AS url,
           CASE WHEN parsed THEN j->>'$.publishedAt' END AS "publishedAt",
           CASE WHEN parsed THEN j->>'$.source' END AS source,
           CASE WHEN parsed THEN j->>'$.category' END AS category
    FROM (
      SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed
      FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS j FROM topic_records)
    )
  )
)
"""

TOPIC_DECODE_AUDIT_SQL = f"""
SELECT partition_no, offset_no, arrived_at,
       CAST(row_number() OVER (ORDER BY arrived_at, partition_no, offset_no) AS BIGINT) AS seq,
       parsed, title, description, url, "publishedAt", source, category, published_ts
FROM ({DECODED_TOPIC_SQL})
"""

# Accepted records kept by the per-batch url dedup, as store rows with url-hash ids.
_KEPT_ROWS_SQL = f"""
SELECT category, published_ts AS publishedat, md5(coalesce(url, '')) AS new_id,
       title, description, url, source, 1 AS src, arrived_at, partition_no, offset_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, url ORDER BY arrived_at, partition_no, offset_no) AS keep_rn
  FROM ({DECODED_TOPIC_SQL}) WHERE reason IS NULL
) WHERE keep_rn = 1
"""

# The store after ingesting the whole topic on top of news_articles.
STORE_AFTER_INGEST_SQL = f"""
SELECT category, publishedat, new_id, title, description, url, source FROM (
  SELECT *, row_number() OVER (
      PARTITION BY category, publishedat, new_id
      ORDER BY src DESC, arrived_at DESC NULLS LAST, partition_no DESC, offset_no DESC) AS win_rn
  FROM (
    SELECT category, publishedat, new_id, title, description, url, source,
           0 AS src, CAST(NULL AS TIMESTAMPTZ) AS arrived_at, CAST(NULL AS INTEGER) AS partition_no,
           CAST(NULL AS BIGINT) AS offset_no
    FROM news_articles
    UNION ALL
    {_KEPT_ROWS_SQL}
  )
) WHERE win_rn = 1
"""

INGEST_BATCH_COUNTS_SQL = f"""
SELECT batch_id, to_timestamp(batch_id * 600) AS window_start,
       count(*) AS records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(DISTINCT url) FILTER (WHERE reason IS NULL)
         + max(CASE WHEN reason IS NULL AND url IS NULL THEN 1 ELSE 0 END) AS kept
FROM ({DECODED_TOPIC_SQL})
GROUP BY batch_id
"""

# Kept rows with positional ids: every record of a batch numbered from 0 in arrival order, rejects included.
_KEPT_POSITION_ROWS_SQL = f"""
SELECT category, published_ts AS publishedat, CAST(position_id AS VARCHAR) AS new_id,
       title, description, url, source, 1 AS src, arrived_at, partition_no, offset_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, url ORDER BY arrived_at, partition_no, offset_no) AS keep_rn
  FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY arrived_at, partition_no, offset_no) - 1 AS position_id
    FROM ({DECODED_TOPIC_SQL})
  ) WHERE reason IS NULL
) WHERE keep_rn = 1
"""


def _resolved(base: str, kept: str) -> str:
    return f"""
SELECT category, publishedat, new_id, title, description, url, source FROM (
  SELECT *, row_number() OVER (
      PARTITION BY category, publishedat, new_id
      ORDER BY src DESC, arrived_at DESC NULLS LAST, partition_no DESC, offset_no DESC) AS win_rn
  FROM (
    {base}
    {kept}
  )
) WHERE win_rn = 1
"""


_BASE_ROWS = """
    SELECT category, publishedat, new_id, title, description, url, source,
           0 AS src, CAST(NULL AS TIMESTAMPTZ) AS arrived_at, CAST(NULL AS INTEGER) AS partition_no,
           CAST(NULL AS BIGINT) AS offset_no
    FROM news_articles
    UNION ALL"""

STORE_AFTER_POSITION_INGEST_SQL = _resolved(_BASE_ROWS, _KEPT_POSITION_ROWS_SQL)

POSITION_ID_COLLISIONS_SQL = f"""
WITH kept AS ({_KEPT_ROWS_SQL}),
     by_hash AS ({_resolved("", _KEPT_ROWS_SQL)}),
     by_position AS ({_resolved("", _KEPT_POSITION_ROWS_SQL)})
SELECT k.category, k.written,
       coalesce(h.n, 0) AS stored_url_hash, coalesce(p.n, 0) AS stored_position,
       coalesce(l.n, 0) AS lost_urls
FROM (SELECT category, count(*) AS written FROM kept GROUP BY category) k
LEFT JOIN (SELECT category, count(*) AS n FROM by_hash GROUP BY category) h ON h.category = k.category
LEFT JOIN (SELECT category, count(*) AS n FROM by_position GROUP BY category) p ON p.category = k.category
LEFT JOIN (
  SELECT category, count(*) AS n FROM (
    SELECT DISTINCT category, url FROM kept
    EXCEPT
    SELECT DISTINCT category, url FROM by_position
  ) GROUP BY category
) l ON l.category = k.category
"""
