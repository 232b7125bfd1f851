"""Reference SQL (DuckDB dialect) for the story jobs, used by the tests."""

from feedflow.plans.feed_sql import LATEST_FEED_SQL
from feedflow.plans.ingest_sql import DECODED_TOPIC_SQL

# Every story of the feed compared with every stored story.
RELATED_STORIES_SQL = rf"""
WITH story AS (
  SELECT url, title, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY publishedat DESC, new_id DESC, category) AS rn
    FROM news_articles WHERE url <> ''
  ) WHERE rn = 1
), counted AS (
  SELECT url, word, count(*) AS n
  FROM (SELECT url, unnest(regexp_split_to_array(lower(text), '[^\p{{L}}\p{{Nd}}]+')) AS word FROM story)
  WHERE word <> '' GROUP BY url, word
), weighed AS (
  SELECT url, word, n * ln((SELECT count(*) FROM story)::DOUBLE / count(*) OVER (PARTITION BY word)) AS weight FROM counted
), length AS (SELECT url, sqrt(sum(weight * weight)) AS l FROM weighed GROUP BY url),
compared AS (
  SELECT a.url, b.url AS related_url, round(sum(a.weight * b.weight) / any_value(x.l * y.l), 6) AS similarity
  FROM weighed a JOIN weighed b ON a.word = b.word AND a.url <> b.url JOIN length x ON x.url = a.url JOIN length y ON y.url = b.url
  WHERE a.url IN (SELECT url FROM ({LATEST_FEED_SQL})) AND x.l > 0 AND y.l > 0
  GROUP BY a.url, b.url
)
SELECT url, rank, related_url, (SELECT title FROM story WHERE story.url = related_url) AS related_title, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY similarity DESC, related_url) AS rank FROM compared WHERE similarity > 0
) WHERE rank <= 5
"""

# Titles in lower case with single spaces, for records whose title says something.
TITLED_RECORDS_SQL = rf"""
SELECT *, trim(regexp_replace(lower(title), '[\s\x0B\x{{85}}\p{{Z}}]+', ' ', 'g')) AS told
FROM ({DECODED_TOPIC_SQL}) WHERE reason IS NULL AND told NOT IN ('', '[removed]')
"""

# Urls that share titles belong to one story, named by its smallest url.
DAILY_DIGEST_SQL = f"""
WITH RECURSIVE titled AS MATERIALIZED (SELECT * FROM ({TITLED_RECORDS_SQL}) WHERE url <> ''),
link AS MATERIALIZED (SELECT DISTINCT a.url, b.url AS other FROM (SELECT DISTINCT url, told FROM titled) a JOIN (SELECT DISTINCT url, told FROM titled) b USING (told)),
reached AS (SELECT url, other FROM link UNION SELECT r.url, l.other FROM reached r JOIN link l ON l.url = r.other),
story AS (SELECT url, min(other) AS story FROM reached GROUP BY url),
day AS (
  SELECT CAST(arrived_at AS DATE) AS day, story, arg_max(struct_pack(title, url, source), (arrived_at, partition_no, offset_no)) AS last,
         count(DISTINCT nullif(source, '')) AS publishers, count(*) AS records, list_sort(list(DISTINCT category)) AS categories
  FROM titled JOIN story USING (url) GROUP BY ALL
)
SELECT day, rank, story, last.title, last.url, last.source, publishers, records, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY publishers DESC, records DESC, story) AS rank FROM day
) WHERE rank <= 10
"""
