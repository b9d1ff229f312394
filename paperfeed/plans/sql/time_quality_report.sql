-- time_quality_report: DuckDB reference for the report of the same name.
WITH votes AS (
  SELECT seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, user_id, rating, time AS raw_time,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{0,9})?') THEN try_cast(regexp_replace(substr(time, 1, 26), '\.$', '') AS TIMESTAMP) END AS t
  FROM rated_papers
), sentinel AS (
  SELECT min(t) - INTERVAL 1 YEAR AS s FROM votes
), filled AS (
  SELECT v.seq, v.arxiv_id, v.user_id, v.rating, coalesce(v.t, s.s) AS time, v.raw_time IS NULL AS undated
  FROM votes v CROSS JOIN sentinel s
)
SELECT CAST(count(*) FILTER (WHERE raw_time IS NULL) AS BIGINT) AS missing_at_input,
       CAST(count(*) FILTER (WHERE raw_time IS NOT NULL AND NOT regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')) AS BIGINT) AS not_whole_seconds,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS missing_after_parse,
       CAST(CASE WHEN min(t) IS NULL THEN count(*) FILTER (WHERE t IS NULL) ELSE 0 END AS BIGINT) AS missing_after_fill,
       CASE WHEN count(*) FILTER (WHERE t IS NULL) > 0 THEN min(t) - INTERVAL 1 YEAR ELSE min(t) END AS min_after_fill
FROM votes
