-- assign_sessions: DuckDB reference for the report of the same name.
WITH votes AS (
  SELECT seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, user_id, rating, time AS raw_time,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{0,9})?') THEN try_cast(regexp_replace(substr(time, 1, 26), '\.$', '') AS TIMESTAMP) END AS t
  FROM rated_papers
), sentinel AS (
  SELECT min(t) - INTERVAL 1 YEAR AS s FROM votes
), filled AS (
  SELECT v.seq, v.arxiv_id, v.user_id, v.rating, coalesce(v.t, s.s) AS time, v.raw_time IS NULL AS undated
  FROM votes v CROSS JOIN sentinel s
),
gaps AS (
  SELECT *, date_diff('microsecond', lag(time) OVER (PARTITION BY user_id ORDER BY time, seq), time) AS gap_us,
         row_number() OVER (PARTITION BY user_id ORDER BY time, seq) AS row_no
  FROM filled WHERE user_id IS NOT NULL
), runs AS (
  SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us > 3600000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM gaps
), sess AS (
  SELECT *, CAST(CASE WHEN undated THEN 0 ELSE run END AS BIGINT) AS session_id FROM runs
)
SELECT seq, user_id, time, session_id FROM sess
