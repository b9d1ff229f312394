-- session_quality_report: DuckDB reference for the report of the same name.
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
),
session_rows AS (
  SELECT user_id, session_id, min(time) AS time,
         nullif(string_agg(CASE WHEN rating = 1 THEN arxiv_id END, ' ' ORDER BY time, seq), '') AS positive_papers,
         nullif(string_agg(CASE WHEN rating = -1 THEN arxiv_id END, ' ' ORDER BY time, seq), '') AS negative_papers
  FROM sess GROUP BY user_id, session_id
), history AS (
  SELECT s.user_id, s.session_id,
         nullif(string_agg(r.arxiv_id || CASE WHEN r.rating = 1 THEN '+1' ELSE '-1' END, ' ' ORDER BY r.time, r.seq), '') AS history
  FROM session_rows s LEFT JOIN sess r
    ON r.user_id = s.user_id AND r.session_id < s.session_id AND r.arxiv_id IS NOT NULL
  GROUP BY s.user_id, s.session_id
), session_table AS (
  SELECT s.user_id, s.session_id, s.time, s.positive_papers, s.negative_papers, h.history
  FROM session_rows s JOIN history h USING (user_id, session_id)
)
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE gap_us IS NULL) AS BIGINT) AS null_gaps,
       CAST(count(*) FILTER (WHERE undated) AS BIGINT) AS undated_ratings,
       (SELECT CAST(count(*) AS BIGINT) FROM session_table) AS sessions,
       (SELECT CAST(count(*) FILTER (WHERE history IS NULL) AS BIGINT) FROM session_table) AS null_histories
FROM sess
