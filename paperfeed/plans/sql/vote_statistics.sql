-- vote_statistics: DuckDB reference for the report of the same name.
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
first_interactions AS (
  SELECT user_id, min(time) AS first_interaction FROM filled WHERE user_id IS NOT NULL GROUP BY user_id
),
profile_votes AS (
  SELECT user_id,
         flatten(list(regexp_extract_all(arxiv_id, '\S+') ORDER BY time, seq) FILTER (WHERE rating = 1 AND arxiv_id IS NOT NULL)) AS pos,
         flatten(list(regexp_extract_all(arxiv_id, '\S+') ORDER BY time, seq) FILTER (WHERE rating = -1 AND arxiv_id IS NOT NULL)) AS neg,
         count(*) FILTER (WHERE rating IN (1, -1) AND arxiv_id IS NOT NULL) AS n
  FROM sess GROUP BY user_id
), profiles AS (
  SELECT p.user_id,
         coalesce(p.pos, []::VARCHAR[]) AS positive_papers,
         coalesce(p.neg, []::VARCHAR[]) AS negative_papers,
         CAST(len(coalesce(p.pos, []::VARCHAR[])) AS BIGINT) AS upvotes,
         CAST(len(coalesce(p.neg, []::VARCHAR[])) AS BIGINT) AS downvotes,
         f.first_interaction
  FROM profile_votes p LEFT JOIN first_interactions f USING (user_id)
  WHERE p.n > 0
),
stats_in AS (
  SELECT 'up' AS vote, upvotes AS x FROM profiles UNION ALL SELECT 'down', downvotes FROM profiles
), moments AS (
  SELECT vote, count(*) AS n, sum(x) AS total, avg(x) AS mean, median(x) AS median, min(x) AS mn, max(x) AS mx,
         avg(power(x - (SELECT avg(x) FROM stats_in s2 WHERE s2.vote = s.vote), 2)) AS m2,
         avg(power(x - (SELECT avg(x) FROM stats_in s2 WHERE s2.vote = s.vote), 3)) AS m3,
         avg(power(x - (SELECT avg(x) FROM stats_in s2 WHERE s2.vote = s.vote), 4)) AS m4
  FROM stats_in s GROUP BY vote
), stats AS (
  SELECT vote, CAST(n AS BIGINT) AS users, CAST(total AS BIGINT) AS total, mean, CAST(median AS DOUBLE) AS median,
         CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
         CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
         CAST(mn AS BIGINT) AS min, CAST(mx AS BIGINT) AS max
  FROM moments
)
SELECT * FROM stats
