-- changed_votes: DuckDB reference for the report of the same name.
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
SELECT user_id, arxiv_id, CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS upvotes,
       CAST(count(*) FILTER (WHERE rating = -1) AS BIGINT) AS downvotes, arg_max(rating, (time, seq)) AS last_rating
FROM filled WHERE user_id IS NOT NULL AND arxiv_id IS NOT NULL GROUP BY user_id, arxiv_id
HAVING count(*) FILTER (WHERE rating = 1) > 0 AND count(*) FILTER (WHERE rating = -1) > 0
