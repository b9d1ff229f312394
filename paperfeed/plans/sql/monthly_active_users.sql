-- monthly_active_users: DuckDB reference for the report of the same name.
WITH rows AS (
  SELECT 0 AS src, user_id, strftime(CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{0,9})?') THEN try_cast(regexp_replace(substr(time, 1, 26), '\.$', '') AS TIMESTAMP) END, '%Y-%m') AS month FROM rated_papers
  UNION ALL SELECT 1, user_id, strftime(CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{0,9})?') THEN try_cast(regexp_replace(substr(time, 1, 26), '\.$', '') AS TIMESTAMP) END, '%Y-%m') FROM implicit_interactions
)
SELECT month, CAST(count(DISTINCT user_id) FILTER (WHERE src = 0) AS BIGINT) AS voters,
       CAST(count(DISTINCT user_id) FILTER (WHERE src = 1) AS BIGINT) AS readers,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE src = 0) AS BIGINT) AS votes, CAST(count(*) FILTER (WHERE src = 1) AS BIGINT) AS interactions
FROM rows WHERE month IS NOT NULL AND user_id IS NOT NULL GROUP BY month
