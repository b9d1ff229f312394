-- repeated_votes: DuckDB reference for the report of the same name.
SELECT arxiv_id, user_id, rating, time, CAST(count(*) AS BIGINT) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM rated_papers GROUP BY arxiv_id, user_id, rating, time HAVING count(*) > 1
