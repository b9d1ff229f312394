-- preview_rows: DuckDB reference for the report of the same name.
SELECT seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, user_id, rating, time FROM rated_papers ORDER BY seq LIMIT 5
