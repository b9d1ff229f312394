-- union_interactions: DuckDB reference for the report of the same name.
SELECT 0 AS src, seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, user_id, rating, time FROM rated_papers
UNION ALL SELECT 1 AS src, seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, user_id, 0 AS rating, time FROM implicit_interactions
