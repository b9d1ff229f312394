-- ingest_implicit: DuckDB reference for the report of the same name.
SELECT seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, user_id, time FROM implicit_interactions
