-- distinct_papers: DuckDB reference for the report of the same name.
WITH all_rows AS (
  SELECT 0 AS src, seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id FROM rated_papers
  UNION ALL SELECT 1 AS src, seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id FROM implicit_interactions
)
SELECT arxiv_id, CAST(arg_min(src, (src, seq)) AS INTEGER) AS first_src, arg_min(seq, (src, seq)) AS first_seq
FROM all_rows WHERE arxiv_id IS NOT NULL GROUP BY arxiv_id
