-- cleaned_id_report: DuckDB reference for the report of the same name.
SELECT 0 AS src, seq, arxiv_id AS before, substr(arxiv_id, 1, length(arxiv_id) - 4) AS after FROM rated_papers WHERE suffix(arxiv_id, '.pdf')
UNION ALL SELECT 1 AS src, seq, arxiv_id AS before, substr(arxiv_id, 1, length(arxiv_id) - 4) AS after FROM implicit_interactions WHERE suffix(arxiv_id, '.pdf')
