-- uncatalogued_papers: DuckDB reference for the report of the same name.
WITH v AS (SELECT regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, count(*) AS n FROM rated_papers WHERE arxiv_id IS NOT NULL GROUP BY 1),
r AS (SELECT regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, count(*) AS n FROM implicit_interactions WHERE arxiv_id IS NOT NULL GROUP BY 1)
SELECT coalesce(v.arxiv_id, r.arxiv_id) AS arxiv_id, CAST(coalesce(v.n, 0) AS BIGINT) AS votes, CAST(coalesce(r.n, 0) AS BIGINT) AS interactions
FROM v FULL JOIN r ON v.arxiv_id = r.arxiv_id
WHERE coalesce(v.arxiv_id, r.arxiv_id) NOT IN (SELECT arxiv_id FROM paper_catalog)
