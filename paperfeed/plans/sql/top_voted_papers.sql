-- top_voted_papers: DuckDB reference for the report of the same name.
WITH c AS (
  SELECT regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, count(*) FILTER (WHERE rating = 1) AS up, count(*) FILTER (WHERE rating = -1) AS down
  FROM rated_papers WHERE arxiv_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY up - down DESC, up DESC, arxiv_id) AS INTEGER) AS rank, arxiv_id,
       CAST(up - down AS BIGINT) AS net, CAST(up AS BIGINT) AS upvotes, CAST(down AS BIGINT) AS downvotes
FROM c ORDER BY rank LIMIT 20
