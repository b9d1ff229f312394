-- paper_vote_counts: DuckDB reference for the report of the same name.
WITH v AS (
  SELECT regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, count(*) FILTER (WHERE rating = 1) AS up, count(*) FILTER (WHERE rating = -1) AS down,
         count(DISTINCT user_id) AS voters
  FROM rated_papers WHERE arxiv_id IS NOT NULL GROUP BY 1
), r AS (
  SELECT regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, count(*) AS n FROM implicit_interactions WHERE arxiv_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(v.arxiv_id, r.arxiv_id) AS arxiv_id, CAST(coalesce(v.up, 0) AS BIGINT) AS upvotes,
       CAST(coalesce(v.down, 0) AS BIGINT) AS downvotes, CAST(coalesce(v.voters, 0) AS BIGINT) AS voters,
       CAST(coalesce(r.n, 0) AS BIGINT) AS interactions
FROM v FULL JOIN r ON v.arxiv_id = r.arxiv_id
