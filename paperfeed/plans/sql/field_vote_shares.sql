-- field_vote_shares: DuckDB reference for the report of the same name.
WITH catalog_entries AS (
  SELECT arxiv_id, min(categories) AS categories, count(*) AS listings FROM paper_catalog GROUP BY arxiv_id
),
voted AS (
  SELECT v.rating, coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(split_part(c.categories, ' ', 1)), ' ', 1), '.', 1)), 'Other') AS field
  FROM rated_papers v LEFT JOIN catalog_entries c ON c.arxiv_id = regexp_replace(v.arxiv_id, '\.pdf$', '')
)
SELECT field AS category, CAST(count(*) AS BIGINT) AS votes, CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS upvotes,
       count(*) / sum(count(*)) OVER () AS share, count(*) FILTER (WHERE rating = 1) / count(*) AS upvote_rate
FROM voted GROUP BY field
