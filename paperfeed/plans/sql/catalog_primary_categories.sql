-- catalog_primary_categories: DuckDB reference for the report of the same name.
WITH catalog_entries AS (
  SELECT arxiv_id, min(categories) AS categories, count(*) AS listings FROM paper_catalog GROUP BY arxiv_id
)
SELECT arxiv_id, categories, split_part(categories, ' ', 1) AS category,
       split_part(split_part(lower(categories), ' ', 1), '.', 1) AS archive, coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(categories), ' ', 1), '.', 1)), 'Other') AS field,
       CAST(listings AS BIGINT) AS listings FROM catalog_entries
