-- catalog_field_shares: DuckDB reference for the report of the same name.
WITH items AS (SELECT coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(categories), ' ', 1), '.', 1)), 'Other') AS field FROM paper_catalog),
counts AS (
  SELECT field AS category, count(*) AS n FROM items GROUP BY field
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category,
       CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share
FROM counts
