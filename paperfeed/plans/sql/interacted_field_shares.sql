-- interacted_field_shares: DuckDB reference for the report of the same name.
WITH catalog_entries AS (
  SELECT arxiv_id, min(categories) AS categories, count(*) AS listings FROM paper_catalog GROUP BY arxiv_id
),
all_rows AS (
  SELECT 0 AS src, seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id FROM rated_papers
  UNION ALL SELECT 1 AS src, seq, regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id FROM implicit_interactions
), papers AS (
  SELECT arxiv_id, arg_min(src, (src, seq)) AS first_src, arg_min(seq, (src, seq)) AS first_seq
  FROM all_rows WHERE arxiv_id IS NOT NULL GROUP BY arxiv_id
), paper_categories AS (
  SELECT p.arxiv_id, CAST(p.first_src AS INTEGER) AS first_src, p.first_seq,
         split_part(c.categories, ' ', 1) AS category
  FROM papers p LEFT JOIN catalog_entries c USING (arxiv_id)
),
items AS (SELECT coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(category), ' ', 1), '.', 1)), 'Other') AS field FROM paper_categories),
counts AS (
  SELECT field AS category, count(*) AS n FROM items GROUP BY field
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category,
       CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share
FROM counts
