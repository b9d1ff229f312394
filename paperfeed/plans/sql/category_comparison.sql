-- category_comparison: DuckDB reference for the report of the same name.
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
left_items AS (SELECT coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(category), ' ', 1), '.', 1)), 'Other') AS field FROM paper_categories),
right_items AS (SELECT coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(categories), ' ', 1), '.', 1)), 'Other') AS field FROM paper_catalog),
lc AS (SELECT field AS category, count(*) AS left_n FROM left_items GROUP BY field),
rc AS (SELECT field AS category, count(*) AS right_n FROM right_items GROUP BY field),
tot AS (SELECT (SELECT count(*) FROM left_items) AS lt, (SELECT count(*) FROM right_items) AS rt)
SELECT CAST(row_number() OVER (ORDER BY lc.left_n DESC, lc.category) AS INTEGER) AS rank, lc.category,
       CAST(lc.left_n AS BIGINT) AS left_n, 100.0 * lc.left_n / tot.lt AS left_pct,
       100.0 * rc.right_n / tot.rt AS right_pct, -(100.0 * rc.right_n / tot.rt) AS right_mirrored,
       CAST(tot.lt AS BIGINT) AS left_total, CAST(tot.rt AS BIGINT) AS right_total
FROM lc LEFT JOIN rc USING (category) CROSS JOIN tot
