-- catalog_main_fields: DuckDB reference for the report of the same name.
SELECT arxiv_id, categories, split_part(split_part(lower(categories), ' ', 1), '.', 1) AS archive,
       coalesce((SELECT field FROM archive_fields a WHERE a.archive = split_part(split_part(lower(categories), ' ', 1), '.', 1)), 'Other') AS field FROM paper_catalog
