-- ingest_catalog: DuckDB reference for the report of the same name.
SELECT arxiv_id, categories AS category FROM paper_catalog
