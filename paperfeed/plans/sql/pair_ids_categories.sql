-- pair_ids_categories: DuckDB reference for the report of the same name.
SELECT i.pos, i.arxiv_id, c.category FROM lookup_ids i JOIN lookup_categories c USING (pos)
