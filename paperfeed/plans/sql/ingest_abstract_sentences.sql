-- ingest_abstract_sentences: DuckDB reference for the report of the same name.
SELECT regexp_replace(arxiv_id, '\.pdf$', '') AS arxiv_id, sentence_no, sentence FROM abstract_sentences
