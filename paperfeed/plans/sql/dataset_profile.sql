-- dataset_profile: DuckDB reference for the report of the same name.
SELECT 'rated_papers' AS dataset, CAST(count(*) AS BIGINT) AS rows, 4 AS columns, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM rated_papers
UNION ALL SELECT 'implicit_interactions', CAST(count(*) AS BIGINT), 3, CAST(count(DISTINCT user_id) AS BIGINT) FROM implicit_interactions
