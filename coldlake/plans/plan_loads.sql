-- uses: plans/listed_tables
SELECT 'beta.' || name AS table_name, name AS output_folder, 'lakehouse' AS output_database, mode
FROM listed_tables
WHERE mode <> 'skip'
