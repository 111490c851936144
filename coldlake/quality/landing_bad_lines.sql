-- uses: sources/landed_lines
SELECT
    path, line_number, line,
    json_valid(content) AND regexp_matches(content, '^\s*\{') AS whole_file_valid
FROM landed_lines JOIN landing_files USING (path)
WHERE record IS NULL
