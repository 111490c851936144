-- uses: sources/landed_files
-- Lines that are not blank. The record is null unless the line is a JSON object.
SELECT
    *,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS record
FROM (
    SELECT
        * EXCLUDE (content, all_lines),
        unnest(all_lines) AS line,
        generate_subscripts(all_lines, 1)::INTEGER AS line_number
    FROM landed_files
)
WHERE regexp_matches(line, '[^ \t]')
