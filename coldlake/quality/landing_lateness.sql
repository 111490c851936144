-- uses: sources/landed_files
SELECT
    feed,
    CASE WHEN regexp_full_match(day_folder, '\d{4}/\d\d/\d\d')
        THEN (landed_at::DATE - TRY_CAST(replace(day_folder, '/', '-') AS DATE))::INTEGER
    END AS days_late,
    count(*) AS files
FROM landed_files
WHERE feed <> 'other'
GROUP BY ALL
