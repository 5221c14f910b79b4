WITH $loaded_rows,
added AS (
    SELECT wave, string_agg(column_name, ',' ORDER BY column_name) AS new_columns
    FROM stored_columns WHERE wave > (SELECT min(wave) FROM landing_files) GROUP BY wave
),
counts AS (
    SELECT wave, count(file_name) AS rows_added, count(blade_pitch_deg) AS pitches
    FROM (SELECT DISTINCT wave FROM landing_files) LEFT JOIN loaded USING (wave) GROUP BY wave
)
SELECT wave, new_columns IS NOT NULL AS first_run_failed, new_columns, rows_added,
       (sum(rows_added) OVER (ORDER BY wave))::BIGINT AS total_rows,
       (sum(pitches) OVER (ORDER BY wave))::BIGINT AS rows_with_pitch
FROM counts LEFT JOIN added USING (wave)
