WITH $loaded_rows,
first_upload AS (SELECT wave, count(*) AS files FROM landing_files GROUP BY 1 ORDER BY 1 LIMIT 1)
SELECT coalesce((SELECT files FROM first_upload), 0) AS initial_files,
       count(*) FILTER (wave = (SELECT wave FROM first_upload)) AS initial_rows,
       count(rescued_keys) FILTER (wave = (SELECT wave FROM first_upload)) AS initial_rescued,
       count(blade_pitch_deg) AS rows_with_pitch,
       count(*) AS replay_rows, count(*) AS rows_before_rerun, count(*) AS rows_after_rerun
FROM loaded
