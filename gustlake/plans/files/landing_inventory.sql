SELECT timezone('UTC', modified_ts)::DATE AS modified_day, count(*) AS file_count,
       count(*) FILTER (file_text = '') AS empty_files,
       sum(strlen(file_text))::BIGINT AS total_bytes, max(strlen(file_text)) AS largest_bytes
FROM landing_files GROUP BY 1
