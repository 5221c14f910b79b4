-- `body` if it is one JSON object. DuckDB alone would also take NaN and trailing commas.
CASE WHEN try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
) THEN body END
