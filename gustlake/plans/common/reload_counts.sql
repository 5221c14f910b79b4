$placed_messages,
-- What a reload of the main table from the whole log counts.
reload_counts AS (
    SELECT count(*) AS staged_rows, count(*) FILTER (is_stored) AS present_rows,
           count(*) FILTER (NOT is_stored) AS missing_rows,
           (SELECT count(*) FROM hub_bronze) AS rows_before
    FROM placed
)
