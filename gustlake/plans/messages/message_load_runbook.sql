SELECT *, count(*) OVER (PARTITION BY round_no) AS round_input_rows, count(*) OVER () AS staged_rows
FROM (
    SELECT $fields, if($instant < TIMESTAMP '2026-03-08 18:00:00', 1, 2) AS round_no
    FROM turbine_outbox
)
