CASE WHEN regexp_full_match(
    event_time,
    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
) AND event_time NOT LIKE '0000%' THEN timezone('UTC', try_cast(event_time AS TIMESTAMPTZ)) END
