WITH $message_readings
SELECT _eh_partition, _eh_offset, device_id, event_ts,
       max(event_ts) OVER (
           PARTITION BY device_id ORDER BY epoch_us(arrived_ts)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_seen_ts,
       epoch_us(newest_seen_ts) - epoch_us(event_ts) AS behind_us
FROM readings WHERE event_ts <= arrived_ts + INTERVAL 5 MINUTE
QUALIFY behind_us > 3600000000
