SELECT *, timezone('UTC', _eh_enqueued_ts)::DATE AS enqueued_day FROM hub_bronze
