WITH RECURSIVE histories AS (
    SELECT device_id, measure_name, list(measured) AS kept
    FROM hub_bronze UNPIVOT (
        measured FOR measure_name IN (wind_speed_mps, rotor_rpm, power_output_kw, nacelle_temp_c)
    )
    WHERE device_id IS NOT NULL AND isfinite(measured)
    GROUP BY device_id, measure_name HAVING count(*) >= 2
),
passes AS (
    SELECT device_id, measure_name, len(kept) AS total, 0 AS pass, kept FROM histories
    UNION ALL
    SELECT device_id, measure_name, total, pass + 1,
           list_filter(kept, lambda x: abs(x - middle) <= 3 * spread + 0.000001) AS inliers
    FROM (SELECT *, list_avg(kept) AS middle, list_stddev_samp(kept) AS spread FROM passes)
    WHERE pass < 10 AND len(inliers) < len(kept)
)
SELECT device_id, measure_name, pass AS clip_rounds, len(kept) AS kept_count,
       total - len(kept) AS dropped_count,
       list_avg(kept) - 3 * list_stddev_samp(kept) AS lower_limit,
       list_avg(kept) + 3 * list_stddev_samp(kept) AS upper_limit
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY device_id, measure_name)
