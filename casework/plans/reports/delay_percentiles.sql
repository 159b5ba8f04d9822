-- uses: outcomes
SELECT request_month, len(delays) AS validated, list_avg(delays) AS mean_seconds,
       delays[(len(delays) * 50 + 99) // 100] AS p50_seconds,
       delays[(len(delays) * 90 + 99) // 100] AS p90_seconds,
       delays[(len(delays) * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT request_month,
           list_sort(list((epoch_us(next_violation_at) - epoch_us(requested_datetime)) / 1e6))
               AS delays
    FROM outcomes
    WHERE is_validated
    GROUP BY request_month
)
