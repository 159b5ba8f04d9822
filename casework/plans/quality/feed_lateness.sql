-- uses: deliveries
SELECT feed, strftime(instant, '%Y-%m') AS event_month, count(*) AS records,
       count(*) FILTER (days > 7) AS over_7d,
       count(*) FILTER (days > 30) AS over_30d,
       count(*) FILTER (days > 90) AS over_90d,
       max(days) AS max_lag_days
FROM (
    SELECT DISTINCT ON (feed, id) feed, instant,
           greatest((epoch_us(fetched_at) - epoch_us(instant)) // 86400000000, 0) AS days
    FROM deliveries
    WHERE id IS NOT NULL AND instant IS NOT NULL
    ORDER BY arrival_seq
)
GROUP BY ALL
