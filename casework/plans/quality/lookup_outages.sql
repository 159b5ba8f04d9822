-- uses: stream_lookup_health
-- An hour less its place among the bad hours is the same throughout an unbroken run.
SELECT min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       sum(calls)::BIGINT AS calls, sum(errors)::BIGINT AS errors
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS outage
    FROM stream_lookup_health
    WHERE errors >= 3 AND errors >= 0.25 * calls
)
GROUP BY outage
