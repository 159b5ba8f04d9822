-- uses: outcomes
WITH durations AS (
    SELECT ((epoch_us(least(next_violation_at, TIMESTAMP '2026-01-01'))
             - epoch_us(requested_datetime)) // 86400000000)::INTEGER AS day_no,
           coalesce(next_violation_at < '2026-01-01', false) AS is_event
    FROM outcomes
    WHERE opa_account_num IS NOT NULL AND requested_datetime < '2026-01-01'
),
days AS (
    SELECT day_no,
           (SELECT count(*) FROM durations longer WHERE longer.day_no >= d.day_no) AS at_risk,
           count(*) FILTER (is_event) AS events,
           count(*) FILTER (NOT is_event) AS censored
    FROM durations d
    GROUP BY day_no
)
SELECT *, 100 * (1 - product(1 - events / at_risk) OVER (ORDER BY day_no)) AS pct_validated
FROM days
