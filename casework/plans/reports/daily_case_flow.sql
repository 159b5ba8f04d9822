WITH entries AS (
    SELECT changed_at, coalesce(c.status IN ('Open', 'open'), false)::INTEGER AS is_open,
           is_open - lag(is_open, 1, 1) OVER in_order AS gain
    FROM status_changes c JOIN service_requests USING (service_request_id)
    WHERE changed_at >= requested_datetime
    WINDOW in_order AS (PARTITION BY service_request_id ORDER BY changed_at, change_id)
), events AS (
    SELECT (requested_datetime AT TIME ZONE 'UTC')::DATE AS day, true AS is_filing, 1 AS gain
    FROM service_requests
    UNION ALL
    SELECT (changed_at AT TIME ZONE 'UTC')::DATE, false, gain FROM entries
), days AS (
    SELECT DATE '2025-01-01' + n::INTEGER AS flow_date FROM range(365) numbers (n)
)
SELECT flow_date,
       count(*) FILTER (day = flow_date AND is_filing) AS filed,
       count(*) FILTER (day = flow_date AND gain = -1) AS left_open,
       count(*) FILTER (day = flow_date AND gain = 1 AND NOT is_filing) AS reopened,
       count(*) FILTER (is_filing) AS total_requests,
       coalesce(sum(gain), 0)::BIGINT AS open_requests,
       open_requests / greatest(total_requests, 1) * 100 AS pct_open
FROM days LEFT JOIN events ON day <= flow_date
GROUP BY flow_date
