-- uses: outcomes
WITH gaps AS (
    SELECT opa_account_num, requested_datetime,
           requested_datetime - lag(requested_datetime) OVER in_order AS gap
    FROM outcomes
    WHERE opa_account_num IS NOT NULL AND requested_datetime IS NOT NULL
    WINDOW in_order AS (PARTITION BY opa_account_num ORDER BY requested_datetime)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 DAY) OVER in_order AS episode
    FROM gaps
    WINDOW in_order AS (PARTITION BY opa_account_num ORDER BY requested_datetime)
),
episodes AS (
    SELECT opa_account_num, min(requested_datetime) AS started_at,
           max(requested_datetime) AS ended_at, count(*) AS requests
    FROM numbered
    GROUP BY opa_account_num, episode
)
SELECT e.*, count(cartodb_id) AS violations
FROM episodes e
LEFT JOIN stored_violations v
       ON v.opa_account_num = e.opa_account_num
      AND casecreateddate > started_at AND casecreateddate <= ended_at + INTERVAL 30 DAY
GROUP BY ALL
