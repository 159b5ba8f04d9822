-- uses: outcomes
SELECT service_request_id,
       count(*) FILTER (gap < INTERVAL 0 DAY AND gap >= -INTERVAL 30 DAY) AS before_30d,
       count(*) FILTER (gap > INTERVAL 0 DAY AND gap <= INTERVAL 7 DAY) AS after_7d,
       count(*) FILTER (gap > INTERVAL 0 DAY AND gap <= INTERVAL 30 DAY) AS after_30d,
       count(*) FILTER (gap > INTERVAL 0 DAY AND gap <= INTERVAL 90 DAY) AS after_90d,
       count(DISTINCT gap) FILTER (gap > INTERVAL 0 DAY AND gap <= INTERVAL 30 DAY) AS cases_30d
FROM (
    SELECT service_request_id, casecreateddate - requested_datetime AS gap
    FROM outcomes LEFT JOIN stored_violations USING (opa_account_num)
    WHERE opa_account_num IS NOT NULL AND requested_datetime IS NOT NULL
)
GROUP BY service_request_id
