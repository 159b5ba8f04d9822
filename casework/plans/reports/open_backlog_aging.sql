-- uses: outcomes
SELECT CASE WHEN age IS NULL OR age < INTERVAL 0 DAY THEN 'unknown'
            WHEN age < INTERVAL 30 DAY THEN '0-29'
            WHEN age < INTERVAL 90 DAY THEN '30-89'
            WHEN age < INTERVAL 180 DAY THEN '90-179'
            ELSE '180+' END AS age_band,
       count(*) AS open_requests,
       count(opa_account_num) AS with_account,
       count(*) FILTER (is_validated) AS validated
FROM (SELECT *, TIMESTAMP '2026-01-01' - requested_datetime AS age FROM outcomes WHERE is_open)
GROUP BY age_band
