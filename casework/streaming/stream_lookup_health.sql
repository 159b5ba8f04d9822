-- uses: answers
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (lookup_status = 'found') AS found,
       count(*) FILTER (lookup_status = 'not_found') AS not_found,
       count(*) FILTER (lookup_status = 'error') AS errors,
       errors / calls * 100 AS pct_errors
FROM answers
GROUP BY hour_start
