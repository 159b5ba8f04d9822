-- uses: later_pairs
SELECT request_month, strftime(casecreateddate, '%Y-%m') AS violation_month,
       count(*) AS pair_count,
       count(DISTINCT service_request_id) AS request_count,
       count(DISTINCT cartodb_id) AS violation_count
FROM later_pairs
WHERE cartodb_id IS NOT NULL
GROUP BY ALL
