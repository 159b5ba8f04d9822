-- uses: match_one_to_one
SELECT request_month, count(*) AS total_requests,
       count(*) FILTER (is_validated) AS one_to_many,
       count(cartodb_id) AS one_to_one,
       one_to_many / total_requests * 100 AS pct_one_to_many,
       one_to_one / total_requests * 100 AS pct_one_to_one
FROM outcomes LEFT JOIN match_one_to_one USING (service_request_id)
GROUP BY request_month
