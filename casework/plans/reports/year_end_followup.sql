-- uses: outcomes, deliveries
WITH next_year AS (
    SELECT DISTINCT ON (cartodb_id) opa_account_num, instant
    FROM deliveries ANTI JOIN code_violations USING (cartodb_id)
    WHERE cartodb_id IS NOT NULL AND year(instant) = 2026
    ORDER BY arrival_seq
),
extended AS (
    SELECT *, is_validated OR EXISTS (
        SELECT 1 FROM next_year v
        WHERE v.opa_account_num = o.opa_account_num AND v.instant > o.requested_datetime
    ) AS is_extended
    FROM outcomes o
)
SELECT request_month, count(*) AS total_requests,
       count(*) FILTER (is_validated) AS validated_stored,
       count(*) FILTER (is_extended) AS validated_extended,
       (validated_extended - validated_stored) / total_requests * 100 AS pct_gain
FROM extended
GROUP BY request_month
