-- uses: deliveries
SELECT arrival_seq, number - number % 10000 AS page_offset,
       (number % 10000)::INTEGER AS page_position,
       cartodb_id, opa_account_num, time_text AS casecreateddate
FROM (
    SELECT *, row_number() OVER (ORDER BY cartodb_id NULLS LAST, arrival_seq) - 1 AS number
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE feed = 'violations' AND year(instant) = 2025
)
