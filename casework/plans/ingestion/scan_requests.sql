-- uses: deliveries
SELECT arrival_seq, number - number % 10000 AS page_offset,
       (number % 10000)::INTEGER AS page_position,
       service_request_id, status, address, time_text AS requested_datetime
FROM (
    SELECT *, row_number() OVER (ORDER BY service_request_id NULLS LAST, arrival_seq) - 1 AS number
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE agency_responsible = 'License & Inspections' AND year(instant) = 2025
)
