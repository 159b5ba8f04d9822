-- uses: deliveries
SELECT *, instant AS requested_datetime
FROM deliveries
WHERE service_request_id IS NOT NULL
  AND agency_responsible = 'License & Inspections'
  AND year(instant) = 2025
