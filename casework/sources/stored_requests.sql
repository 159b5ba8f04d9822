SELECT * REPLACE (requested_datetime AT TIME ZONE 'UTC' AS requested_datetime)
FROM service_requests
