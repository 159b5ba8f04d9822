-- uses: deliveries
SELECT *, instant AS casecreateddate
FROM deliveries
WHERE cartodb_id IS NOT NULL AND year(instant) = 2025
