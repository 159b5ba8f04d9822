-- uses: stored_violations
SELECT *, row_number() OVER (ORDER BY cartodb_id) AS row_no
FROM stored_violations
ORDER BY cartodb_id
LIMIT 10000 OFFSET 500
