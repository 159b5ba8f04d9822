SELECT * REPLACE (casecreateddate AT TIME ZONE 'UTC' AS casecreateddate)
FROM code_violations
