-- uses: outcomes
-- Walks through each account's violations in order, offering each the next request in the queue.
WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (
        PARTITION BY opa_account_num ORDER BY requested_datetime, service_request_id) AS place
    FROM outcomes
    WHERE opa_account_num IS NOT NULL AND requested_datetime IS NOT NULL
),
turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY opa_account_num ORDER BY casecreateddate, cartodb_id) AS turn
    FROM stored_violations
    WHERE casecreateddate IS NOT NULL
),
walk AS (
    SELECT DISTINCT opa_account_num, 0::BIGINT AS turn, 0::BIGINT AS place, false AS took FROM queue
    UNION ALL
    SELECT w.opa_account_num, t.turn, coalesce(q.place, w.place), q.place IS NOT NULL
    FROM walk w
    JOIN turns t ON t.opa_account_num = w.opa_account_num AND t.turn = w.turn + 1
    LEFT JOIN queue q ON q.opa_account_num = w.opa_account_num AND q.place = w.place + 1
                     AND q.requested_datetime < t.casecreateddate
)
SELECT service_request_id, cartodb_id, opa_account_num, requested_datetime, casecreateddate
FROM walk JOIN turns USING (opa_account_num, turn) JOIN queue USING (opa_account_num, place)
WHERE took
