-- uses: outcomes
SELECT service_request_id, request_month,
       CASE WHEN opa_account_num IS NULL THEN 'no_account'
            WHEN is_validated THEN 'validated'
            ELSE 'not_validated' END AS outcome,
       (row_number() OVER (PARTITION BY request_month, outcome
                           ORDER BY sha256(service_request_id)))::INTEGER AS draw_no
FROM outcomes
QUALIFY draw_no <= 20
