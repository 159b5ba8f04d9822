-- uses: answers
SELECT response_id, address, opa_account_num, lookup_status FROM answers
