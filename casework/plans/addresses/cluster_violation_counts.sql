-- uses: outcomes, property_clusters
SELECT service_request_id, s.cluster_id, violation_count AS account_violations,
       count(v.cartodb_id) AS cluster_violations
FROM outcomes o
JOIN property_clusters s USING (opa_account_num)
LEFT JOIN (stored_violations JOIN property_clusters USING (opa_account_num)) v
       ON v.cluster_id = s.cluster_id AND v.casecreateddate > o.requested_datetime
GROUP BY ALL
