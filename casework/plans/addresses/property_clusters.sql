-- uses: candidates
WITH RECURSIVE links AS (
    SELECT address, opa_account_num FROM address_cache WHERE opa_account_num <> ''
    UNION
    SELECT address, opa_account_num FROM candidates
),
neighbours AS (
    SELECT DISTINCT a.opa_account_num AS here, b.opa_account_num AS there
    FROM links a JOIN links b USING (address)
),
reached AS (
    SELECT here AS origin, there FROM neighbours WHERE here = there
    UNION
    SELECT origin, n.there FROM reached r JOIN neighbours n ON n.here = r.there AND n.there > origin
)
SELECT there AS opa_account_num, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY there
