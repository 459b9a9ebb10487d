WITH RECURSIVE records AS (
    SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS key FROM crm_cust_info WHERE cst_id IS NOT NULL
),
reached(cst_id, other) AS (
    SELECT DISTINCT cst_id, cst_id FROM records
    UNION
    SELECT reached.cst_id, b.cst_id FROM reached JOIN records a ON other = a.cst_id JOIN records b USING (key)
)
SELECT cst_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY cst_id
