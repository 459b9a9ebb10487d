WITH seen AS (
    SELECT *, (dense_rank() OVER (ORDER BY batch_date NULLS FIRST) - 1)::INTEGER AS load
    FROM (
        SELECT NULL AS cst_id, NULL::DATE AS batch_date, false AS has_record
        UNION ALL SELECT cst_id, NULL, true FROM crm_cust_info
        UNION ALL SELECT sls_cust_id, NULL, false FROM crm_sales_details
        UNION ALL SELECT cst_id, batch_date, true FROM crm_cust_delta
        UNION ALL SELECT sls_cust_id, batch_date, false FROM crm_sales_delta
    )
)
SELECT cst_id, min(load) AS first_round, min(load) FILTER (has_record) AS record_round,
       CASE WHEN record_round = first_round THEN 'known' WHEN record_round > first_round THEN 'late'
            ELSE 'placeholder' END AS status
FROM seen
WHERE cst_id IS NOT NULL
GROUP BY cst_id
