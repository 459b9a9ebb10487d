WITH offered AS (SELECT * FROM crm_prd_info UNION ALL BY NAME SELECT * FROM crm_prd_delta),
versions AS (
    SELECT 'current' AS feed, * FROM crm_prd_info
    UNION ALL BY NAME
    SELECT 'merged' AS feed, * FROM offered
    QUALIFY prd_id IS NULL OR batch_date IS NOT DISTINCT FROM max(batch_date) OVER (PARTITION BY prd_id)
)
SELECT feed, v AS raw, v.prd_id,
       translate(v.prd_key[1:5], '-', '_') AS cat_id,
       left(v.prd_key[7:], length(rtrim(v.prd_key, ' '))) AS prd_key,
       v.prd_nm,
       coalesce(v.prd_cost, 0) AS prd_cost,
       coalesce(
           MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(v.prd_line, ' '))],
           'n/a'
       ) AS prd_line,
       v.prd_start_dt::DATE AS prd_start_dt,
       lead(v.prd_start_dt::DATE - 1) OVER history AS prd_end_dt,
       batch_date
FROM versions v
WINDOW history AS (
    PARTITION BY feed, upper(rtrim(v.prd_key, ' '))
    ORDER BY v.prd_start_dt NULLS FIRST, v.prd_id NULLS FIRST, v.prd_key NULLS FIRST, v.prd_nm NULLS FIRST,
             v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST, v.prd_end_dt NULLS FIRST, batch_date NULLS FIRST
)
