SELECT *,
       trim(cst_firstname, ' ') AS clean_firstname,
       trim(cst_lastname, ' ') AS clean_lastname,
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
           AS clean_marital_status,
       coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS clean_gndr,
       row_number() OVER (
           PARTITION BY feed, batch_date, cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
       ) AS place
FROM (
    SELECT 'current' AS feed, * FROM crm_cust_info
    UNION ALL BY NAME SELECT 'next' AS feed, * FROM crm_cust_next
    UNION ALL BY NAME SELECT 'batch' AS feed, * FROM crm_cust_delta
)
