-- uses: gold_dim_customers, customer_identity_groups, customer_near_duplicates
WITH RECURSIVE pairs AS (
    SELECT cst_id AS one, group_id AS other FROM customer_identity_groups
    UNION SELECT cst_id_a, cst_id_b FROM customer_near_duplicates
),
links AS (SELECT one, other FROM pairs UNION SELECT other, one FROM pairs),
reached(cst_id, relative) AS (
    SELECT cst_id, cst_id FROM gold_dim_customers
    UNION
    SELECT cst_id, other FROM reached JOIN links ON relative = one
),
members AS (SELECT cst_id, min(relative) AS master_id, count(*) AS n_ids FROM reached GROUP BY cst_id)
SELECT cst_id, master_id, n_ids,
       first_value(nullif(cst_firstname, '') IGNORE NULLS) OVER person AS cst_firstname,
       first_value(nullif(cst_lastname, '') IGNORE NULLS) OVER person AS cst_lastname,
       coalesce(first_value(nullif(cst_marital_status, 'n/a') IGNORE NULLS) OVER person, 'n/a') AS cst_marital_status,
       coalesce(first_value(nullif(gender, 'n/a') IGNORE NULLS) OVER person, 'n/a') AS gender,
       first_value(birth_date IGNORE NULLS) OVER person AS birth_date,
       coalesce(first_value(nullif(country, 'n/a') IGNORE NULLS) OVER person, 'n/a') AS country
FROM members JOIN gold_dim_customers USING (cst_id)
WINDOW person AS (
    PARTITION BY master_id ORDER BY cst_create_date DESC NULLS LAST, cst_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
