-- uses: ranked_customers
WITH records AS (
    SELECT feed, cst_id,
           [cst_key, clean_firstname, clean_lastname, clean_marital_status, clean_gndr, cst_create_date::TEXT] AS record
    FROM ranked_customers
    WHERE cst_id IS NOT NULL AND place = 1
),
pairs AS (
    SELECT cst_id, any_value(record) FILTER (feed = 'current') AS was, any_value(record) FILTER (feed = 'next') AS now,
           coalesce(now, was) AS shown
    FROM records
    GROUP BY cst_id
)
SELECT cst_id, CASE WHEN was IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       list_filter(
           ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'],
           lambda name, i: was IS NOT NULL AND now IS NOT NULL AND was[i] IS DISTINCT FROM now[i]
       ) AS changed_columns,
       shown[1] AS cst_key, shown[2] AS cst_firstname, shown[3] AS cst_lastname, shown[4] AS cst_marital_status,
       shown[5] AS cst_gndr, shown[6]::DATE AS cst_create_date
FROM pairs
WHERE was IS DISTINCT FROM now
