-- uses: judged_lines
SELECT f[1]::BIGINT AS prd_id, f[2] AS prd_key, f[3] AS prd_nm, f[4]::INTEGER AS prd_cost, f[5] AS prd_line,
       trim(f[6])::TIMESTAMP AS prd_start_dt, trim(f[7])::TIMESTAMP AS prd_end_dt
FROM judged_lines
WHERE table_name = 'crm_prd_info' AND reason IS NULL
