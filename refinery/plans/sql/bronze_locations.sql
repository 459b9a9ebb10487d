-- uses: judged_lines
SELECT f[1] AS cid, f[2] AS cntry FROM judged_lines WHERE table_name = 'erp_loc_a101' AND reason IS NULL
