SELECT d AS raw,
       if(upper(d.cid[1:3]) = 'NAS', left(d.cid[4:], length(rtrim(d.cid, ' '))), d.cid) AS cid,
       if(d.bdate <= DATE '2025-01-01', d.bdate, NULL) AS bdate,
       coalesce(
           MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(d.gen, ' '))], 'n/a'
       ) AS gen
FROM erp_cust_az12 d
