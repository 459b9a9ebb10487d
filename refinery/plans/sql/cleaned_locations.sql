SELECT l AS raw,
       translate(l.cid, '-', '') AS cid,
       trim(translate(l.cntry, chr(160) || chr(13) || chr(10), ' '), ' ') AS scrubbed,
       coalesce(
           MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(scrubbed)],
           nullif(scrubbed, ''),
           'n/a'
       ) AS cntry
FROM erp_loc_a101 l
