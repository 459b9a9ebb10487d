-- uses: silver_categories
SELECT * FROM silver_categories
WHERE list_bool_or([regexp_matches(label, '^ +[^ ]') FOR label IN [cat, subcat, maintenance]])
