-- uses: cleaned_products
SELECT raw.* EXCLUDE (feed, batch_date), prd_end_dt AS valid_to FROM cleaned_products WHERE feed = 'current'
