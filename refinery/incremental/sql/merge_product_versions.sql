-- uses: cleaned_products
SELECT * EXCLUDE (feed, raw) FROM cleaned_products WHERE feed = 'merged'
