-- uses: flagged_sales
SELECT * EXCLUDE (raw) FROM flagged_sales WHERE bad_due_date OR bad_date_order OR bad_amounts
