-- uses: cleaned_sales
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS n_lines,
       count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales) AS n_repaired,
       sum(was)::BIGINT AS raw_amount, sum(became)::BIGINT AS clean_amount,
       sum(if(became > was, became - was, 0))::BIGINT AS raised,
       sum(if(became < was, was - became, 0))::BIGINT AS lowered
FROM (SELECT *, coalesce(raw.sls_sales, 0)::BIGINT AS was, coalesce(sls_sales, 0) AS became FROM cleaned_sales)
WHERE batch_date IS NULL
GROUP BY ALL
