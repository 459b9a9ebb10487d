-- uses: cleaned_sales
WITH lines AS (
    SELECT batch_date, sls_order_dt AS order_date, coalesce(sls_sales, 0)::BIGINT AS amount,
           if(sls_ord_num IS NULL, NULL, min(batch_date) OVER later_forms) AS replaced_on
    FROM cleaned_sales
    WINDOW later_forms AS (
        PARTITION BY upper(rtrim(sls_ord_num, ' ')) ORDER BY coalesce(batch_date - DATE '0001-01-01', -1)
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
),
changes AS (
    SELECT batch_date, order_date, sum(sign)::BIGINT AS line_change, sum(sign * amount)::BIGINT AS amount_change
    FROM (
        SELECT batch_date, order_date, amount, 1 AS sign FROM lines
        UNION ALL SELECT replaced_on, order_date, amount, -1 FROM lines WHERE replaced_on IS NOT NULL
    )
    GROUP BY ALL
    HAVING line_change != 0 OR amount_change != 0
)
SELECT batch_date, order_date, sum(line_change) OVER so_far::BIGINT AS n_lines,
       sum(amount_change) OVER so_far::BIGINT AS amount, line_change, amount_change
FROM changes
WINDOW so_far AS (PARTITION BY order_date ORDER BY batch_date NULLS FIRST)
