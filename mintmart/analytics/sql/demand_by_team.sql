WITH months AS (
    SELECT team_name, date_trunc('month', order_ts)::DATE AS month_start, count(*) AS orders,
        sum(quantity)::BIGINT AS units, sum(order_total) AS revenue
    FROM fct_orders LEFT JOIN dim_card USING (sku)
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_share
FROM months
