WITH days AS (
    SELECT order_ts::DATE AS order_date, sum(order_total) AS revenue
    FROM fct_orders
    WHERE order_ts IS NOT NULL AND order_total IS NOT NULL
    GROUP BY ALL
),
averaged AS (
    SELECT *, avg(revenue) OVER (
        ORDER BY order_date NULLS LAST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS rolling_avg
    FROM days
)
SELECT *,
    coalesce(rolling_avg > 0 AND abs(revenue / rolling_avg - 1) > 0.5 + 1e-12, false)
        AS is_anomaly
FROM averaged
