WITH placed AS (
    SELECT customer_id, order_total, order_ts::DATE AS order_date,
        date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fct_orders
    WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention, sum(order_total) AS revenue
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
