WITH facts AS (
    SELECT 'fct_orders' AS model, order_id AS fact_id, sku, event_inserted_at FROM fct_orders
    UNION ALL
    SELECT 'fct_batch_performance', batch_id, sku, event_inserted_at FROM fct_batch_performance
)
SELECT * FROM facts ANTI JOIN dim_card USING (sku) WHERE sku IS NOT NULL
