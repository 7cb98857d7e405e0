WITH first_entries AS (
    SELECT sku, min(inserted_at) AS first_catalog_at FROM stg_card_catalog_entry_inserted GROUP BY sku
),
facts AS (
    SELECT sku, inserted_at, true AS is_order FROM stg_order_created
    UNION ALL
    SELECT sku, inserted_at, false FROM stg_manufacturing_batch
)
SELECT sku, first_catalog_at, min(inserted_at) AS first_fact_at,
    count(*) FILTER (is_order) AS early_orders,
    count(*) FILTER (NOT is_order) AS early_batches,
    (epoch_us(first_catalog_at) - epoch_us(min(inserted_at))) // 1000000 AS wait_seconds
FROM facts LEFT JOIN first_entries USING (sku)
WHERE sku IS NOT NULL AND inserted_at < coalesce(first_catalog_at, 'infinity'::TIMESTAMPTZ)
GROUP BY sku, first_catalog_at
