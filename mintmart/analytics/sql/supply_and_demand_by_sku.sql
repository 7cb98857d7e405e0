WITH demand AS (SELECT sku, sum(quantity) AS ordered FROM fct_orders GROUP BY sku),
supply AS (
    SELECT sku, sum(quantity_produced) AS produced, sum(estimated_good_units) AS good
    FROM fct_batch_performance
    GROUP BY sku
),
cards AS (SELECT sku, print_run, true AS listed FROM dim_card)
SELECT sku, coalesce(listed, false) AS in_catalog, print_run,
    coalesce(ordered, 0)::BIGINT AS ordered_units, coalesce(produced, 0)::BIGINT AS produced_units,
    coalesce(good, 0) AS good_units,
    CASE WHEN good > 0 THEN coalesce(ordered, 0) / good END AS sell_through
FROM cards FULL JOIN demand USING (sku) FULL JOIN supply USING (sku)
WHERE sku IS NOT NULL
