WITH billionths AS (
    SELECT *,
        CASE WHEN price_scale BETWEEN 0 AND 9
            THEN price_units::HUGEINT * pow(10, 9 - price_scale)::HUGEINT
        END AS price
    FROM stg_order_created
)
SELECT event_id, order_id, quantity,
    (price::DECIMAL(38, 0) * 0.000000001)::DECIMAL(38, 9) AS unit_price,
    TRY(((price * quantity)::DECIMAL(38, 0) * 0.000000001)::DECIMAL(38, 9)) AS order_total
FROM billionths
