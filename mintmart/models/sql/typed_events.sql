-- Every raw row with the payload fields of all three modelled types, as text and as typed values.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM raw_events
),
texts AS (
    SELECT
        event_id, source, event_type, payload, inserted_at,
        coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
        doc ->> '$._encoding' AS encoding,
        doc ->> '$.order_id' AS order_id,
        doc ->> '$.customer_id' AS customer_id,
        doc ->> '$.sku' AS sku,
        doc ->> '$.status' AS status,
        doc ->> '$.batch_id' AS batch_id,
        doc ->> '$.card_name' AS card_name,
        doc ->> '$.sport' AS sport,
        doc ->> '$.player_name' AS player_name,
        doc ->> '$.team_name' AS team_name,
        doc ->> '$.parallel' AS parallel,
        doc ->> '$.order_ts' AS time_order_ts,
        doc ->> '$.production_date' AS time_produced_at,
        doc ->> '$.quantity' AS number_quantity,
        doc ->> '$.price.units' AS number_price_units,
        doc ->> '$.price.scale' AS number_price_scale,
        doc ->> '$.print_run' AS number_print_run,
        doc ->> '$.quantity_produced' AS number_quantity_produced,
        doc ->> '$.defect_rate_estimate.units' AS number_defect_rate_units,
        doc ->> '$.defect_rate_estimate.scale' AS number_defect_rate_scale
    FROM documents
)
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^number_(.*)'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(round(TRY_CAST(COLUMNS('^number_(.*)') AS DECIMAL(38, 12))) AS BIGINT)
    END AS "\1",
    CASE WHEN regexp_full_match(
            COLUMNS('^time_(.*)'),
            '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
        THEN TRY_CAST(COLUMNS('^time_(.*)') AS TIMESTAMPTZ)
    END AS "\1"
FROM texts
