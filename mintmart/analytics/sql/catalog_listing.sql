SELECT * EXCLUDE (last_updated_at) FROM dim_card ORDER BY sku NULLS LAST
