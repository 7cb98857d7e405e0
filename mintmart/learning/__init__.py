"""Features, forecasts and predictions built from the marts."""
