"""Models built on historical data: demand patterns, forecasts and restocking decisions."""
