"""Reports on prices, forecasts and production models."""
