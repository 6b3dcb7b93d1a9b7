"""Models trained on historical market data."""
