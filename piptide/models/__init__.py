"""Models for text sentiment scoring and price direction forecasting."""
