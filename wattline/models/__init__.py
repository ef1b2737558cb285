"""Model fitting and forecasting on Spark."""
