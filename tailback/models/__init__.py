"""Prediction, forecasting, clustering and anomaly detection jobs trained on historical data."""
