"""Forecasting, prediction and sampling models. Their tests measure accuracy on held-out data."""
