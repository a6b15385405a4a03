"""Forecasting, classification and clustering. Models train on aggregates, so cost does not grow with player count."""
