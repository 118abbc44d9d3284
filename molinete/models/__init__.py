"""Demand models: indexes, regression, forecasting and clustering."""
