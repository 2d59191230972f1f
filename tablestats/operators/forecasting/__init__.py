"""Decomposition and forecasting of many regular time series, at daily to yearly frequencies.

Spark first aggregates the raw rows to one value per key and period, so series length is bounded by the date range
regardless of the row count per key. Models are then fitted to all series in parallel.
"""
