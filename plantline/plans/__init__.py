"""Dimension and fact builds, analytics, checks and forecasts."""
