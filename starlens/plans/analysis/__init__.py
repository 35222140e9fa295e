"""Forecast, product and customer analyses that supplement the dashboard."""
