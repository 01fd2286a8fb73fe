"""Monitoring: 15-minute metrics, alerts on them, and backtests of the alert rule."""
