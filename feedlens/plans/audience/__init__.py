"""Exact and sketch-based audience metrics over time: active users, churn, retention and cohorts."""
