"""Engagement analytics: post performance, like attribution and sessionization."""
