"""Ingestion: parse raw lines into logs, build the slice and user tables, and audit both steps."""
