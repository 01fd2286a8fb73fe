"""Detect personal data (PII) and the terms that could reveal it after redaction."""
