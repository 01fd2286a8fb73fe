"""Licence notice detection in documents."""
