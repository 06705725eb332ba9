"""Validation, routing and auditing of document messages."""
