"""Structured Streaming jobs over the payment ledger."""
