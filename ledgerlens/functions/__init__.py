"""Reusable Column builders: signals, rules and scores."""
