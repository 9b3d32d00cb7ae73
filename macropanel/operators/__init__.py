"""Reusable DataFrame operators: filters, lookups, reshaping and history."""
