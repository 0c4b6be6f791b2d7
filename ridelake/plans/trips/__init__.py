"""Paid trips across all modes: fact tables, punctuality, revenue and regulatory reporting."""
