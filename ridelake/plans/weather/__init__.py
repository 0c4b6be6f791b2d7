"""Hourly rain and its effect on demand and delays."""
