"""Shared bikes: trips, availability and rebalancing."""
