"""Joins and reconciliation for the station register and the live readings feed."""
