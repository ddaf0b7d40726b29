"""Stateless, row-level column expressions."""
