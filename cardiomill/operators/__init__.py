"""Stateless DataFrame transformations."""
