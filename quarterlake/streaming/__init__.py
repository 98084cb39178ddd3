"""Continuous ingest of JSON deliveries into the warehouse."""

__all__ = []
