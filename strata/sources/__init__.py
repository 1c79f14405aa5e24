"""Readers for delivered data and stored layers."""

from strata.sources.tables import Deliveries, load_table

__all__ = ["Deliveries", "load_table"]
