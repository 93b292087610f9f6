"""Query plans that derive each mart table from the source, without writing it."""

from rxmart.plans.live import LiveMart

__all__ = ["LiveMart"]
