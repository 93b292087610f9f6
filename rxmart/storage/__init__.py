"""Atomic publishing of Parquet tables to shared storage, so readers never see a partial write."""

from rxmart.storage.layout import ByCalendar, ByIdRange, Table
from rxmart.storage.store import Store

__all__ = ["ByCalendar", "ByIdRange", "Store", "Table"]
