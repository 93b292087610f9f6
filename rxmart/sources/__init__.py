"""Read-only access to the operational tables and the drug registry export."""

from rxmart.sources.jdbc import JdbcSource
from rxmart.sources.source import ParquetSource, Source

__all__ = ["JdbcSource", "ParquetSource", "Source"]
