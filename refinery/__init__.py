"""Refinery: a layered warehouse for CRM and ERP extracts, built on PySpark."""

from refinery.snapshot import Snapshot
from refinery.sources.warehouse import Warehouse

__all__ = ["Snapshot", "Warehouse"]
