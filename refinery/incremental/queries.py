"""Entry points that load a snapshot's tables into a temporary warehouse and then merge its batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.operators.joins import SkewProfile
from refinery.snapshot import Snapshot, write_and_read_back
from refinery.sources.warehouse import CORE_TABLES, Warehouse
