"""Storage layer for an environment's tables, landing files and streaming checkpoints."""

from ledgerlake.lakehouse.environment import DEFAULT_ENVIRONMENT, Lakehouse
from ledgerlake.lakehouse.revisions import RevisedTable
from ledgerlake.lakehouse.table import Table, TableSpec
from ledgerlake.lakehouse.updates import UpdatableTable

__all__ = [
    "DEFAULT_ENVIRONMENT",
    "Lakehouse",
    "RevisedTable",
    "Table",
    "TableSpec",
    "UpdatableTable",
]
