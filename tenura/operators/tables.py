"""Conversion between flat subscriber records and the three normalized tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tenura.operators.joins import join_on_key
from tenura.operators.reshape import union_tables
from tenura.schema import TABLE_COLUMNS


class SubscriberTables(NamedTuple):
    """Tables expected to be one-to-one on the key. This is checked by `quality.quality_audit` but not enforced."""

    customers: DataFrame
    services: DataFrame
    billing: DataFrame

    @classmethod
    def split(cls, records: DataFrame) -> "SubscriberTables":
        """Split each cleaned record into one row per table, preserving duplicates and null keys."""
        return cls(
            **{
                table: records.select(*columns)
                for table, columns in TABLE_COLUMNS.items()
            }
        )

    @property
    def billed(self) -> list[DataFrame]:
        """The input tables for the revenue reports, which include subscribers with no services row."""
        return [self.customers, self.billing]

    def joined(self) -> DataFrame:
        """Inner join customers, services and billing into a flat table, with their columns in that order."""
        return join_on_key(self)

    def stacked(self) -> DataFrame:
        """Union all three tables, with `table_name` identifying each row's source."""
        return union_tables(self._asdict(), "table_name")
