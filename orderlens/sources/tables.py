"""Access to the shop tables as DataFrames with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table snapshot from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class ShopTables:
    """The shop tables, loaded lazily by name.

    ``loader(name)`` returns the DataFrame for a table; loaded frames are
    kept so that one job reads each table through one plan node.
    """

    spark: SparkSession
    loader: object
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "ShopTables":
        """Tables stored as ``<folder>/<name>.parquet``."""
        base = folder.rstrip("/")
        return cls(spark, lambda name: read_parquet_table(spark, f"{base}/{name}.parquet", name))

    @classmethod
    def from_snapshots(cls, spark: SparkSession, folder: str) -> "ShopTables":
        """Snapshots written by ``ingest_snapshots``: ``<folder>/<name>``, posts
        partitioned by month (``post_month``), the others sorted by entity."""
        from orderlens.sources import store

        base = folder.rstrip("/")
        return cls(spark, lambda name: read_parquet_table(spark, store.latest_version(spark, f"{base}/{name}"), name))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "ShopTables":
        """Tables given as DataFrames (tests, or tables read elsewhere)."""
        return cls(spark, lambda name: frames[name])

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.loader(name)
        return self._cache[name]

    def with_table(self, name: str, frame: DataFrame) -> "ShopTables":
        """A copy of these tables with one table replaced."""
        frames = dict(self._cache)
        frames[name] = frame
        parent = self
        return ShopTables(self.spark, lambda n: frames[n] if n in frames else parent.table(n))

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @property
    def postmeta(self) -> DataFrame:
        return self.table("postmeta")

    @property
    def order_notes(self) -> DataFrame:
        return self.table("order_notes")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def order_itemmeta(self) -> DataFrame:
        return self.table("order_itemmeta")

    @property
    def stock(self) -> DataFrame:
        return self.table("stock")

    @property
    def order_changes(self) -> DataFrame:
        return self.table("order_changes")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def row_changes(self) -> DataFrame:
        return self.table("row_changes")

    @property
    def report_refreshes(self) -> DataFrame:
        return self.table("report_refreshes")
