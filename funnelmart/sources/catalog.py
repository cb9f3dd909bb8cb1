"""Resolve raw source tables by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmart import files
from funnelmart.schemas import CSV_FEEDS, SPEND_EXPORTS
from funnelmart.sinks.warehouse import RAW, Warehouse
from funnelmart.sources.parquet_files import validate_file_columns

DECLARED_COLUMNS = {
    f.name for schema in (*CSV_FEEDS.values(), SPEND_EXPORTS) for f in schema
}


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet source, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


class Sources:
    """The raw tables: ``raw_events``, ``raw_campaigns``, ``raw_accounts`` and ``raw_ad_spend``.

    Tables are opened lazily, so a job requires only those it reads. Each table's files are listed
    once, so all marts in a run see the same snapshot even as new files arrive.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Create sources from the Parquet tables at ``<data_dir>/<name>.parquet``.

        Spark infers a directory's schema from one file. Opening a table fails if another file is
        missing any of the declared columns in that schema.
        """

        def open_table(name: str) -> DataFrame:
            path = source_path(data_dir, name)
            df = spark.read.parquet(path)
            declared_fields = [
                field for field in df.schema if field.name in DECLARED_COLUMNS
            ]
            if declared_fields and not files.is_file(spark, path):
                validate_file_columns(spark, path, StructType(declared_fields))
            return df

        return cls(open_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str | None = None) -> "Sources":
        """Create sources from tables or views in the session catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}" if database else name))

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> "Sources":
        """Create sources from the raw-layer tables written by this library's loaders."""
        return cls(
            lambda name: warehouse.table(RAW, name.removeprefix(f"{RAW}_")).snapshot()
        )

    @classmethod
    def of(cls, **tables: DataFrame) -> "Sources":
        """Create sources from existing DataFrames."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        """Return the named raw table, opening it on first access."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )
