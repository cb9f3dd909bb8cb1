"""Table locations and naming conventions for a deployment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelmart import files
from funnelmart.scratch import new_scratch_path
from funnelmart.sinks.table import Layout, Table

# Warehouse layers. A table is stored at <root>/<layer>/<name> and its view is <layer>_<name>.
RAW = "raw"
QUARANTINE = "quarantine"
CLEAN = "clean"
STATE = "state"
MART = "mart"
REPORT = "report"


@dataclass(frozen=True)
class Warehouse:
    """A root directory on shared storage containing tables organized by layer."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, layer: str, name: str, layout: Layout = Layout()) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", f"{layer}_{name}", layout
        )

    def store(
        self, layer: str, name: str, df: DataFrame, layout: Layout = Layout()
    ) -> DataFrame:
        """Overwrite a table, register it as a temp view, and return the stored rows."""
        table = self.table(layer, name, layout)
        table.replace(df)
        return table.publish()

    def progress_folder(self, job_name: str) -> str:
        """Return a job's checkpoint directory, which must be retained as long as its tables."""
        return f"{self.root}/progress/{job_name}"

    def attach(self) -> list[str]:
        """Register every stored table as a temp view and return the view names."""
        file_system, pattern = files.hadoop_path(
            self.spark, f"{self.root}/*/*/state.json"
        )
        table_dirs = [
            status.getPath().getParent() for status in file_system.globStatus(pattern)
        ]
        tables = [
            self.table(path.getParent().getName(), path.getName())
            for path in table_dirs
        ]
        for table in tables:
            table.publish()
        return sorted(table.name for table in tables)
