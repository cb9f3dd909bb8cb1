"""Numbered trend refreshes with a persistent run log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from funnelmart import files
from funnelmart.domain import LOOKBACK_MONTHS
from funnelmart.incremental.trend import lookback_batch, lookback_cutoff
from funnelmart.marts.engagement import TREND_KEY
from funnelmart.scratch import temporary_copy
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Layout, Table
from funnelmart.sinks.warehouse import REPORT, Warehouse

RUN_LAYOUT = Layout(partition_by=("run_no",), rebalance=False)


class TrendRuns:
    """Refresh an existing trend table using increasing run numbers from the caller's scheduler.

    Each run checkpoints its cutoff before writing, because the write changes the cutoff derived
    from the table. A retry with the same run number therefore performs and logs the same work.
    """

    def __init__(
        self, table: Table, warehouse: Warehouse, months: int = LOOKBACK_MONTHS
    ):
        self.table = table
        self.months = months
        self.progress = warehouse.progress_folder("trend_runs")
        self.log = warehouse.table(REPORT, "trend_runs", RUN_LAYOUT)

    def run(self, run_no: int, events_df: DataFrame) -> None:
        """Refresh the table and log the cutoff, batch row count and table totals."""
        stored_df = self.table.read()
        cutoff = self._cutoff(run_no, stored_df)
        with temporary_copy(lookback_batch(events_df, stored_df, cutoff)) as batch_df:
            batch_rows = batch_df.count()
            keyed.replace_keys(self.table, batch_df, TREND_KEY)
        log_entry_df = self.table.read().agg(
            lit(run_no).alias("run_no"),
            lit(cutoff).alias("cutoff_month"),
            lit(batch_rows).cast("long").alias("batch_rows"),
            count("*").alias("table_rows"),
            coalesce(F.sum("total_events"), lit(0)).alias("table_events"),
        )
        self.log.overwrite_partitions(log_entry_df)

    def _cutoff(self, run_no: int, stored_df: DataFrame) -> date:
        checkpoint_path = f"{self.progress}/{run_no}"
        cutoff = files.read_line(self.table.spark, checkpoint_path)
        if cutoff is None:
            cutoff = lookback_cutoff(stored_df, self.months).isoformat()
            files.write_line(self.table.spark, checkpoint_path, cutoff)
        return date.fromisoformat(cutoff)
