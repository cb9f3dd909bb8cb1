"""Streaming jobs for event ingestion, deduplication and data quality monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from funnelmart.domain import FUNNEL
from funnelmart.functions.casts import conform_to_schema
from funnelmart.functions.dates import month_start
from funnelmart.functions.events import first_missing_id, load_date
from funnelmart.functions.numbers import count_where
from funnelmart.operators.joins import null_safe_join, find_unmatched
from funnelmart.operators.spreading import reduce_by_key
from funnelmart.schemas import EVENTS
from funnelmart.scratch import temporary_copy
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Layout
from funnelmart.sinks.warehouse import CLEAN, QUARANTINE, REPORT, Warehouse
from funnelmart.staging import stage_events
from funnelmart.streaming.job import (
    BATCH_ID,
    BATCH_PARTITIONED_LAYOUT,
    StreamJob,
    append_batch,
)


class StageEvents(StreamJob):
    """Appends staged events to a table and quarantines events with a missing ID."""

    name = "stage_events"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.staged = warehouse.table(CLEAN, "events", BATCH_PARTITIONED_LAYOUT)
        self.quarantine = warehouse.table(
            QUARANTINE, "events_without_id", BATCH_PARTITIONED_LAYOUT
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return conform_to_schema(raw, EVENTS).withColumn(
            "missing_id", first_missing_id()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        has_required_ids = col("missing_id").isNull()
        append_batch(
            self.staged, batch.filter(has_required_ids).drop("missing_id"), batch_id
        )
        append_batch(self.quarantine, batch.filter(~has_required_ids), batch_id)

    def result(self) -> DataFrame:
        staged = self.staged.publish().withColumn("destination", lit("staged"))
        quarantined = self.quarantine.publish().withColumn(
            "destination", lit("quarantine")
        )
        all_events = staged.unionByName(quarantined, allowMissingColumns=True)
        return all_events.select(*EVENTS.names, "destination", "missing_id")


class DistinctEvents(StreamJob):
    """Appends each distinct event version once, no matter how late a duplicate arrives.

    Duplicates share an event date, so a batch is compared only with the matching month partitions.
    """

    name = "distinct_events"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(
            CLEAN, "distinct_events", Layout(("event_month", BATCH_ID))
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return stage_events(raw)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = reduce_by_key(batch, EVENTS.names, lambda df: df.distinct())
        deduplicated = deduplicated.withColumn("event_month", month_start("event_date"))
        if not self.table.exists():
            append_batch(self.table, deduplicated, batch_id)
            return
        with temporary_copy(deduplicated) as incoming:
            history_filter = self.table.partitions_of(incoming) & (
                col(BATCH_ID) < batch_id
            )
            # Semi-join first so that a small batch never causes a shuffle of the stored partitions.
            existing = null_safe_join(
                self.table.read().filter(history_filter),
                incoming,
                EVENTS.names,
                "left_semi",
            )
            append_batch(
                self.table,
                null_safe_join(incoming, existing, EVENTS.names, "left_anti"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.publish().select(*EVENTS.names)


class QualityMonitor(StreamJob):
    """Counts incoming rows and data quality violations by load date.

    ``campaigns`` and ``accounts`` are the staged models used for referential integrity checks.
    """

    name = "quality_monitor"
    static_inputs = ("stage_campaigns", "stage_accounts")

    def __init__(self, warehouse: Warehouse, campaigns: DataFrame, accounts: DataFrame):
        super().__init__(warehouse)
        self.parents = {
            "unknown_campaigns": campaigns.select("campaign_id"),
            "unknown_accounts": accounts.select("account_id"),
        }
        self.table = warehouse.table(REPORT, "event_quality")

    def prepare(self, raw: DataFrame) -> DataFrame:
        has_required_ids = first_missing_id().isNull()
        violations = {
            "null_dates": col("event_date").isNull(),
            "null_types": col("event_type").isNull(),
            "bad_types": ~col("event_type").isin(*FUNNEL),
            "negative_revenue": col("revenue_influenced") < 0,
        }
        violation_flags = [
            (has_required_ids & condition).alias(name)
            for name, condition in violations.items()
        ]
        return raw.select(
            load_date().alias("load_date"),
            "campaign_id",
            "account_id",
            has_required_ids.alias("kept"),
            struct(*violation_flags).alias("faults"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        violation_names = batch.schema["faults"].dataType.names
        # Each aggregation rescans the batch's files, since a cached batch is several times their size.
        report = batch.groupBy("load_date").agg(
            count("*").alias("rows_loaded"),
            count_where(~col("kept")).alias("rows_dropped"),
            *(count_where(col("faults")[name]).alias(name) for name in violation_names),
        )
        for name, ids in self.parents.items():
            report = report.join(
                _count_unmatched_events(batch.filter("kept"), ids, name),
                "load_date",
                "left",
            )
        keyed.accumulate(
            self.table, report.fillna(0), keyed.sum_by_key(["load_date"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.publish()


def _count_unmatched_events(events: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Count events with no match in ``ids`` by load date, pre-aggregating before the join."""

    def count_unmatched(df: DataFrame) -> DataFrame:
        return find_unmatched(
            df.groupBy("load_date", *ids.columns).count(), ids, ids.columns
        )

    counts = reduce_by_key(events, ids.columns, count_unmatched)
    return counts.groupBy("load_date").agg(F.sum("count").alias(name))
