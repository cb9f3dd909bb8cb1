"""Net spend per campaign and day, updated incrementally as the agency restates it.

Credits and surcharges arrive months after the day they correct, and whole exports can arrive late,
corrected or truncated. No date column works as a watermark, so the job tracks which delivery of
each export it has ingested. Each daily row stores every export's contribution, so a new delivery
restates only the days present in it or in the delivery it replaces, without reading other exports.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from funnelmart.functions.dates import month_start
from funnelmart.functions.numbers import sum_money
from funnelmart.operators.filters import build_isin_filter
from funnelmart.operators.joins import null_safe_join
from funnelmart.operators.spreading import reduce_by_key
from funnelmart.schemas import AD_SPEND
from funnelmart.scratch import workspace
from funnelmart.sinks import keyed
from funnelmart.sinks.table import Layout
from funnelmart.sinks.warehouse import MART, STATE, Warehouse

SPEND_KEY = ("campaign_id", "spend_date")
DELIVERY_KEY = ("export_date", "delivered_at")
TOTAL_COLUMNS = ("net_spend", "spend_rows", "last_export_date")


class DailySpend:
    """The daily net spend table, partitioned by month, and its state table of ingested deliveries.

    Methods take complete export deliveries as ``copies``: raw spend rows whose ``delivered_at`` is
    null or absent for an initial delivery. An export's latest delivery supersedes the others, and
    stale ones are ignored. A redelivery with the same timestamp is ingested if its content differs.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(MART, "daily_spend", Layout(("spend_month",)))
        self.register = warehouse.table(STATE, "spend_copies")

    def refresh(self, copies: DataFrame) -> None:
        """Upsert the daily totals affected by new deliveries, using delete and insert."""
        with self._restated_days(copies) as daily_totals:
            keyed.upsert(
                self.table, daily_totals, SPEND_KEY, deleted=col("spend_rows") == 0
            )

    def merge(self, copies: DataFrame) -> DataFrame:
        """Like :meth:`refresh`, but return each affected day with its old spend and merge action."""
        with self._restated_days(copies) as daily_totals:
            changes = keyed.merge(
                self.table, daily_totals, SPEND_KEY, deleted=col("spend_rows") == 0
            )
        old_spend = col("old.net_spend").alias("old_spend")
        return changes.select(*SPEND_KEY, old_spend, "net_spend", "action")

    def result(self) -> DataFrame:
        """Publish the table so it can be queried by name, and return the stored totals."""
        return self.table.publish().select(*SPEND_KEY, *TOTAL_COLUMNS)

    @contextmanager
    def _restated_days(self, copies: DataFrame) -> Iterator[DataFrame]:
        """Yield new totals for the affected days, with ``spend_rows`` 0 where no rows remain.

        Delivery state is committed after the block exits. Until then, reprocessing is idempotent.
        """
        with workspace(self.table.spark, "spend") as scratch:
            shares = scratch.written(
                reduce_by_key(copies, SPEND_KEY, _spend_by_delivery)
            )
            latest_deliveries = scratch.written(self._latest_copies(shares))
            new_deliveries = latest_deliveries.filter("is_new")
            # Safe to broadcast: there is at most one export per calendar day.
            new_shares = null_safe_join(
                shares,
                broadcast(new_deliveries.select(*DELIVERY_KEY)),
                DELIVERY_KEY,
                "left_semi",
            )
            batch_shares = new_shares.filter(col("campaign_id").isNotNull()).drop(
                "delivered_at", "checksum"
            )
            if self.table.exists():
                batch_shares = batch_shares.unionByName(
                    scratch.written(self._stored_shares(batch_shares, new_deliveries))
                )
            yield reduce_by_key(batch_shares, SPEND_KEY, _aggregate_daily_spend)
            self.register.rewrite(latest_deliveries.drop("is_new"))

    def _latest_copies(self, shares: DataFrame) -> DataFrame:
        """Return the latest delivery of each export, with an ``is_new`` flag."""
        incoming = shares.groupBy(*DELIVERY_KEY).agg(
            F.sum("checksum").alias("checksum")
        )
        registered = (
            self.register.read() if self.register.exists() else incoming.limit(0)
        )
        all_deliveries = incoming.withColumn("offered", lit(True)).unionByName(
            registered.withColumn("offered", lit(False))
        )
        delivery_version = struct("delivered_at", "checksum")
        latest_deliveries = all_deliveries.groupBy("export_date").agg(
            max_by(delivery_version, struct("delivered_at", "offered")).alias("copy"),
            F.max(when(~col("offered"), delivery_version)).alias("registered"),
        )
        is_new = ~col("copy").eqNullSafe(col("registered"))
        return latest_deliveries.select("export_date", "copy.*", is_new.alias("is_new"))

    def _stored_shares(
        self, new_shares: DataFrame, new_deliveries: DataFrame
    ) -> DataFrame:
        """Return the stored export contributions for affected days, nulling out superseded ones."""
        stored = self.table.read()
        is_superseded = build_isin_filter(new_deliveries, "export_date")
        min_export_date = lit(new_deliveries.agg(F.min("export_date")).first()[0])
        candidates = stored.filter(col("last_export_date") >= min_export_date)
        superseded_shares = candidates.select(*SPEND_KEY, inline("shares")).filter(
            is_superseded
        )
        affected_keys = superseded_shares.unionByName(new_shares).select(*SPEND_KEY)
        partition_filter = self.table.partitions_of(
            affected_keys.withColumn("spend_month", month_start("spend_date"))
        )
        affected_days = null_safe_join(
            stored.filter(partition_filter), affected_keys, SPEND_KEY, "left_semi"
        )
        return affected_days.select(*SPEND_KEY, inline("shares")).withColumns(
            {
                name: when(~is_superseded, col(name))
                for name in ("export_date", "spend", "rows")
            }
        )


def _spend_by_delivery(copies: DataFrame) -> DataFrame:
    """Aggregate spend, row count and checksum by delivery, campaign and day."""
    if "delivered_at" not in copies.columns:
        copies = copies.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))
    return copies.groupBy(*DELIVERY_KEY, *SPEND_KEY).agg(
        sum_money("actual_spend").alias("spend"),
        count("*").alias("rows"),
        F.sum(xxhash64(*AD_SPEND.names).cast("decimal(28,0)")).alias("checksum"),
    )


def _aggregate_daily_spend(shares: DataFrame) -> DataFrame:
    share = when(col("rows") > 0, struct("export_date", "spend", "rows"))
    return shares.groupBy(*SPEND_KEY).agg(
        month_start("spend_date").alias("spend_month"),
        sum_money("spend").alias("net_spend"),
        coalesce(F.sum("rows"), lit(0)).alias("spend_rows"),
        F.max("export_date").alias("last_export_date"),
        sort_array(collect_list(share)).alias("shares"),
    )
