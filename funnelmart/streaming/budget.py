"""A streaming job that raises an alert when a campaign exceeds its budget."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, lit

from funnelmart.functions.numbers import sum_money
from funnelmart.operators.peers import time_ordered_window
from funnelmart.operators.ranking import top_k
from funnelmart.schemas import SPEND_EXPORTS
from funnelmart.scratch import temporary_copy
from funnelmart.sinks.warehouse import REPORT, STATE, Warehouse
from funnelmart.staging.dimensions import get_campaign_plans
from funnelmart.staging.models import stage_exports
from funnelmart.streaming.job import (
    BATCH_ID,
    BATCH_PARTITIONED_LAYOUT,
    StreamJob,
    append_batch,
    merge_batch,
    read_rows_before_batch,
    make_versioned_layout,
)


class BudgetOverruns(StreamJob):
    """Appends one alert per campaign, for the first export where cumulative spend exceeds budget.

    Exports must arrive complete and in date order; a batch may contain any number of them. Later
    credits do not retract an alert. ``campaigns`` is the staging model that provides the budgets.
    """

    name = "budget_overruns"
    schema = SPEND_EXPORTS
    static_inputs = ("stage_campaigns",)

    def __init__(self, warehouse: Warehouse, campaigns: DataFrame):
        super().__init__(warehouse)
        self.budgets = get_campaign_plans(campaigns).select("campaign_id", "budget")
        self.alerts = warehouse.table(
            REPORT, "budget_overruns", BATCH_PARTITIONED_LAYOUT
        )
        self.totals = warehouse.table(
            STATE, "campaign_spend", make_versioned_layout("campaign_id")
        )

    def prepare(self, raw: DataFrame) -> DataFrame:
        return stage_exports(raw).drop("spend_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spend_per_export = batch.groupBy("campaign_id", "export_date").agg(
            sum_money("actual_spend").alias("spend")
        )
        with temporary_copy(spend_per_export) as exports:
            append_batch(self.alerts, self._new_alerts(exports, batch_id), batch_id)
            merge_batch(self.totals, exports, _sum_spend_by_campaign, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.publish().drop(BATCH_ID)

    def _new_alerts(self, exports: DataFrame, batch_id: int) -> DataFrame:
        cumulative_spend = F.sum("spend").over(
            time_ordered_window(["campaign_id"], "export_date")
        )
        if batch_id > 0:
            previous_alerts = self.alerts.read().filter(col(BATCH_ID) < batch_id)
            previous_totals = read_rows_before_batch(
                self.totals, batch_id, exports, ["campaign_id"]
            )
            opening_balances = previous_totals.withColumnRenamed("spend", "opening")
            exports = exports.join(previous_alerts, "campaign_id", "left_anti")
            exports = exports.join(opening_balances, "campaign_id", "left")
            cumulative_spend += coalesce("opening", lit(0))
        overruns = (
            exports.withColumn("spend_at_alert", cumulative_spend)
            .join(self.budgets, "campaign_id")
            .withColumn("overrun", col("spend_at_alert") - col("budget"))
            .filter(col("overrun") > 0)
        )
        first_overruns = top_k(
            overruns, ["campaign_id"], [asc("export_date")], 1, "crossing", ties=False
        )
        alert_date = col("export_date").alias("alert_date")
        return first_overruns.select(
            "campaign_id", alert_date, "budget", "spend_at_alert", "overrun"
        )


def _sum_spend_by_campaign(spend: DataFrame) -> DataFrame:
    return spend.groupBy("campaign_id").agg(F.sum("spend").alias("spend"))
