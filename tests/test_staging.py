from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from funnelmart import cli
from funnelmart.functions.casts import MissingColumnsError
from funnelmart.sources import Sources
from funnelmart.staging import Staging, stage_accounts, stage_ad_spend, stage_events
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.faults import configured
from tests.support.rows import day, events, make_df

STRING_SPEND_SCHEMA = "campaign_id string, spend_date string, actual_spend string"


def test_drops_only_rows_with_null_ids(spark):
    valid_rows = [
        {},
        {},
        dict(account_id=""),
        dict(event_date=None, event_type="CLICK "),
    ]
    null_id_rows = [
        {name: None} for name in ("event_id", "campaign_id", "client_id", "account_id")
    ]
    staged_df = stage_events(events(spark, *valid_rows, *null_id_rows))
    assert_tables_equal(staged_df, events(spark, *valid_rows))
    assert_tables_equal(stage_events(staged_df), staged_df)


def test_casts_strings_to_declared_types(spark):
    rows = [("k1", "2026-3-1 10:00:00", "1.0000005"), ("k2", None, None)]
    raw_df = make_df(spark, STRING_SPEND_SCHEMA, rows)
    assert_rows_equal(
        stage_ad_spend(raw_df),
        [("k1", day("2026-03-01"), Decimal("1.000001")), ("k2", None, None)],
    )


@pytest.mark.parametrize("kind", ["double", "string"])
def test_employee_counts_are_rounded_not_truncated(spark, kind):
    raw_df = spark.sql(
        f"""SELECT 1 AS account_id, 'c1' AS client_id, '' AS account_name, '' AS industry,
                   cast(size AS {kind}) AS employee_count
            FROM VALUES (2.7), (2.5), (-2.5), (2.4999999) AS sizes(size)"""
    )
    staged_df = stage_accounts(raw_df).select("account_id", "employee_count")
    assert_rows_equal(staged_df, [("1", 3), ("1", 3), ("1", -3), ("1", 2)])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "spend_date, amount",
    [("2026-02-30", "1"), ("2026-02", "1"), (None, "n/a"), (None, "1e25")],
)
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, ansi, spend_date, amount):
    raw_df = make_df(spark, STRING_SPEND_SCHEMA, [("k1", spend_date, amount)])
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="cannot take type"):
            stage_ad_spend(raw_df).collect()


def test_invalid_value_in_dropped_row_is_ignored(spark):
    assert (
        stage_ad_spend(
            make_df(spark, STRING_SPEND_SCHEMA, [(None, "soon", "n/a")])
        ).collect()
        == []
    )


def test_missing_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="event_type"):
        stage_events(events(spark, {}).drop("event_type"))


def test_resolves_sources_and_publishes_models_by_name(spark):
    events(spark, {}, dict(client_id=None)).createOrReplaceTempView("raw_events")
    Staging(Sources.in_catalog(spark)).publish("stage_events")
    assert_rows_equal(spark.sql("SELECT client_id FROM stage_events"), [("c1",)])


def test_persistent_view_exposes_appended_rows_to_new_session(spark):
    def append_rows(*rows):
        batch_df = make_df(spark, STRING_SPEND_SCHEMA, list(rows))
        batch_df.write.saveAsTable("landed.raw_ad_spend", mode="append")

    spark.sql("CREATE SCHEMA landed")
    append_rows(("k1", "2026-03-01", "1.5"), (None, None, None))
    for _ in range(2):
        cli.main(["views", "--database", "landed", "--only", "stage_ad_spend"])
    append_rows(("k2", None, "2"))
    staged_df = spark.newSession().table("staging.stage_ad_spend")
    assert_rows_equal(
        staged_df, [("k1", day("2026-03-01"), Decimal("1.5")), ("k2", None, 2)]
    )

    append_rows(("k3", "2026", "2"))
    with pytest.raises(PySparkException, match="spend_date cannot take type date"):
        spark.newSession().table("staging.stage_ad_spend").collect()
