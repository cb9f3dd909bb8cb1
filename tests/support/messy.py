"""Generators for small raw tables with far more data quality issues than real data.

All names and malformed CSV lines are synthetic. Values are sampled from short lists so that
ties, duplicates and dates on either side of every boundary are common.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CLIENTS = ["c1"] * 8 + ["c2"] * 4 + ["C1", "", None]
CAMPAIGNS = (
    [f"k{n}" for n in range(24)]
    + ["k1"] * 8
    + ["K1", " k1", "", "ké", "k😀", "k～", None]
)
ACCOUNTS = (
    [f"a{n}" for n in range(30)] + ["a1"] * 15 + ["A1", "a1 ", "", "a😀", "a～", None]
)
CHANNELS = ["linkedin", "google", "email", "display", "content"] * 3 + [
    "Email",
    "tv",
    "",
    None,
]
TYPES = ["impression", "click", "form_fill", "meeting_booked"] * 5 + [
    "CLICK",
    "click ",
    "",
    None,
]
AMOUNTS = [
    None,
    None,
    *map(Decimal, ["0", "-50", "100", "100", "100", "250.25", "9000.01"]),
]
NAMES = [
    *(f"Firm {n}" for n in range(30)),
    *["firm  1", " FIRM\t2\n", "Ärzte AG", "ärzte ag"],
    *['The "Q", Inc.', "back\\", "#1", " ", "", None],
]
BOUNDARY_DATES = [
    *(
        date(2024, 1, 1),
        date(2025, 1, 1),
        date(2025, 10, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ),
    *(date(2026, 2, 1), date(2026, 2, 15), date(2026, 3, 1), date(2026, 4, 1)),
]

CSV_DATES = [
    "2026-02-30",
    "2026-2-3",
    "03/01/2026",
    " 2026-01-01",
    "2026-01-01T00",
    "2024-02-29",
]
CSV_NUMBERS = [
    *["1e3", "+1", "1.", ".5", "١٢", '"1,400"', "NaN", "1" * 23, "9" * 22 + ".9999995"],
    *[
        "2.5",
        "-2.5",
        "2.4999999",
        "0.0000005",
        "-0",
        "007",
        "2147483647.4",
        "2147483647.5",
    ],
]

MONEY = pa.decimal128(18, 2)
TEXT, DAY = pa.string(), pa.date32()


def write_messy_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all source tables to `output_dir` as Parquet and return the directory path."""
    rng = random.Random(seed)
    tables = {
        "raw_events": _generate_events(rng),
        "raw_campaigns": _generate_campaigns(rng),
        "raw_accounts": _generate_accounts(rng),
        "raw_ad_spend": _generate_ad_spend(rng),
    }
    tables["event_csv_lines"] = _csv_lines(
        rng, tables["raw_events"].drop_columns("loaded_at")
    )
    tables["campaign_csv_lines"] = _csv_lines(rng, tables["raw_campaigns"])
    tables["account_csv_lines"] = _csv_lines(rng, tables["raw_accounts"])
    tables["ad_spend_redeliveries"] = _generate_redeliveries(
        rng, tables["raw_ad_spend"]
    )
    tables["csv_line_corrections"] = _generate_corrections(rng, tables)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_table(
    rng: random.Random, rows: list[tuple], **column_types: pa.DataType
) -> pa.Table:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return pa.table(list(zip(*rows)), schema=pa.schema(column_types))


def _random_date(rng: random.Random) -> date | None:
    random_value = rng.random()
    if random_value < 0.04:
        return rng.choice([None, None, None, date(1899, 12, 30), date(1970, 1, 1)])
    if random_value < 0.4:
        return rng.choice(BOUNDARY_DATES) - timedelta(rng.choice([0, 0, 1, 30, 31]))
    return date(2026, 4, 5) - timedelta(rng.randrange(220))


def _random_arrival_date(rng: random.Random, record_date: date | None) -> date:
    base_date = max(record_date or date(2026, 1, 20), date(2025, 8, 1))
    return base_date + timedelta(rng.choice([0, 0, 1, 1, 1, 20, 70, 130, -3]))


def _generate_events(rng: random.Random) -> pa.Table:
    rows = []
    for _ in range(1200):
        event_date = _random_date(rng)
        event_id = rng.choice([f"e{rng.randrange(3000)}"] * 30 + ["", None])
        loaded_at = datetime.combine(
            _random_arrival_date(rng, event_date), rng.choice([time.min, time.max])
        )
        campaign, client, event_type, account, revenue = map(
            rng.choice, (CAMPAIGNS, CLIENTS, TYPES, ACCOUNTS, AMOUNTS)
        )
        rows.append(
            (
                event_id,
                campaign,
                client,
                event_date,
                event_type,
                account,
                revenue,
                loaded_at,
            )
        )
    restated_rows = [
        (*row[:6], rng.choice(AMOUNTS), row[7]) for row in rng.sample(rows, 40)
    ]
    redelivered_rows = [
        (*row[:7], row[7] + timedelta(60)) for row in rng.sample(rows, 40)
    ]
    return _make_table(
        rng,
        rows + restated_rows + redelivered_rows,
        event_id=TEXT,
        campaign_id=TEXT,
        client_id=TEXT,
        event_date=DAY,
        event_type=TEXT,
        account_id=TEXT,
        revenue_influenced=MONEY,
        loaded_at=pa.timestamp("us"),
    )


def _generate_campaigns(rng: random.Random) -> pa.Table:
    rows = []
    for _ in range(60):
        start = _random_date(rng)
        end = (
            start + timedelta(rng.choice([-5, 0, 40, 200, 400]))
            if start
            else _random_date(rng)
        )
        attributes = map(rng.choice, (CAMPAIGNS, CLIENTS, CHANNELS, NAMES))
        rows.append(
            (*attributes, start, rng.choice([end] * 9 + [None]), rng.choice(AMOUNTS))
        )
    return _make_table(
        rng,
        rows,
        campaign_id=TEXT,
        client_id=TEXT,
        channel=TEXT,
        campaign_name=TEXT,
        start_date=DAY,
        end_date=DAY,
        budget=MONEY,
    )


def _generate_accounts(rng: random.Random) -> pa.Table:
    industries = ["Media", "media", "Energy", None]
    employee_counts = [None, -1, 0, 1, 99, 100, 999, 1000]
    column_choices = (ACCOUNTS, NAMES, industries, employee_counts, CLIENTS)
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(80)]
    return _make_table(
        rng,
        rows,
        account_id=TEXT,
        account_name=TEXT,
        industry=TEXT,
        employee_count=pa.int32(),
        client_id=TEXT,
    )


def _generate_ad_spend(rng: random.Random) -> pa.Table:
    rows = []
    for _ in range(300):
        spend_date = _random_date(rng)
        arrival_date = _random_arrival_date(rng, spend_date)
        week_start = arrival_date - timedelta(arrival_date.weekday())
        rows.append(
            (rng.choice(CAMPAIGNS[2:]), spend_date, rng.choice(AMOUNTS), week_start)
        )
    spend_type = pa.decimal128(18, 6)
    return _make_table(
        rng,
        rows,
        campaign_id=TEXT,
        spend_date=DAY,
        actual_spend=spend_type,
        export_date=DAY,
    )


def _format_csv_field(rng: random.Random, value) -> str:
    if not isinstance(value, str | None) and rng.random() < 0.15:
        return rng.choice(CSV_DATES if isinstance(value, date) else CSV_NUMBERS)
    text = "" if value is None else str(value).replace("\n", " ")
    should_quote = '"' in text or "," in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if should_quote else text


def _csv_lines(rng: random.Random, table: pa.Table) -> pa.Table:
    header = ",".join(table.column_names)
    lines_by_file = {
        "plain.csv": [header],
        "windows.csv": [f"\ufeff{header}"],
        "only_header.csv": [header],
    }
    for row in table.to_pylist():
        line = ",".join(_format_csv_field(rng, value) for value in row.values())
        malformed = [
            "",
            " ",
            line[: len(line) // 2],
            f"{line},",
            f'"{line}',
            f'x"{line}',
        ]
        lines_by_file[rng.choice(["plain.csv", "windows.csv"])].append(
            rng.choice([line] * 50 + malformed)
        )
    rows = [
        (file_name, line_no, line + "\r" * (file_name == "windows.csv"))
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return pa.table(list(zip(*rows)), names=["file_name", "line_no", "line_text"])


def _generate_redeliveries(rng: random.Random, spend: pa.Table) -> pa.Table:
    """Generate up to two redeliveries of half the exports, dropping rows or changing amounts or dates."""
    rows = []
    for row in spend.to_pylist():
        for delivery_no in (1, 2) if row["export_date"].day % 2 else ():
            amount = rng.choice(AMOUNTS)
            spend_date = _random_date(rng)
            overrides = rng.choice(
                [{}, {"actual_spend": amount}, {"spend_date": spend_date}]
            )
            if rng.random() < 0.7:
                rows.append(
                    row | overrides | {"delivered_at": datetime(2026, 4, delivery_no)}
                )
    schema = spend.schema.append(pa.field("delivered_at", pa.timestamp("us")))
    return pa.Table.from_pylist(rows, schema)


def _generate_corrections(rng: random.Random, tables: dict[str, pa.Table]) -> pa.Table:
    """Generate corrections that replace CSV lines with random lines from the same feed.

    Either line may be valid or malformed, and some corrections have an invalid feed name.
    """
    rows = []
    for feed in ("events", "campaigns", "accounts"):
        lines = tables[f"{feed[:-1]}_csv_lines"].to_pylist()
        for line in rng.choices(lines, k=2 * len(lines)):
            correction = {
                "correction_id": len(rows),
                "feed": rng.choice([feed] * 9 + [feed.upper()]),
                "line_text": rng.choice(lines)["line_text"],
                "submitted_at": datetime(2026, 4, rng.choice([4, 5, 6])),
            }
            rows.append(line | correction)
    return pa.Table.from_pylist(rows)
