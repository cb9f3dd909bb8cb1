"""Domain constants shared by all jobs."""

from datetime import date

# Supported marketing channels for campaigns.
CHANNELS = ("linkedin", "google", "email", "display", "content")
OTHER_CHANNEL = "other"

# Event types in funnel order. The last two are conversions and carry revenue.
FUNNEL = ("impression", "click", "form_fill", "meeting_booked")
IMPRESSION, CLICK, FORM_FILL, MEETING = FUNNEL
CONVERSIONS = (FORM_FILL, MEETING)

# IDs are not unique across clients, so these composite keys include client_id.
ACCOUNT_KEY = ("client_id", "account_id")
CAMPAIGN_KEY = ("client_id", "campaign_id")
CHANNEL_KEY = ("client_id", "channel")

# Default start date for account rankings and gap-filled time series.
REPORTING_START = date(2024, 1, 1)

# Start of the recorded event history. Earlier dates are placeholders.
HISTORY_START = date(2023, 7, 1)

# Default as-of date for the predefined queries, fixed to keep their results reproducible.
# Scheduled jobs default to the current date.
REPORTING_DATE = date(2026, 3, 31)

# Length of the trailing window, in days before the run date.
TRAILING_DAYS = 90

# Months before the latest stored month that an incremental run reprocesses for late-arriving events.
LOOKBACK_MONTHS = 2
