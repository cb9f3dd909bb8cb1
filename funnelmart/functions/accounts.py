"""Column expressions for account attributes."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim, when


def size_band(employees: Column) -> Column:
    """Bucket an employee count into small (1-99), medium (100-999), large (1,000+) or unknown."""
    return (
        when(employees >= 1000, "large")
        .when(employees >= 100, "medium")
        .when(employees >= 1, "small")
        .otherwise("unknown")
    )


def normalize_company_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse whitespace and trim; return null if the result is empty."""
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return nullif(trim(regexp_replace(lowercased, r"[ \t\r\n]+", " ")), lit(""))
