"""Column-level profiling of loaded data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    when,
)

from funnelmart.functions.numbers import sum_where
from funnelmart.operators.unions import with_labels, union_all
from funnelmart.schemas import TEXT


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, exact distinct values and (for text) characters per column in one scan."""
    string_values = array(*(col(name).cast("string") for name in df.columns))
    unpivoted = df.select(posexplode(string_values).alias("position", "value"))
    # Add a zero count for each column so that an empty table still gets a profile.
    positions = df.sparkSession.range(len(df.columns)).toDF("position")
    zero_counts = positions.withColumns({"value": lit(None), "count": lit(0)})
    counts = unpivoted.groupBy("position", "value").count().unionByName(zero_counts)

    position = col("position").cast("int")
    is_text = lit([field.dataType == TEXT for field in df.schema])[position]
    total_chars = coalesce(F.sum(length("value") * col("count")), lit(0))
    return (
        counts.groupBy("position")
        .agg(
            lit(df.columns)[position].alias("column_name"),
            F.sum("count").alias("row_count"),
            sum_where(col("value").isNull(), "count").alias("null_count"),
            count("value").alias("distinct_count"),
            when(is_text, total_chars).alias("total_chars"),
        )
        .drop("position")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`profile_columns` on each table and union the results, labeled by table name."""
    return union_all(
        with_labels(profile_columns(df), table_name=name) for name, df in tables.items()
    )
