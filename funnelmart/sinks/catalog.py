"""Save DataFrames to the session catalog, for tools that discover tables through a metastore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from funnelmart.sinks.table import Layout


def save_as_table(
    df: DataFrame, name: str, layout: Layout = Layout(), buckets: int | None = None
) -> None:
    """Create or overwrite a Parquet table in the catalog.

    With ``buckets``, rows are bucketed by the layout's ``cluster_by`` columns instead of range
    partitioned. The catalog records the bucketing, so joins and windows on those columns avoid a
    shuffle.
    """
    if buckets is None:
        writer = layout.arrange(df).write
    elif layout.cluster_by:
        # Match Spark's bucket ID so that each task holds whole buckets and writes few files.
        bucket_id = pmod(F.hash(*layout.cluster_by), lit(buckets))
        writer = df.repartition(*layout.partition_by, bucket_id).write
        writer = writer.bucketBy(buckets, *layout.cluster_by).sortBy(*layout.cluster_by)
    else:
        raise ValueError("Buckets need a layout with columns to cluster by.")
    writer.saveAsTable(name, "parquet", "overwrite", list(layout.partition_by))
