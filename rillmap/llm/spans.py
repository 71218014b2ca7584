"""Ranges of words or lines within a document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)


def merge_spans(spans: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` ranges into one sorted `spans` array per document."""
    window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.select(
        *doc_keys,
        "start",
        "end",
        coalesce(col("start") > prev_max_end, lit(True)).alias("opens")
    )
    merged_start = F.max(when(col("opens"), col("start"))).over(window)
    merged = (
        flagged.withColumn("start", merged_start)
        .groupBy(*doc_keys, "start")
        .agg(F.max("end").alias("end"))
    )
    return merged.groupBy(*doc_keys).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
