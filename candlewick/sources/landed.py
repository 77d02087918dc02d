"""Reading landed bar files (JSON lines) into the raw bar-record table.

Each line of a landing file is one JSON object with six string fields. The
reader applies an explicit all-string schema, so a number written without
quotes arrives as its text and nothing is inferred. Every row carries the
file it came from and its 1-based line number, which fix the order in which
copies of a bar landed (the first landed copy wins when bars are cleaned).

Large files are read in many splits. A line's number is its place in its split
plus the lines of the file's earlier splits, of which there is one count each; no
file is gathered in one task. Blank lines count but give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.envelopes import RAW_BAR_FIELDS

LANDED_BAR = T.StructType(
    [T.StructField("symbol", T.StringType()), *[T.StructField(f, T.StringType()) for f in RAW_BAR_FIELDS]]
)


def read_bar_files(spark: SparkSession, path: str, received_at: str | None = None) -> DataFrame:
    """Landed JSON-lines bar files as ``file_name, line_no, symbol, datetime, open .. volume, received_at``.

    ``received_at`` is the file's modification time unless a column of that
    name is present in the lines (pass its name to use it).
    """
    split = ["file_name", "split"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    splits = lines.groupBy(*split).agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(*split, (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One row for each split of some hundred megabytes, so the counts of a petabyte fit in a broadcast.
    numbered = lines.join(F.broadcast(starts), split).where(F.trim("value") != "")
    fields = LANDED_BAR if not received_at or received_at in LANDED_BAR.names else T.StructType([*LANDED_BAR, T.StructField(received_at, T.StringType())])
    parsed = numbered.withColumn("bar", F.from_json("value", fields))
    arrival = F.col(f"bar.{received_at}") if received_at else F.col("modified")
    return parsed.select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), *[f"bar.{name}" for name in LANDED_BAR.names],
        arrival.cast("timestamp_ntz").alias("received_at"),
    )
