"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes a session, the documents that the stage before it
kept and the folder of the tables, and returns what goes on. ``run`` writes every stage's result and
reads it back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus_jobs import GOOD_FROM
from candlewick.llm.near_duplicates import near_duplicate_classes
from candlewick.llm.packing import pack
from candlewick.llm.quality_classifier import fit_quality, keep_good
from candlewick.llm.quality_rules import judge
from candlewick.llm.stored import stored
from candlewick.sources.tables import read_table

ROW = "row_in_stage"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality classifier scores as good."""
    return keep_good(docs, fit_quality(docs, read_table(spark, tables, "labels")), GOOD_FROM)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the weighed quality rules keep."""
    whole = docs.withColumn("whole_row", F.struct("*"))
    return judge(whole, key="whole_row").where("kept").select("whole_row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each near-duplicate class: one with the smallest ``doc_id``, or with none if all are null."""
    rows = numbered(docs)
    classes = near_duplicate_classes(rows, key=ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    return chosen(rows, classes.groupBy("class_id").agg(first.alias("first")).select(f"first.{ROW}"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; one row for each piece, with its ids."""
    return pack(docs)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written so that it stays the same; ids may be null or repeated."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def chosen(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered rows whose number is among those kept, without it."""
    return rows.join(kept.select(ROW), ROW, "left_semi").select(*(name for name in rows.columns if name != ROW))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
