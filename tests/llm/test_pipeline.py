"""Stages of the corpus pipeline on rows without an id and on repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm.quality_rules import judge
from candlewick.sources.tables import read_table


def test_quality_rules_keep_rows_without_id(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = judge(docs).where("kept").count()
    assert kept > 0 and corpus_pipeline.keep_by_rules(spark, unnamed, sf0001).count() == kept


def test_near_duplicates_leave_one_row_of_each_class(spark):
    # Made-up texts.
    rows = [(None, "one text"), (9, "other text"), (7, "other text"), (7, "other text"), (None, "other text"), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "one text"), (3, "short"), (7, "other text")]
