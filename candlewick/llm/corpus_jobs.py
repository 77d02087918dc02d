"""Named jobs over the corpus tables: each takes a session and the tables' folder and returns a DataFrame.

The operators keep texts, spans and files; these jobs apply them to every row of
``documents`` and return the compact columns that reports and comparisons need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, fingerprints, license_scan, near_duplicates, packing, quality_classifier, quality_rules, token_counts, token_store, toxicity
from candlewick.llm.centroid_clusters import cluster_vectors
from candlewick.llm.labels import held_out
from candlewick.llm.main_text import main_text
from candlewick.session import scratch_path
from candlewick.sources.tables import read_table

TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both, one row per document.

    ``decoded_sha256`` equals the digest of the text's own UTF-8 bytes. A null text is empty.
    """
    decoded = bpe.decode_ids(bpe.encode_texts(read_table(spark, tables, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids and return every piece's place and checksum."""
    pieces = packing.pack(read_table(spark, tables, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' ids to a token store, read it back, and return each document's place and checksum."""
    path = scratch_path(spark, "token-store")
    token_store.write_store(read_table(spark, tables, "documents"), path)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokens_by_line(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's tokens by line, so that long lines and boilerplate show their share."""
    documents = read_table(spark, tables, "documents")
    return token_counts.tokens_by_part(documents, token_counts.lines("text"))


def near_duplicates_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest ``doc_id``."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: whether it was held out from training, its score, and the decision."""
    documents = read_table(spark, tables, "documents")
    model = toxicity.fit_toxicity(documents, read_table(spark, tables, "labels"))
    return with_decision(toxicity.score_toxicity(documents, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document: whether it was held out from training, its score, and the decision."""
    documents = read_table(spark, tables, "documents")
    model = quality_classifier.fit_quality(documents, read_table(spark, tables, "labels"))
    return with_decision(quality_classifier.score_quality(documents, model), GOOD_FROM)


def with_decision(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of every document, to keep texts whose terms forbid training out of it."""
    return license_scan.scan_licenses(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measure on every document, and whether they keep it."""
    return quality_rules.judge(read_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they and neighbours are."""
    return fingerprints.compare_with_edits(read_table(spark, tables, "documents"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster every embedding around 16 centroids, to balance a corpus by topic; a centroid shows as its digest."""
    clusters = cluster_vectors(read_table(spark, tables, "embeddings"))
    return clusters.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and comments."""
    pages = read_table(spark, tables, "pages").withColumn("page", F.struct("page_id", "url"))
    return main_text(pages, key="page").select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
