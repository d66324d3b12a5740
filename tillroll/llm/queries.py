"""Named corpus jobs over a folder of Parquet tables: each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (hard_negatives, item_search, jaccard_join, language_id, markov_model, mixing, permutation_index, pieces,
                          quality_model, quality_rules, secret_scan, sharding, url_filters)
from tillroll.llm.text import fold_of


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document and whether the risk-controlled quality rules keep it."""
    found = quality_rules.document_verdicts(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "stratum", *quality_rules.RULES)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near copies."""
    return jaccard_join.near_duplicates(table(spark, source_dir, "documents"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all spans as text."""
    found = secret_scan.scan(table(spark, source_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KINDS),
                        F.sha2(joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 takes from every document."""
    return mixing.document_shares(table(spark, source_dir, "documents"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    encoded = pieces.encode(table(spark, source_dir, "documents"))
    return pieces.decode(encoded.withColumn("n_pieces", F.size("piece_ids")))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document when shards hold at most 64 MB of text."""
    return sharding.document_shards(table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four of five folds."""
    documents = table(spark, source_dir, "documents")
    filters = language_id.learn(documents.filter(fold_of("doc_id", 5) != 0))
    return language_id.identify(documents, filters).withColumn("held_out", fold_of("doc_id", 5) == 0)


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four of five folds."""
    labels = table(spark, source_dir, "labels").filter(fold_of("doc_id", 5) != 0)
    return quality_model.score(table(spark, source_dir, "documents"), labels).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return permutation_index.nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of nine of ten folds."""
    return markov_model.score(table(spark, source_dir, "documents"), fold_of("doc_id", 10) == 0)


# Hosts, and starts of paths on them, that are decided by hand.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked; URLs that the list decides teach the rest."""
    return url_filters.judge(table(spark, source_dir, "pages"), URL_RULES)


def best_documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that score highest for each benchmark item."""
    return item_search.search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in whole 256ths; every seventh row gets the label after its own."""
    component = F.col("embedding").cast("array<double>")
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, source_dir, "embeddings").filter(usable).select(
        "vec_id", label.alias("label"), F.transform(component, lambda x: F.floor(256 * x)).alias("vector"))
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
