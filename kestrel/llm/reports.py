"""The corpus jobs as functions of ``(spark, tables_dir)``, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm import decontamination, main_text, near_vectors, ngram_join, ordinal_quality, personal_data, piece_bpe, quality_rules, repeated_passages, url_reputation
from kestrel.session import checkpoint_dir, table_path

#: Page addresses end in the number of the document that the page shows.
DOCUMENT_IN_URL = r"://[^/?#]*/[^/?#]*/([0-9]{1,18})"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances from the language and the verdict of the quality rules per document."""
    checkpoint_dir(spark)
    profiles = quality_rules.profile_documents(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    profiles = profiles.withColumn("row", F.struct("row.doc_id")).checkpoint()
    judged = quality_rules.judge_profiles(profiles, quality_rules.language_references(profiles))
    return judged.select("row.doc_id", *(c for c in judged.columns if c != "row"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return piece_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), piece_bpe.default_model_path())


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its host's record on labelled documents."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    labels = _table(spark, tables_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    numbered = pages.select("url", F.regexp_extract("url", DOCUMENT_IN_URL, 1).cast("long").alias("doc_id"))
    return url_reputation.judge_urls(pages, numbered.join(labels, "doc_id"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-equal documents and number of links, for every document."""
    return ngram_join.link_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the similarity of the best window."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *map(count, personal_data.PATTERNS),
        F.sha2(personal_data.span_list(F.col("identifiers")), 256).alias("base_sha256"),
        personal_data.span_list(F.concat("identifiers", "terms")).alias("spans"),
    )


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages that stand elsewhere too, and what to remove."""
    return repeated_passages.find_repeated_passages(_table(spark, tables_dir, "documents"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; good ones are kept."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = ordinal_quality.train(docs, labels.select("doc_id", grade.alias("grade")), n_grades=3)
    return ordinal_quality.grade_documents(docs, model, least_grade=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def near_vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector with near ones, and the one that stays of each connected group."""
    return near_vectors.link_vectors(_table(spark, tables_dir, "embeddings"))
