"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of tables, and
returns what the next one reads. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kestrel.llm import decontamination, ngram_join, personal_data, piece_bpe, quality_rules
from kestrel.session import scratch_path, table_path


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of its column.

    The numbers are written with the rows. Spark would number them anew each time it reads them,
    and perhaps differently, as executors come and go.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    path = scratch_path(spark, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-equal documents; rows without words stay."""
    rows, row = _numbered(spark, docs)
    linked = ngram_join.link_documents(rows.select(F.col(row).alias("doc_id"), "text"))
    return rows.join(linked.where("doc_id = class_id").select(F.col("doc_id").alias(row)), row, "left_semi").select(*(f"`{c}`" for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows, row = _numbered(spark, docs)
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_items(rows.select(F.col(row).alias("doc_id"), "text"), items)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_bpe.encode_documents(docs, piece_bpe.default_model_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
