"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of tables. Its result
is written as a Parquet table and read again, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold import session
from pixelfold.llm import exact_dedup, near_duplicates, packing, personal_data, quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each judged by its own text. Null and empty texts go."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and `n_chars` counted anew."""
    tagger = personal_data.fit(personal_data.labelled_windows(docs))
    clean = docs.withColumn("text", personal_data.redacted(F.col("text"), tagger))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result stays as a table in the session's shared folder."""
    docs = spark.read.parquet(session.table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = session.new_folder(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
