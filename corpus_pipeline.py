"""Documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is stored before the next
stage reads it. All stages but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperfeed.llm import bpe, mixing, near_duplicates, secrets, toxicity
from paperfeed.llm.queries import held_out, table
from paperfeed.settings import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model scores 0.5 or more, also those without an id of their own."""
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out()))
    keyed = docs.withColumn("_text_key", F.xxhash64(F.lit("text"), F.coalesce("text", F.lit(""))))
    rejected = toxicity.score(keyed, model, "_text_key").where("score >= 0.5").select("_text_key").distinct()
    return keyed.join(rejected, "_text_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret in the texts and count their characters anew. No document goes."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source weighs the square root of its size."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_texts(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing what each one returns."""
    out = run_dir(spark, "pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
