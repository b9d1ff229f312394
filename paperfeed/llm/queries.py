"""Reports over the text, page and vector tables of one data folder, each run over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperfeed.llm import bpe, collocations, exact_copies, exact_search, graph_search, mixing, secrets, toxicity, warc
from paperfeed.llm.mirrored_pages import mirrored_urls
from paperfeed.llm.near_duplicates import near_duplicate_groups
from paperfeed.llm.periodic_runs import periodic_runs
from paperfeed.llm.repeated_passages import remove_repeats
from paperfeed.llm.url_filter import judge_urls
from paperfeed.settings import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, kept away from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks()
    coded = bpe.decode_ids(bpe.encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds, and all spans as text."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents"))
    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.span_text(plain), 256).alias("base_sha256"),
        secrets.span_text("secrets").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used: host rules decide first, then the list of pages that republish other hosts' articles."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, mirrored_urls(pages))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest integer inner product for every fiftieth vector."""
    return exact_search.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors that the neighbour graph finds for every fiftieth vector."""
    return graph_search.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that each source weighs the square root of its size, in random order."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its exact copies and of its near-duplicate group."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list every capture's record."""
    path = run_dir(spark, "archive")
    warc.write_captures(table(spark, data_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, keep_payload=False))
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1)
    return captures.select(
        page("metadata.concurrent_to").cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.when(F.col("response.refers_to").isNotNull(), page("response.refers_to")).cast("long").alias("refers_to"),
    )


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda sum, r: sum + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all equal texts stays. The older half of the ids is the history that the newer half is looked up in."""
    docs = table(spark, data_dir, "documents")
    middle = docs.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).alias("middle")).scalar()
    return exact_copies.exact_copies(docs, F.col("doc_id") <= middle).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def telling_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words most often occur together only."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its most often repeated one, and digests of the runs and of the text without them."""
    longest = "array_min(transform(runs, r -> struct(-r.length / r.period AS o, r.start, r.period, r.length)))"
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return (
        periodic_runs(docs)
        .withColumn("top", F.expr(longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "top.start",
            "top.length",
            "top.period",
            F.expr("1000 * top.length div top.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
