"""Predefined queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cartlake.llm.decontamination import with_leaks
from cartlake.llm.embedding_dedup import cluster_embeddings
from cartlake.llm.jaccard_join import cluster_near_duplicates
from cartlake.llm.mixing import document_size, mix_sources, tempered_weights
from cartlake.llm.quality import fit_quality, score_documents
from cartlake.llm.secret_scan import STRONG_KINDS, find_secrets
from cartlake.llm.sharding import shuffle_into_shards
from cartlake.llm.suffix_dedup import remove_repeated_passages
from cartlake.llm.url_filter import apply_url_rules
from cartlake.session import create_small_dataframe
from cartlake.sources.inputs import input_path

SHARDS = 16

# Crawl allowlist and blocklist entries as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag, matching within its label at a cosine similarity of 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its cluster at a Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch with each source's share of the text proportional to the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, tempered_weights(docs), with_order=True)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shards of equal row count, with its post-shuffle size and checksum."""
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per strong secret kind, a digest of those spans, and all reported spans.

    Strong spans cover the whole match, so an assignment's span includes its keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's site-adjusted quality and civility probabilities and its keep flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels")), *document_site()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and minimum edit distance."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )
