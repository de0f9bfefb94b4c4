"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's full output and is materialized as Parquet in the shared working directory
before the next stage starts. All stages preserve the input columns; the last also adds ``shard`` and ``slot``.

Edge cases are handled as documented by each operator. The first stage drops documents whose text is null or has no
words, and the second drops duplicate rows. Null IDs, languages and sources are retained, long texts are not
truncated, extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.frames import store
from cartlake.llm.jaccard_join import drop_near_duplicates
from cartlake.llm.mixing import mix_sources, tempered_weights
from cartlake.llm.quality import drop_rejected, fit_quality
from cartlake.llm.queries import SHARDS, document_site, read_table
from cartlake.llm.sharding import shuffle_into_shards


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a model trained on the labeled documents."""
    return drop_rejected(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels")), *document_site()
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one epoch with each source's share of the text proportional to the square root of its size."""
    return mix_sources(docs, tempered_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in one of the equally sized shards."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
