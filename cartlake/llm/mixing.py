"""Mix sources to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count is sampled from a
Poisson distribution with that mean, by applying the inverse CDF to a hash of the document. Documents are therefore
sampled independently, task retries are deterministic, and a skewed source needs no dedicated task. The copies are then
shuffled into a global random order.

Edge cases: a document's size is its UTF-8 byte length plus 1, so null and empty texts have size 1. A null source is
treated like any other. Rows with the same ``doc_id`` and ``text`` get the same random value. All other columns pass
through unchanged, and empty input produces empty output.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from cartlake.llm.frames import (
    choose_partition_count,
    unique_column_name,
    store,
    hash_uniform,
)

_PARTITION_BYTES = 32 * 2**20


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the end-of-document marker."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return the total document ``size`` for each ``source``."""
    return docs.groupBy("source").agg(F.sum(document_size()).alias("size"))


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute each source's ``weight`` as ``size ** exponent``: 1 keeps the natural mix, 0 weights sources equally."""
    return source_sizes(docs).select(
        "source", F.pow("size", lit(exponent)).alias("weight")
    )


def poisson_quantiles(chances: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count whose CDF exceeds each probability. Uses log space to stay accurate for large means."""
    if mean <= 0:
        return np.zeros(len(chances), np.int64)
    margin = 10 * math.sqrt(mean) + 20
    counts = np.arange(max(math.floor(mean - margin), 0), math.ceil(mean + margin))
    log_weights = np.append(0, np.cumsum(math.log(mean) - np.log(counts[1:])))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative[:-1], chances * cumulative[-1], "right")]


def _draw_copies(chances: pa.Array, rates: pa.Array) -> pa.Array:
    chances = chances.to_numpy()
    rates = rates.to_numpy()
    num_copies = np.zeros(len(rates), np.int64)
    for rate in np.unique(rates):
        num_copies[rates == rate] = poisson_quantiles(chances[rates == rate], rate)
    return pa.array(num_copies)


def repetition_rates(
    docs: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> tuple[DataFrame, float]:
    """Return the ``rate`` for each ``source``, and the expected output size: ``epochs`` times the input size.

    Weights are normalized over the sources that have documents. Multiple weights for one source are summed, and a
    source with no weight gets a rate of zero.
    """
    sources = store(
        source_sizes(docs)
        .unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("size"),
            coalesce(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter("size IS NOT NULL")
    )
    total_size, total_weight, min_weight = (
        value or 0
        for value in sources.agg(
            F.sum("size"), F.sum("weight"), F.min("weight")
        ).first()
    )
    if min_weight < 0 or epochs < 0 or not math.isfinite(total_weight * epochs):
        raise ValueError("weights and epochs must be finite and not negative")
    target_size = float(epochs * total_size)
    rate = (
        col("weight")
        * (target_size / total_weight if total_weight else 0.0)
        / col("size")
    )
    return sources.select("source", rate.alias("rate")), target_size


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    seed: int = 0,
    with_order: bool = False,
) -> DataFrame:
    """Resample and shuffle the documents so that each source's share of the text approximates its weight.

    ``weights`` has ``source`` and ``weight``. The output is globally ordered across partitions. ``with_order`` adds a
    zero-based ``copy_no`` and the ``shuffle_key`` used for sorting, overwriting any existing columns with those names.
    """
    rates, target_size = repetition_rates(docs, weights, epochs)
    source_col, rate_col, copy_no_col, sort_col = (
        unique_column_name(docs, name)
        for name in ("mixed", "rate", "_copy_no", "_shuffle_key")
    )
    hash_col = unique_column_name(docs, "identity")
    num_copies = arrow_udf(_draw_copies, "bigint")(hash_uniform(hash_col), rate_col)
    num_partitions = choose_partition_count(
        docs.sparkSession, target_size, _PARTITION_BYTES
    )
    mixed = (
        docs.join(
            rates.toDF(source_col, rate_col), col("source").eqNullSafe(col(source_col))
        )
        .withColumn(hash_col, xxhash64(lit(seed), "doc_id", "text"))
        .withColumn(copy_no_col, explode(sequence(lit(-1), num_copies - 1)))
        .filter(col(copy_no_col) >= 0)
        .withColumn(sort_col, hash_uniform(hash_col, copy_no_col))
        # The keys are uniform, so range partitioning needs no sampling pass.
        .repartitionById(
            num_partitions, floor(col(sort_col) * num_partitions).cast("int")
        )
        .sortWithinPartitions(sort_col)
    )
    if with_order:
        mixed = mixed.withColumns(
            {"copy_no": col(copy_no_col), "shuffle_key": col(sort_col)}
        )
    return mixed.drop(source_col, rate_col, hash_col, copy_no_col, sort_col)
