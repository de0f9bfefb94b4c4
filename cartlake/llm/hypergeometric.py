"""Exact hypergeometric sampling as Spark SQL expressions, and a shuffle communication matrix built on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cartlake.llm.frames import store, hash_uniform

_LEVELS_PER_STEP = 8


def hypergeometric(
    population: Column, successes: Column, draws: Column, uniform: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, by inverting the CDF at ``uniform``.

    Counts more than nine standard deviations from the mean are skipped, as their probability is below double precision.
    """
    success_rate = successes / greatest(population, lit(1))
    margin = (
        9 * sqrt(least(draws, population - draws) * success_rate * (1 - success_rate))
        + 12
    )
    min_count = greatest(
        lit(0), draws + successes - population, floor(draws * success_rate - margin)
    )
    counts = sequence(
        min_count, least(draws, successes, ceil(draws * success_rate + margin))
    )

    def sum_weights(threshold: Column) -> Column:
        """Sum the unnormalized probabilities and count the cumulative sums below ``threshold``."""

        def accumulate(acc: Column, count: Column) -> Column:
            cumulative = acc["so_far"] + acc["weight"]
            ratio = (
                (successes - count)
                / (count + 1)
                * (draws - count)
                / (population - successes - draws + count + 1)
            )
            num_below = acc["below"] + (cumulative < threshold).cast("int")
            return struct(
                (acc["weight"] * ratio).alias("weight"),
                cumulative.alias("so_far"),
                num_below.alias("below"),
            )

        initial = struct(
            lit(1.0).alias("weight"), lit(0.0).alias("so_far"), lit(0).alias("below")
        )
        return aggregate(counts, initial, accumulate)

    thresholds = array(uniform * sum_weights(lit(0.0))["so_far"])
    return (
        min_count
        + transform(thresholds, lambda threshold: sum_weights(threshold)["below"])[0]
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def multivariate_hypergeometric(
    category_sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the count per category in ``draws`` draws without replacement, given the size of each category."""

    def sample_category(acc: Column, category_size: Column) -> Column:
        sampled_count = hypergeometric(
            acc["left"],
            category_size,
            acc["draws"],
            hash_uniform(seed, size(acc["taken"])),
        )
        return transform(
            array(sampled_count),
            lambda count: struct(
                (acc["left"] - category_size).alias("left"),
                (acc["draws"] - count).alias("draws"),
                concat(acc["taken"], array(count)).alias("taken"),
            ),
        )[0]

    empty_counts = array().cast("array<bigint>")
    initial = struct(
        array_sum(category_sizes).alias("left"),
        draws.alias("draws"),
        empty_counts.alias("taken"),
    )
    return aggregate(category_sizes, initial, sample_category)["taken"]


def communication_matrix(
    partition_sizes: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Sample how many rows each partition sends to each shard under a uniform shuffle (Gustedt, 2008).

    ``partition_sizes`` has one row per partition: ``sender`` and ``size``. The result has ``sender`` and ``counts``, an
    array indexed by shard. Its rows sum to the partition sizes and its columns to shard sizes that differ by at most
    one. Senders are split in half recursively, and each half samples its share of the remaining shard quotas. The
    halves are then processed independently, so the work is distributed across the cluster.
    """
    sender_count, row_count = partition_sizes.agg(F.count("*"), F.sum("size")).first()
    base_size, remainder = divmod(row_count or 0, num_shards)
    quotas = concat(
        array_repeat(lit(base_size + 1), remainder),
        array_repeat(lit(base_size), num_shards - remainder),
    )
    groups = partition_sizes.agg(
        sort_array(collect_list(struct("sender", "size"))).alias("senders")
    )
    groups = groups.filter(size("senders") > 0).withColumn(
        "counts", quotas.cast("array<bigint>")
    )

    senders = col("senders")
    counts = col("counts")
    mid = expr("size(senders) div 2").cast("int")
    for level in range(max(sender_count - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STEP == 0:
            groups = store(groups).repartition(2**level, senders[0]["sender"])
        left_senders = F.slice(senders, 1, mid)
        right_senders = F.slice(senders, mid + 1, size(senders))
        group_seed = xxhash64(lit(seed), lit(level), senders[0]["sender"])
        left_counts = array(
            multivariate_hypergeometric(
                counts, array_sum(left_senders["size"]), group_seed
            )
        )
        right_counts = zip_with(counts, "drawn", lambda quota, sampled: quota - sampled)
        halves = array(
            struct(left_senders.alias("senders"), col("drawn").alias("counts")),
            struct(right_senders.alias("senders"), right_counts.alias("counts")),
        )
        non_empty_halves = F.filter(halves, lambda group: size(group["senders"]) > 0)
        groups = groups.withColumn("drawn", explode(left_counts)).select(
            inline(non_empty_halves)
        )
    return groups.select(senders[0]["sender"].alias("sender"), counts)
