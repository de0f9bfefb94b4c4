"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = [
    "ba",
    "do",
    "fi",
    "gu",
    "ka",
    "le",
    "mo",
    "nu",
    "pé",
    "ri",
    "so",
    "tu",
    "ve",
    "wa",
    "zo",
    "ñe",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words separated by single spaces."""
    return " ".join(words(rng, count))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (row[0], row[1], "en", (*row, "web")[2], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_small_dataframe(spark, records, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using simple label propagation."""
    labels = {node: node for node in nodes}
    while unresolved_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unresolved_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
