"""Payload profiling against the declared schema: field quality and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cartlake.functions.json_text import object_keys, parse_payload
from cartlake.functions.quoting import clean_payload
from cartlake.operators.rows import compute_once
from cartlake.plans.silver import deduplicate_records, with_parsed_payload
from cartlake.schemas import PAYLOAD, TEXT, make_schema, json_keys, with_json_keys


def compute_field_quality(bronze: DataFrame, schema: StructType = PAYLOAD) -> DataFrame:
    """Count, per declared field, the distinct records with a malformed payload or a missing, invalid or valid value.

    Silver stores the first three cases as null. Parsing a field as a string distinguishes a type mismatch from a
    missing value; only payloads with a null in a non-string field need that second parse.
    """
    typed, as_text = col("typed"), col("as_text")
    null_flags = array(
        [typed[field.name].isNull() for field in schema if field.dataType != TEXT]
        + [lit(False)]
    )
    string_schema = with_json_keys(
        make_schema(**dict.fromkeys(schema.names, TEXT)), **json_keys(schema)
    )
    parsed_as_strings = parse_payload(col("payload"), string_schema)
    records = compute_once(
        with_parsed_payload(deduplicate_records(bronze), schema, "typed"),
        "as_text",
        when(typed.isNotNull() & array_contains(null_flags, True), parsed_as_strings),
    )
    counts = records.agg(
        count_if(typed.isNull()).alias("malformed_rows"),
        count(typed).alias("objects"),
        array(
            [
                struct(
                    lit(name).alias("field_name"),
                    count_if(typed[name].isNull() & as_text[name].isNotNull()).alias(
                        "unfit_rows"
                    ),
                    count(typed[name]).alias("valid_rows"),
                )
                for name in schema.names
            ]
        ).alias("fields"),
    )
    missing_count = col("objects") - col("unfit_rows") - col("valid_rows")
    return counts.select("malformed_rows", "objects", inline("fields")).select(
        "field_name",
        "malformed_rows",
        missing_count.alias("absent_rows"),
        "unfit_rows",
        "valid_rows",
    )


def compute_key_drift(raw: DataFrame, schema: StructType = PAYLOAD) -> DataFrame:
    """Report each top-level key of well-formed payloads: whether it is declared, its row count and when it was seen.

    Most payloads share a few key lists, so the lists are aggregated before they are exploded.
    """
    cleaned_df = raw.select(clean_payload(col("payload")).alias("payload"), "landed_at")
    key_lists = (
        compute_once(cleaned_df, "layout", object_keys(col("payload")))
        .groupBy("layout")
        .agg(
            count("*").alias("rows"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    return (
        key_lists.withColumn("key_name", explode(array_distinct("layout")))
        .groupBy(
            "key_name",
            col("key_name").isin(*json_keys(schema).values()).alias("is_declared"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
    )
