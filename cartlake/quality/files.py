"""Quality checks for landed CSV files, represented as lines (``file_name``, ``line_no``, ``line_text``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    nullif,
    size,
    when,
)

from cartlake.functions.measures import is_missing
from cartlake.functions.quoting import (
    collapse_quotes,
    field_count,
    is_blank,
    split_fields,
)
from cartlake.operators.joins import join_summary
from cartlake.operators.merge import find_duplicate_keys
from cartlake.operators.rows import compute_once
from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.session import materialize
from cartlake.sources.feeds import CATALOG_CSV, CsvFeed
from cartlake.tables import Lake, Table

REJECTS_TABLE = "bronze.product_rejects"

# An unambiguous price: unsigned, with a dot as the decimal separator and at most two decimal places.
_PRICE_PATTERN = r"\A[0-9]{1,16}(\.[0-9]{1,2})?\z"


def audit_files(lines: DataFrame, feed: CsvFeed) -> DataFrame:
    """Check each file's header and count its lines, including those with too few or too many fields.

    This uses a single aggregation: the header is counted with the other lines and then subtracted. It matches
    a condition if and only if the first matching line is the file's first non-blank line.
    """
    text = col("line_text")
    is_non_blank = btrim(text, lit(" \t")) != ""
    num_fields = when(is_non_blank, field_count(text, feed.separator))
    width = col("fields")
    expected_width = len(feed.schema)

    def header_matches(condition: Column) -> Column:
        first_non_blank, first_match = (
            F.min(when(cond, col("line_no"))) for cond in (width > 0, condition)
        )
        return coalesce(first_match == first_non_blank, lit(False))

    def count_data_lines(condition: Column) -> Column:
        return count_if(condition) - header_matches(condition).cast("int")

    line_stats = lines.select(
        "file_name",
        "line_no",
        num_fields.alias("fields"),
        (text == feed.header).alias("exact"),
    )
    audit = line_stats.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(width.isNull()).alias("blank_lines"),
        header_matches(col("exact")).alias("header_ok"),
        greatest(count(width) - 1, lit(0)).alias("data_lines"),
        count_data_lines(width < expected_width).alias("short_lines"),
        count_data_lines(width > expected_width).alias("long_lines"),
    )
    return audit.select(lit(feed.name).alias("feed"), "*")


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Return each catalog data line with its four string fields and a rejection ``reason``, null if valid.

    The reason is the first of "field_count", "missing_id", "bad_price" and "repeated_id" that applies. All
    otherwise valid lines that share an id are rejected, because there is no way to tell which is correct.
    """
    non_blank_lines = lines.filter(~is_blank(col("line_text")))
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    data_lines = non_blank_lines.join(headers, ["file_name", "line_no"], "left_anti")

    names = CATALOG_CSV.schema.names
    fields = {name: get("fields", position) for position, name in enumerate(names)}
    line_error = (
        when(size("fields") != len(names), "field_count")
        .when(is_missing(fields["product_id"]), "missing_id")
        .when(~fields["price"].rlike(_PRICE_PATTERN), "bad_price")
    )
    split_df = compute_once(
        data_lines, "fields", split_fields(col("line_text"), CATALOG_CSV.separator)
    )
    validated_df = materialize(
        split_df.withColumns(fields | {"reason": line_error}).drop("fields")
    )

    duplicates = find_duplicate_keys(
        validated_df.filter("reason IS NULL"), ["product_id"]
    )
    reason = coalesce("reason", when(col("row_count").isNotNull(), "repeated_id"))
    return (
        join_summary(validated_df, duplicates, ["product_id"], "left")
        .withColumn("reason", reason)
        .drop("row_count")
    )


def load_catalog_strictly(lake: Lake, lines: DataFrame) -> Table:
    """Overwrite the product table with the valid catalog lines, whose ids are unique. Return the rejects table."""
    products = lake.table(PRODUCT_TABLE)
    rejects = lake.table(REJECTS_TABLE)
    is_valid = col("reason").isNull()
    casts = {
        field.name: when(
            is_valid, nullif(col(field.name), lit("")).cast(field.dataType)
        )
        for field in CATALOG_CSV.schema
    }
    validated_df = validate_catalog_lines(lines).withColumns(
        casts | {"line_text": when(~is_valid, col("line_text"))}
    )
    validated_df = validated_df.withColumn(
        "product_name", collapse_quotes(col("product_name"))
    )
    accepted, rejected = products.stage_split(validated_df, is_valid)
    rejects.replace(rejected.select("file_name", "line_no", "line_text", "reason"))
    products.replace(
        accepted.select(*casts), strict=True, rejected_lines=rejected.row_count
    )
    return rejects
