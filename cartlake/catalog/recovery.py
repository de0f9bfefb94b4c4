"""Detect and repair corrupted prices using the product table's version history."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cartlake.operators.joins import filter_by_presence
from cartlake.operators.rows import union_all
from cartlake.schemas import MONEY, PRODUCTS
from cartlake.session import materialize
from cartlake.tables import ConcurrentWriteError, Table, Version
from cartlake.tables.versions import require_columns

log = logging.getLogger(__name__)

PRICE_SOURCE = "_price_source"
MAX_LOGGED_WRITES = 20


def read_all_versions(products: Table) -> DataFrame:
    """Union all table versions, tagging each row with its ``version_no`` and stored ``price_type``."""

    def read_tagged_version(version_no: int) -> DataFrame:
        snapshot = products.read(version_no)
        price_type = dict(snapshot.dtypes).get("price")
        price = col("price") if price_type else lit(None)
        tagged = snapshot.select(
            lit(version_no).cast("bigint").alias("version_no"), "*"
        )
        return tagged.withColumns(
            {
                "price": price.try_cast(MONEY),
                "price_type": lit(price_type).cast("string"),
            }
        )

    return union_all(
        read_tagged_version(version_no)
        for version_no in range(products.version().version_no + 1)
    )


def roll_back(products: Table, version: int) -> Version:
    """Restore a table version, logging the reverted writes and verifying the result.

    The target version is validated first and rejected if required product columns or any of its rows are missing.
    """
    target = products.read(version)
    description = f"version {version} of {products.name}"
    require_columns(target.schema, PRODUCTS, description)
    row_count = target.count()
    if row_count != products.version(version).row_count:
        raise FileNotFoundError(f"some files of {description} are gone")
    for commit in (
        products.history().filter(col("version_no") > version).take(MAX_LOGGED_WRITES)
    ):
        log.info("undoing %s", commit)
    restored = products.restore(version)
    if (products.read().schema, restored.row_count) != (target.schema, row_count):
        raise ConcurrentWriteError(
            f"{products.name} changed while version {version} was being restored"
        )
    return restored


def _compute_version_metrics(products: Table, version_no: int) -> DataFrame:
    snapshot = products.read(version_no)
    price_type = dict(snapshot.dtypes).get("price")
    has_positive_price = (
        col("price").try_cast("double") > 0 if price_type else lit(False)
    )
    return snapshot.agg(
        count("*").alias("row_count"), count_if(has_positive_price).alias("priced_rows")
    ).select(
        lit(version_no).cast("bigint").alias("version_no"),
        "row_count",
        lit(price_type).cast("string").alias("price_type"),
        "priced_rows",
    )


def version_health(
    products: Table, baseline: int = 0, min_ratio: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Compute data quality metrics in one job for each version from ``baseline`` onward, using its own schema.

    A version is ``healthy`` if its price column has the expected type and its count of positive prices is at
    least ``min_ratio`` times the baseline's. The latest healthy version is flagged as the ``restore_target``.
    """
    version_numbers = range(
        products.version(baseline).version_no, products.version_count()
    )
    metrics = materialize(
        union_all(
            _compute_version_metrics(products, version_no)
            for version_no in version_numbers
        )
    )
    baseline_count = (
        metrics.filter(col("version_no") == baseline).select("priced_rows").scalar()
    )
    meets_threshold = (
        col("priced_rows") * min_ratio.denominator
        >= baseline_count * min_ratio.numerator
    )
    health = metrics.withColumn(
        "healthy", col("price_type").eqNullSafe(MONEY.simpleString()) & meets_threshold
    )
    last_healthy = health.filter("healthy").agg(F.max("version_no")).scalar()
    return health.withColumn(
        "restore_target", col("version_no").eqNullSafe(last_healthy)
    )


def restore_last_healthy(
    products: Table, baseline: int = 0, *, even_if_current: bool = False
) -> DataFrame:
    """Restore the latest healthy version and return the ``version_health`` report.

    If the current version is healthy, the restore is skipped unless ``even_if_current`` is set to record it
    in the table history.
    """
    health = version_health(products, baseline)
    target = health.filter("restore_target").first()
    if target is None:
        raise LookupError(
            f"no version of {products.name} from {baseline} on is healthy"
        )
    if even_if_current or target.version_no < products.version().version_no:
        log.warning("restoring version %d of %s", target.version_no, products.name)
        products.restore(target.version_no)
    return health


def repair_prices(products: Table, healthy_version: int) -> Version:
    """Restore prices from ``healthy_version`` in a single commit, preserving rows written since.

    A full restore would lose those rows. A row is restored if the healthy version has a match on every column
    except price, including the update metadata. Restored rows are copied whole from that version, so
    duplicate and null IDs neither fan out nor get deduplicated. The ``PRICE_SOURCE`` metadata column
    is "restored" for these rows and "update" for the rest.
    """
    current = products.read(bookkeeping=True).drop(PRICE_SOURCE)
    healthy = union_all(
        [products.read(healthy_version, bookkeeping=True), current.limit(0)]
    ).select(current.columns)
    join_keys = [name for name in current.columns if name != "price"]
    restored = filter_by_presence(healthy, current, join_keys, present=True).withColumn(
        PRICE_SOURCE, lit("restored")
    )
    updated = filter_by_presence(current, healthy, join_keys, present=False).withColumn(
        PRICE_SOURCE, lit("update")
    )
    return products.replace(
        union_all([restored, updated]),
        operation="repair",
        prices_from_version=healthy_version,
    )
