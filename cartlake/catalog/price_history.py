"""Time travel queries for historical product prices, for example after a bad overwrite."""

from pyspark.sql import DataFrame

from cartlake.plans.bronze import PRODUCT_TABLE
from cartlake.tables import Lake

# Union the versions instead of joining them: this needs one shuffle and avoids fan-out on duplicate IDs.
PRICES_BY_VERSION_SQL = """
WITH prices AS (
    SELECT product_id, price AS first_price, NULL AS previous_price, NULL AS current_price FROM IDENTIFIER(:first)
    UNION ALL
    SELECT product_id, NULL, price, NULL FROM IDENTIFIER(:previous)
    UNION ALL
    SELECT product_id, NULL, NULL, price FROM IDENTIFIER(:current)
)
SELECT
    product_id,
    max(first_price) AS first_price,
    max(previous_price) AS previous_price,
    max(current_price) AS current_price
FROM prices
WHERE product_id IS NOT NULL
GROUP BY product_id
"""


def prices_by_version(
    lake: Lake, first_version: int, previous_version: int
) -> DataFrame:
    """Return each product's maximum price in two earlier table versions and the current one.

    Each price keeps its version's data type and is null if the product is absent from that version.
    The query is read-only and raises an error if a version doesn't exist.
    """
    table = lake.table(PRODUCT_TABLE)
    return lake.sql(
        PRICES_BY_VERSION_SQL,
        first=table.read(first_version),
        previous=table.read(previous_version),
        current=table,
    )
