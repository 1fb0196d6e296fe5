"""Find campaigns in the same store that bid against each other for the same products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    collect_set,
    count,
    greatest,
    least,
    size,
)

from adweave.operators.skew import with_group_aggregates
from adweave.operators.tiles import generate_group_pairs
from adweave.storage import materialize

STORE_KEY = ["brand", "store"]
PRODUCT_KEY = [*STORE_KEY, "product_item_id"]
CAMPAIGNS_PER_TILE = 256


def compute_campaign_overlap(
    products: DataFrame, *, campaigns_per_tile: int = CAMPAIGNS_PER_TILE
) -> DataFrame:
    """Compute the overlap for each pair of a store's campaigns that advertise the same product on the same day.

    `overlap` is the Jaccard similarity of the two campaigns' (product, date) sets. Dates are first
    collected into one set per campaign and product, so the self-join yields one row per shared product
    instead of one per day. Products with a single campaign are filtered out before the join.
    """
    date_sets = materialize(
        products.groupBy(*PRODUCT_KEY, "campaign_id").agg(
            collect_set("date").alias("days")
        )
    )
    day_counts = date_sets.groupBy(*STORE_KEY, "campaign_id").agg(
        F.sum(size("days")).alias("product_days")
    )
    pairs = (
        _count_shared_days(date_sets, campaigns_per_tile)
        .groupBy(*STORE_KEY, "campaign_a", "campaign_b")
        .agg(
            F.sum("shared_days").alias("shared_product_days"),
            count("*").alias("shared_products"),
        )
    )
    pairs_with_counts = pairs
    for side in ("a", "b"):
        side_counts = day_counts.withColumnsRenamed(
            {"campaign_id": f"campaign_{side}", "product_days": f"days_{side}"}
        )
        pairs_with_counts = pairs_with_counts.join(
            side_counts, [*STORE_KEY, f"campaign_{side}"]
        )
    union_size = col("days_a") + col("days_b") - col("shared_product_days")
    return pairs_with_counts.select(
        *pairs.columns, (col("shared_product_days") / union_size).alias("overlap")
    )


def _count_shared_days(date_sets: DataFrame, campaigns_per_tile: int) -> DataFrame:
    """Count the shared days per product and campaign pair, omitting pairs that have none."""
    shared_products = with_group_aggregates(
        date_sets, PRODUCT_KEY, {"size": count("*")}
    ).filter(col("size") > 1)
    pairs = generate_group_pairs(
        materialize(shared_products), PRODUCT_KEY, "campaign_id", campaigns_per_tile
    )
    return pairs.filter(arrays_overlap("a.days", "b.days")).select(
        *STORE_KEY,
        least("a.campaign_id", "b.campaign_id").alias("campaign_a"),
        greatest("a.campaign_id", "b.campaign_id").alias("campaign_b"),
        size(array_intersect("a.days", "b.days")).alias("shared_days"),
    )
