"""Entity resolution for products listed under multiple IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from adweave.functions.text import ascii_lower
from adweave.operators.components import build_star_edges, with_connected_components
from adweave.storage import materialize

BRAND_KEY = ["brand"]


def cluster_product_ids(products: DataFrame) -> DataFrame:
    """Cluster product IDs within each brand, returning each ID with its cluster's minimum ID and size.

    Two IDs are linked if they differ only in ASCII case or have ever had exactly the same title.
    Links are transitive, so each cluster is a connected component.
    """
    listings = materialize(
        products.select(
            "brand", col("product_item_id").alias("node"), "product_title"
        ).distinct()
    )
    match_keys = posexplode(array(ascii_lower(col("node")), "product_title")).alias(
        "kind", "trait"
    )
    node_keys = listings.select("brand", "node", match_keys).filter(col("trait") != "")
    nodes = listings.select("brand", "node").distinct()
    clustered = with_connected_components(
        nodes, build_star_edges(node_keys, BRAND_KEY, ["kind", "trait"]), BRAND_KEY
    )
    column_mapping = {
        "node": "product_item_id",
        "component": "cluster_id",
        "component_size": "cluster_size",
    }
    return clustered.withColumnsRenamed(column_mapping)
