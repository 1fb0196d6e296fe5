"""Product segmentation by impressions, clicks and conversions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, greatest, lit, log1p

from adweave.storage import materialize

SEGMENT_METRICS = ("impressions", "clicks", "conversions")


def segment_products(
    products: DataFrame, *, count: int = 5, seed: int = 1
) -> DataFrame:
    """Sum metrics per brand and product, and assign each product to one of `count` k-means segments.

    Metrics are log1p-transformed so that a few best sellers do not dominate the clusters.
    Segments are numbered from 0 in ascending order of volume.
    """
    metric_aggs = [
        F.sum(greatest(metric, lit(0))).alias(metric) for metric in SEGMENT_METRICS
    ]
    product_totals = materialize(
        products.groupBy("brand", "product_item_id").agg(*metric_aggs)
    )
    features = [log1p(metric) for metric in SEGMENT_METRICS]
    if not any(
        product_totals.agg(
            *(F.min(feature) < F.max(feature) for feature in features)
        ).first()
    ):
        return product_totals.withColumn("segment", lit(0))

    train_df = product_totals.select(
        array_to_vector(array(*features)).alias("features")
    )
    model = KMeans(k=count, seed=seed, maxIter=100, tol=1e-2, solver="row").fit(
        train_df
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        )
    )
    return product_totals.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
