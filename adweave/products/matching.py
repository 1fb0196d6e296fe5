"""Fuzzy matching of products by title.

Each title is normalized to a model code and a set of other words, identified by the `wording` column.
Titles with different codes never match. Within a brand, a word is weighted by its log inverse
frequency (IDF), scaled so that a word used once has weight 1. A model code always has weight 1.
The similarity of two normalized titles is

    weight of shared terms / max(weight of title A, weight of title B).

A shared model code is strong evidence, so titles that have one use a lower threshold. Following the
prefix filter of Chaudhuri, Ganti and Kaushik (2006), a title is indexed only by its highest-weight
terms, at least one of which any match must share. Blocks are never truncated, regardless of size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    log1p,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from adweave.functions.numbers import totals
from adweave.functions.text import ascii_lower
from adweave.operators.components import build_star_edges, with_connected_components
from adweave.operators.skew import join_lookup, with_group_aggregates
from adweave.operators.tiles import generate_group_pairs
from adweave.products.wording import find_canonical_spellings, with_title_tokens
from adweave.storage import materialize

BRAND_KEY = ["brand"]
NORMALIZED_TITLE_KEY = ["brand", "wording"]
BLOCKING_KEY = ["brand", "model", "word"]
PERFORMANCE_METRICS = ("impressions", "clicks", "conversions")
TITLES_PER_TILE = 512

# Floating-point tolerance, so that rounding errors do not drop a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum similarity for titles that share a model code, and for titles that have none."""

    with_code: float = 0.3
    without_code: float = 0.8


def match_products(
    products: DataFrame, min_similarity: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Return each of a brand's product IDs with its matched product and that product's performance metrics.

    IDs match if they differ only in case or have identical or similar normalized titles. Matches are
    transitive, and `matched_product_id` is the minimum ID in the resulting cluster. The `matched_`
    metrics are totals for the cluster across all stores.
    """
    by_title = products.groupBy(
        "brand", col("product_item_id").alias("node"), "product_title"
    )
    listings = materialize(
        with_title_tokens(
            by_title.agg(F.max("date").alias("date"), *totals(*PERFORMANCE_METRICS))
        )
    )

    latest_title = F.max(
        when(col("product_title") != "", struct("date", "product_title"))
    )["product_title"]
    nodes = listings.groupBy("brand", "node").agg(
        latest_title.alias("product_title"), *totals(*PERFORMANCE_METRICS)
    )
    matched = materialize(
        with_connected_components(
            nodes, _build_product_edges(listings, min_similarity), BRAND_KEY
        )
    )

    cluster_totals = {
        f"matched_{metric}": F.sum(metric) for metric in PERFORMANCE_METRICS
    }
    return with_group_aggregates(
        matched, ["brand", "component"], cluster_totals
    ).select(
        "brand",
        col("node").alias("product_item_id"),
        "product_title",
        col("component").alias("matched_product_id"),
        col("component_size").alias("matched_ids"),
        *PERFORMANCE_METRICS,
        *cluster_totals,
    )


def build_similarity_edges(
    titles: DataFrame,
    min_similarity: SimilarityThresholds = SimilarityThresholds(),
    titles_per_tile: int = TITLES_PER_TILE,
) -> DataFrame:
    """Build edges (`a`, `b`) per `brand` with the same connected components as the graph of all similar title pairs.

    `titles` has one row per `brand` and `wording` (the normalized title ID), with its `model` and distinct `words`.
    Each block's lowest-weight title is its leader. Titles are first assigned to the pre-cluster (`camp`) of a
    similar leader, which groups the many title variants of one product in a single pass. Only titles in
    different pre-clusters are then compared pairwise.
    """
    prefix_index = materialize(_build_prefix_index(titles, min_similarity))
    with_leader = with_group_aggregates(
        prefix_index,
        BLOCKING_KEY,
        {"leader": F.min(struct("weight", "wording", "terms"))},
    )
    matches_leader = _is_similar(col("terms"), col("leader.terms"), col("needed"))
    precluster_id = coalesce(
        F.min(when(matches_leader, struct("leader.weight", "leader.wording")))[
            "wording"
        ],
        "wording",
    )
    preclusters = materialize(
        with_leader.groupBy(NORMALIZED_TITLE_KEY).agg(precluster_id.alias("camp"))
    )

    block_aggregates = {
        "size": count("*"),
        "first_camp": F.min("camp"),
        "last_camp": F.max("camp"),
    }
    blocks = with_group_aggregates(
        prefix_index.join(preclusters, NORMALIZED_TITLE_KEY),
        BLOCKING_KEY,
        block_aggregates,
    )
    mixed_blocks = blocks.filter(col("first_camp") != col("last_camp")).select(
        *BLOCKING_KEY, "size", "camp", "terms", "needed"
    )
    candidate_pairs = generate_group_pairs(
        materialize(mixed_blocks), BLOCKING_KEY, "camp", titles_per_tile
    )
    matches = candidate_pairs.filter(
        _is_similar(col("a.terms"), col("b.terms"), greatest("a.needed", "b.needed"))
    )
    cross_cluster_edges = matches.select(
        "brand", col("a.camp").alias("a"), col("b.camp").alias("b")
    ).distinct()
    return preclusters.select(
        "brand", col("camp").alias("a"), col("wording").alias("b")
    ).unionByName(cross_cluster_edges)


def _is_similar(terms: Column, other_terms: Column, min_overlap: Column) -> Column:
    overlap = aggregate(
        array_intersect(terms, other_terms),
        lit(0.0),
        lambda acc, term: acc + term["share"],
    )
    return overlap + _EPSILON >= min_overlap


def _compute_term_weights(titles: DataFrame) -> DataFrame:
    """Return one row per title and term (model code or canonically spelled word), with its weight in `share`."""
    words = titles.select(
        *NORMALIZED_TITLE_KEY, "model", explode("words").alias("word")
    )
    vocabulary = materialize(
        words.groupBy("brand", "word").agg(count("*").alias("uses"))
    )
    frequencies = find_canonical_spellings(vocabulary).join(
        titles.groupBy("brand").count(), "brand"
    )
    idf = (log1p(col("count") / col("uses")) / log1p("count")).alias("share")
    weighted_words = join_lookup(
        words,
        materialize(frequencies.select("brand", "word", "spelling", idf)),
        ["brand", "word"],
    )
    model_codes = titles.filter(col("model") != "").withColumns(
        {"spelling": col("model"), "share": lit(1.0)}
    )
    columns = [*NORMALIZED_TITLE_KEY, "model", col("spelling").alias("word"), "share"]
    return (
        weighted_words.select(columns)
        .unionByName(model_codes.select(columns))
        .distinct()
    )


def _build_prefix_index(
    titles: DataFrame, min_similarity: SimilarityThresholds
) -> DataFrame:
    """Return one row per title and prefix `word`, with the title's `terms`, `weight` and minimum overlap (`needed`).

    With terms sorted by descending weight, the remaining weight from the first shared term onwards must
    reach the threshold in both titles of a matching pair. Only terms that meet this bound are indexed.
    """
    ascending_weight_window = Window.partitionBy("wording", "brand").orderBy(
        "share", "word"
    )
    terms = _compute_term_weights(titles).withColumn(
        "remaining", F.sum("share").over(ascending_weight_window)
    )
    weighted_titles = terms.groupBy(*NORMALIZED_TITLE_KEY, "model").agg(
        sort_array(collect_list(struct("word", "share"))).alias("terms"),
        F.max("remaining").alias("weight"),
        collect_list(struct("word", "remaining")).alias("options"),
    )
    threshold = when(col("model") == "", min_similarity.without_code).otherwise(
        min_similarity.with_code
    )
    candidate_terms = weighted_titles.withColumn(
        "needed", threshold * col("weight")
    ).select("*", inline("options"))
    return candidate_terms.filter(col("remaining") + _EPSILON >= col("needed")).drop(
        "options", "remaining"
    )


def _build_product_edges(
    listings: DataFrame, min_similarity: SimilarityThresholds
) -> DataFrame:
    """Build edges between IDs that differ only in case, share a normalized title, or represent linked titles."""
    normalized_title = concat_ws(" ", "model", "words")
    hashed_listings = listings.filter(normalized_title != "").withColumn(
        "wording", unhex(sha2(normalized_title, 256))
    )
    titles = materialize(
        hashed_listings.groupBy(*NORMALIZED_TITLE_KEY, "model", "words").agg(
            F.min("node").alias("node")
        )
    )
    edges = build_similarity_edges(titles, min_similarity)
    for endpoint in ("a", "b"):
        min_ids = titles.select("brand", col("wording").alias(endpoint), "node")
        edges = (
            edges.join(min_ids, ["brand", endpoint])
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )

    same_id_edges = build_star_edges(
        listings.withColumn("folded", ascii_lower(col("node"))), BRAND_KEY, ["folded"]
    )
    return edges.unionByName(
        build_star_edges(hashed_listings, BRAND_KEY, ["wording"])
    ).unionByName(same_id_edges)
