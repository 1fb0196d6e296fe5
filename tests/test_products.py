"""Test product matching and campaign overlap. The titles and IDs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from adweave import StackedWarehouse
from adweave.plans.current import load_products_with_id
from adweave.products import matching
from adweave.products.overlap import compute_campaign_overlap
from adweave.products.sql import CAMPAIGN_PRODUCT_OVERLAP
from tests.comparison import assert_matches_sql
from tests.rows import day

LISTINGS_SCHEMA = """
    brand string, product_item_id string, product_title string, date date,
    impressions bigint, clicks bigint, conversions double
"""
STYLES = ["Slim", "Folding", "Léger", "Junior", "Wide"]
MATERIALS = ["Oak", "Cork", "Steel", "Felt"]
PRODUCT_TYPES = ["Stool", "Lamp", "Tent", "Rug", "Pan", "Clock"]
COLOURS = ["Moss", "Ink", "Crème", "藍色"]


def match_listings(spark, listings):
    rows = [
        (brand, item_id, title, day(index), 10, 2, None)
        for index, (brand, item_id, title) in enumerate(listings)
    ]
    return matching.match_products(
        spark.createDataFrame(rows, LISTINGS_SCHEMA)
    ).collect()


def get_pairs_within_groups(group_by_item):
    members = defaultdict(list)
    for item, group in sorted(group_by_item.items()):
        members[group].append(item)
    return {pair for items in members.values() for pair in combinations(items, 2)}


def test_overlap_matches_sql_when_popular_products_are_tiled(spark, awkward_dir):
    overlap_df = compute_campaign_overlap(
        load_products_with_id(StackedWarehouse(spark, awkward_dir)),
        campaigns_per_tile=1,
    )
    assert_matches_sql(overlap_df, CAMPAIGN_PRODUCT_OVERLAP, awkward_dir)


def find_connected_components(edges):
    """Return the connected components that have more than one node."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(("threshold", "wordings_per_tile"), [(0.51, 3), (0.71, 512)])
def test_similarity_search_finds_same_components_as_brute_force(
    spark, threshold, wordings_per_tile
):
    rng = random.Random(0)
    token_sets = [
        {f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 7))}
        for _ in range(300)
    ]
    models = [rng.choice(["", "", "x1", f"y{rng.randint(1, 20)}"]) for _ in token_sets]
    doc_frequency = Counter(token for tokens in token_sets for token in tokens)

    def compute_weight(tokens, model):
        return bool(model) + sum(
            math.log1p(300 / doc_frequency[token]) / math.log1p(300) for token in tokens
        )

    def is_similar(a, b):
        max_weight = max(
            compute_weight(token_sets[a], models[a]),
            compute_weight(token_sets[b], models[b]),
        )
        return (
            models[a] == models[b]
            and compute_weight(token_sets[a] & token_sets[b], models[a])
            >= threshold * max_weight
        )

    expected = find_connected_components(
        pair for pair in combinations(range(300), 2) if is_similar(*pair)
    )
    rows = [
        ("x", index, models[index], sorted(tokens))
        for index, tokens in enumerate(token_sets)
    ]
    df = spark.createDataFrame(
        rows, "brand string, wording int, model string, words array<string>"
    )
    edges_df = matching.build_similarity_edges(
        df, matching.SimilarityThresholds(threshold, threshold), wordings_per_tile
    )
    assert (
        len(expected) > 10
        and find_connected_components(edges_df.select("a", "b").collect()) == expected
    )


def test_groups_any_number_of_title_variants_and_separates_model_codes(spark):
    rng = random.Random(0)
    attributes = (STYLES, MATERIALS, PRODUCT_TYPES, COLOURS)
    labels = {
        f"Acme {' '.join(map(rng.choice, attributes))} K{index}": f"other {index}"
        for index in range(3_000)
    }
    suffixes = map("".join, permutations("abcdefgh", 6))
    for count in (25, 200, 2_000):
        labels |= {
            f"Acme Slim Oak Lamp ZX{count} {rng.choice(COLOURS)} {next(suffixes)}": count
            for _ in range(count)
        }
    labels |= {
        "Acme Slim Oak Lamp TY77 Ink": "lamp",
        "Acme Slim Oak Lampe TY77 Ink": "lamp",
    }
    labels |= {
        "Acme Wide Cork Rug HX-900 Red": "rug",
        "Acme Wide Cork Rug HX900 Red": "rug",
    }
    labels |= {
        "Acme Wide Cork Rug HX900 Red, 120 cm (2024)": "rug",
        "Acme Wide Cork Rug HX901 Red": "next rug",
    }
    labels |= {
        "Acme Folding Steel Stool": "stool",
        "Acme Foldng Steel Stool": "stool",
        "Acme Folding Oak Tent": "tent",
    }
    matches = match_listings(
        spark, [("Acme", f"sku-{index}", title) for index, title in enumerate(labels)]
    )
    label_match_pairs = {
        (labels[row.product_title], row.matched_product_id) for row in matches
    }
    assert (
        len(label_match_pairs)
        == len(set(labels.values()))
        == len({row.matched_product_id for row in matches})
    )


def test_matches_title_variants_across_ids_with_high_precision_and_recall(spark):
    rng = random.Random(0)
    listings, ground_truth = [], {}
    for product in range(300):
        style, material, product_type, colour = map(
            rng.choice, (STYLES, MATERIALS, PRODUCT_TYPES, COLOURS)
        )
        title = f"Acme {style} {material} {product_type} M{product} - {colour}"
        uppercase_title = f"{product_type}, {material}: Acme M{product}".upper()
        variants = [
            f"Acme {product_type} M{product} ({colour})",
            f"{title} NEW",
            uppercase_title,
        ]
        for variant in [title, *rng.sample(variants, rng.randint(0, 2))]:
            item_id = f"sku-{len(listings)}"
            listings.append(("Acme", item_id, variant))
            ground_truth[item_id] = product
    actual_pairs = get_pairs_within_groups(
        {
            row.product_item_id: row.matched_product_id
            for row in match_listings(spark, listings)
        }
    )
    expected_pairs = get_pairs_within_groups(ground_truth)
    assert len(actual_pairs & expected_pairs) >= 0.99 * len(actual_pairs)
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(expected_pairs)


def test_matches_require_same_brand_and_matching_title_or_id(spark):
    filler = " ".join(f"word{index}" for index in range(400))
    rows = match_listings(
        spark,
        [
            ("Acme", "a", f"{filler} Crème Jug"),
            ("Acme", "b", f"JUG, CRÈME! {filler}"),
            ("Zeta", "c", f"{filler} Crème Jug"),
            ("Acme", "d", ""),
            ("Acme", "e", ""),
            ("Acme", "f", "\U0001f375"),
            ("Acme", "F", "-"),
        ],
    )
    groups = {
        row.product_item_id: (
            row.matched_product_id,
            row.matched_ids,
            row.matched_clicks,
        )
        for row in rows
    }
    singletons = {item_id: (item_id, 1, 2) for item_id in "cde"}
    assert groups == {
        "a": ("a", 2, 4),
        "b": ("a", 2, 4),
        "f": ("F", 2, 4),
        "F": ("F", 2, 4),
        **singletons,
    }


def test_consolidated_metrics_sum_to_input_totals(spark, sample_dir):
    products_df = load_products_with_id(StackedWarehouse(spark, sample_dir))
    rows = matching.match_products(products_df).collect()
    clicks_by_product = {
        (row.brand, row.matched_product_id): row.matched_clicks for row in rows
    }
    assert (
        len(clicks_by_product)
        < len(rows)
        == products_df.select("brand", "product_item_id").distinct().count()
    )
    assert (
        sum(clicks_by_product.values())
        == products_df.groupBy().sum("clicks").first()[0]
    )
