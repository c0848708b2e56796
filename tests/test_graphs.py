"""Tests for basket analysis, connected components and nearest neighbours against brute force."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from starmart.functions.geo import EARTH_RADIUS_KM, location
from starmart.operators.baskets import Baskets, frequent_sets
from starmart.operators.components import connected_components
from starmart.operators.nearest import find_nearest_sites
from tests.compare import rows

pytestmark = pytest.mark.usefixtures("many_tasks")

ITEMS = [f"i{n:02d}" for n in range(60)]


@pytest.fixture(scope="module")
def contents() -> dict[str, list[str]]:
    """Generate small baskets and overlapping large ones. Some basket IDs collide with item IDs."""
    rng = random.Random(5)
    sizes = [1, 1, 2, 3, 4] * 8 + [9, 9, 15, 30]
    baskets = {
        name: sorted(rng.sample(ITEMS, size)) for name, size in zip(ITEMS, sizes)
    }
    return baskets | {"alone": ["lonely"], "again": ["lonely"]}


@pytest.fixture
def purchases(spark, contents):
    records = [(basket, item) for basket, items in contents.items() for item in items]
    return spark.createDataFrame(records + records[::3], "cart string, product string")


@pytest.mark.parametrize("block_size, listed", [(1, 2), (4, 1), (4, 32), (100, 32)])
def test_pair_and_neighbour_counts_across_size_thresholds(
    purchases, contents, block_size, listed
):
    baskets = Baskets(purchases, "cart", "product", block_size)
    item_counts = Counter(item for items in contents.values() for item in items)
    pair_counts = Counter(
        pair for items in contents.values() for pair in combinations(items, 2)
    )
    repeated = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    degrees = Counter(item for pair in pair_counts for item in pair)
    assert baskets.count() == len(contents)
    assert rows(baskets.repeated_pairs()) == sorted(repeated)
    assert dict(rows(baskets.neighbour_counts(listed))) == {
        item: degrees[item] for item in item_counts
    }


def test_page_rank_matches_explicit_graph(purchases, contents):
    edges = [pair for items in contents.values() for pair in permutations(items, 2)]
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(out_degrees, 1 / len(out_degrees))
    for _ in range(6):
        previous = scores
        scores = dict.fromkeys(out_degrees, 0.2 / len(out_degrees))
        for source, target in edges:
            scores[target] += 0.8 * previous[source] / out_degrees[source]
    ranks_df = Baskets(purchases, "cart", "product", block_size=4).page_rank(
        6, damping=0.8
    )
    assert dict(rows(ranks_df)) == pytest.approx(scores, rel=1e-9)


def test_large_basket_avoids_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr(
        "'giant' AS cart", "string(id) AS product"
    )
    small_df = spark.createDataFrame(
        [("a", "1"), ("a", "2"), ("a", "other")], large_df.schema
    )
    baskets = Baskets(large_df.union(small_df), "cart", "product")
    assert rows(baskets.repeated_pairs()) == [("1", "2", 2, 2, 2)]
    counts = baskets.neighbour_counts().groupBy("neighbour_count").count()
    assert rows(counts) == [(2, 1), (199_999, 199_998), (200_000, 2)]


def test_neighbour_counts_avoid_pair_explosion_for_overlapping_large_baskets(spark):
    first_df = spark.range(0, 100_000).selectExpr("'first' AS cart", "id AS product")
    second_df = spark.range(40_000, 130_000).selectExpr(
        "'second' AS cart", "id AS product"
    )
    counts = Baskets(first_df.union(second_df), "cart", "product").neighbour_counts()
    expected = [(89_999, 30_000), (99_999, 40_000), (129_999, 60_000)]
    assert rows(counts.groupBy("neighbour_count").count()) == expected


def test_large_baskets_avoid_pair_explosion_when_item_memberships_differ(spark):
    cart_expr = "explode(array(-1, -2, id DIV 40, 2500 + id % 2500)) AS cart"
    purchases = spark.range(100_000).selectExpr(cart_expr, "id AS product")
    counts = Baskets(purchases, "cart", "product").neighbour_counts()
    assert rows(counts.groupBy("neighbour_count").count()) == [(99_999, 100_000)]


def test_frequent_itemsets_match_brute_force(purchases, contents):
    counts = Counter(
        itemset
        for items in contents.values()
        for n in (1, 2, 3)
        for itemset in combinations(items, n)
    )
    expected = [
        (list(itemset), n, n / len(contents)) for itemset, n in counts.items() if n >= 2
    ]
    actual = frequent_sets(
        purchases, "cart", "product", max_size=3, min_support=0.04, min_baskets=1
    )
    assert rows(actual) == sorted(expected)


@pytest.mark.parametrize("task_edges", [0, 100, 1_000])
def test_connected_components_of_chain_star_and_ring(spark, task_edges):
    nodes = [f"n{n}" for n in random.Random(2).sample(range(700), 700)]
    chain = nodes[:500]
    star = nodes[500:690]
    ring = nodes[690:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(ring + ring),
    ]
    edges += [("loop", "loop"), ("unlinked", None)]
    edges_df = spark.createDataFrame(edges, "a string, b string")
    labels = dict(rows(connected_components(edges_df, task_edges)))
    assert labels.keys() == set(nodes)
    for component in (chain, star, ring):
        (label,) = {labels[node] for node in component}
        assert label in component


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    def to_vector(point):
        latitude, longitude = map(math.radians, point)
        radius = math.cos(latitude)
        return (
            radius * math.cos(longitude),
            radius * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(math.dist(to_vector(a), to_vector(b)) / 2, 1))
    )


@pytest.mark.parametrize("sites_per_cell", [1, 8, 1_000])
def test_nearest_site_in_dense_and_sparse_regions_and_across_antimeridian(
    spark, sites_per_cell
):
    rng = random.Random(3)

    def generate_points(count):
        cluster = [(rng.gauss(-23, 0.01), rng.gauss(-46, 0.01)) for _ in range(count)]
        return cluster + [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 4)
        ]

    tied = [(50.0, 9.999), (50.0, 10.001), (50.0, 10.001)]
    sites = [
        (-n, *point)
        for n, point in enumerate([*generate_points(120), (1.0, 179.99), *tied])
    ]
    queries = [*generate_points(120), (1.0, -179.99), (90.0, 0.0), (50.0, 10.0)]

    def find_nearest(query):
        return min(
            (round(great_circle_km(query, point) * 1000), site)
            for site, *point in sites
        )[1]

    def create_location_df(records, schema):
        return spark.createDataFrame(records, schema).withColumn("location", location())

    actual = find_nearest_sites(
        create_location_df(
            [*queries, (None, 1.0), (95.0, 1.0)], "latitude double, longitude double"
        ),
        create_location_df(
            [*sites, (None, 90.0, 0.0)], "site int, latitude double, longitude double"
        ),
        sites_per_cell,
    )
    assert rows(actual.select("location.*", "site")) == sorted(
        (*q, find_nearest(q)) for q in queries
    )
