import random
from collections import defaultdict

import pytest

from tests.builders import make_df, raw
from tests.comparison import assert_same_rows, collect_rows
from wardline.operators import components, counties, ranking
from wardline.schema import AREA


def flood_fill_components(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        if source != target:
            neighbours[source].add(target)
            neighbours[target].add(source)
    unvisited, groups = set(neighbours), set()
    while unvisited:
        group, frontier = set(), {unvisited.pop()}
        while frontier:
            group |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - group
        unvisited -= group
        groups.add(frozenset(group))
    return groups


def test_connected_components_match_flood_fill_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(1000)] + [
        (-1, -leaf) for leaf in range(1, 300)
    ]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(220)
    ] + [
        (2**63 - 1, -(2**63)),
        (9999, 9999),
    ]
    edges_df = make_df(
        spark,
        "source long, target long",
        ({"source": source, "target": target} for source, target in edges),
    )
    labelled_nodes = collect_rows(components.connected_components(edges_df))
    groups = defaultdict(set)
    for node, component in labelled_nodes:
        groups[component].add(node)
    assert set(map(frozenset, groups.values())) == flood_fill_components(edges)
    assert len(labelled_nodes) == sum(map(len, groups.values()))


def test_regions_link_areas_only_through_shared_counties(spark):
    county_area_pairs = [
        ("b", "1"),
        ("b", "2.0"),
        ("a", "2"),
        ("a ", "3"),
        ("c", "3"),
        ("1", "4"),
        ("01", "5"),
        ("d", "5.5"),
        ("", "1"),
        ("", "4"),
    ]
    regions_df = counties.linked_regions(
        raw(
            spark, [{"fips_code": code, AREA: area} for code, area in county_area_pairs]
        )
    )
    assert_same_rows(
        regions_df,
        [
            ("a", "a", 3, 3),
            ("b", "a", 3, 3),
            ("c", "a", 3, 3),
            ("1", "1", 1, 1),
            ("01", "01", 1, 1),
        ],
    )


def test_imputing_missing_fips_code_requires_majority_within_state(spark):
    rows = [
        ("A", "Lake", "1"),
        ("A", "Lake ", "1"),
        ("A", "Lake", "2"),
        ("B", "Lake", "3"),
        ("B", "Lake", "4"),
        (None, "Lake", "5"),
    ]
    rows += [("A", "Lake", " "), ("B", "Lake", None), ("", "Lake", None)]
    repaired_df = counties.repair_codes(
        raw(spark, [dict(zip(("state", "county", "fips_code"), row)) for row in rows])
    )
    assert_same_rows(
        repaired_df,
        [
            (7, "A", "Lake", "1", 3),
            (8, "B", "Lake", None, 2),
            (9, None, "Lake", None, 0),
        ],
    )


def test_positions_follow_id_order_regardless_of_id_distribution(spark):
    rng = random.Random(2)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(65_500, 65_600),
        *range(2**40 - 50, 2**40 + 50),
        *(rng.randrange(-(2**62), 2**62) for _ in range(200)),
    }
    ids_by_kind = {
        "even": sorted(number for number in ids if number % 2 == 0),
        "odd": sorted(number for number in ids if number % 2),
    }
    df = make_df(
        spark,
        "kind string, id long",
        (
            {"kind": kind, "id": number}
            for kind in ids_by_kind
            for number in ids_by_kind[kind]
        ),
    )
    expected = [
        (kind, number, position)
        for kind in ids_by_kind
        for position, number in enumerate(ids_by_kind[kind])
    ]
    assert_same_rows(
        ranking.with_position(df.repartition(3), "kind", "id", "position"), expected
    )
