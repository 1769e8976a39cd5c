"""Tests for distributed union-find against a local reference implementation."""

import random
from itertools import pairwise

from freshet.llm.union_find import connected_components
from tests.builders import make_df, collect_records
from tests.llm import brute_force

EDGES_SCHEMA = "left long, right long"


def test_components_match_brute_force_for_chains_stars_and_incremental_edges(spark):
    rng = random.Random(1)
    initial_edges = [*pairwise(range(100)), *pairwise(rng.sample(range(100, 130), 30))]
    initial_edges += [(199, node) for node in range(150, 199)] * 2
    new_edges = [(129, 160), (-5, 140), (3, 70)]

    def build_expected_rows(edges: list[tuple[int, int]]) -> list[dict]:
        roots = brute_force.components(range(-5, 200), edges)
        return [
            {"node": node, "root": root} for node, root in roots.items() if node != root
        ]

    forest_df = connected_components(
        make_df(spark, EDGES_SCHEMA, [*initial_edges, (135, 135), (136, None)])
    )
    assert collect_records(forest_df, "node") == build_expected_rows(initial_edges)
    assert collect_records(
        connected_components(make_df(spark, EDGES_SCHEMA, new_edges), forest_df), "node"
    ) == build_expected_rows(initial_edges + new_edges)
