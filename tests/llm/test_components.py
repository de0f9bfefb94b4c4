"""Tests for connected components against an edge-relaxation reference implementation."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.components import connected_components, contract_to_stars
from cartlake.session import create_small_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import reference_connected_components


def expected_roots(edges):
    roots = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    return sorted((node, root) for node, root in roots.items() if node != root)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    nodes, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert list(zip(nodes, roots, strict=True)) == expected_roots(edges)


def test_handles_long_path_and_high_degree_node_across_partitions(spark, many_stripes):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(5000, node) for node in range(1000, 1500)],
        (7000, 7000),
    ]
    edges_df = create_small_dataframe(
        spark, edges, "one bigint, other bigint"
    ).repartition(5)
    assert_rows(connected_components(edges_df), expected_roots(edges))


def test_empty_input_returns_no_components(spark):
    assert_rows(
        connected_components(
            create_small_dataframe(spark, [], "one bigint, other bigint")
        ),
        [],
    )
