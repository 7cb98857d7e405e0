"""Tests for local and distributed connected components."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, strategies

from mintmart.llm.components import find_local_roots, find_roots
from mintmart.session import create_literal_df
from tests.llm.support import reference_components

NODES = strategies.integers(0, 29)


@given(edges=strategies.lists(strategies.tuples(NODES, NODES)))
def test_local_root_is_minimum_node_in_component(edges):
    nodes, roots = find_local_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    components = reference_components(30, edges)
    assert roots.tolist() == [min(components[node]) for node in nodes]


def test_find_roots_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(range(200)),
        *pairwise(rng.sample(range(200, 400), 200)),
        (400, 400),
    ]
    edges += [(599, leaf) for leaf in range(401, 599)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    actual = find_roots(
        create_literal_df(spark, edges, "node long, other long")
    ).collect()
    components = reference_components(900, edges)
    assert sorted(actual) == [
        (n, min(component))
        for n, component in enumerate(components)
        if n != min(component)
    ]
