import random
from collections import Counter
from itertools import pairwise

from rollcall.operators.components import connected_components, edges_from_shared_values
from tests.support.compare import collect_row_counts


def _reference_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unconverged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return {node: component for node, component in labels.items() if node != component}


def test_components_match_reference_for_chain_star_and_random_edges(either_join):
    rng = random.Random(11)
    nodes = rng.sample(range(10_000), 900)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:500]
    other_nodes = nodes[500:]
    pairs = [
        *pairwise(chain_nodes),
        *((star_nodes[0], leaf) for leaf in star_nodes[1:]),
    ]
    pairs += [rng.sample(other_nodes, 2) for _ in range(220)]
    edges = [(max(pair), min(pair)) for pair in pairs]
    components_df = connected_components(
        either_join.createDataFrame(edges + edges[:50], "node int, parent int")
    )
    assert collect_row_counts(components_df) == Counter(
        _reference_components(edges).items()
    )


def test_shared_value_yields_star_edges_instead_of_all_pairs(spark):
    members_df = spark.range(2000).selectExpr(
        "id", "if(id < 1500, 'shared', NULL) AS mailbox"
    )
    assert collect_row_counts(
        edges_from_shared_values(members_df, "id", ["mailbox"])
    ) == Counter((n, 0) for n in range(1, 1500))
