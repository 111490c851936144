import random

from coldlake.llm.components import connected_components
from tests.llm import brute_force
from tests.support import assert_rows, create_df


def test_paths_cycles_and_random_edges_match_brute_force(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(170)),
    ]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, "a long, b long", *edges, *edges, (None, 5), (7, 7))
    )
    assert_rows(
        components_df,
        *(
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ),
    )


def test_large_star_graph_forms_one_component(large_cluster):
    components_df = connected_components(
        large_cluster.range(30_000).selectExpr("id", "15000L AS hub")
    )
    assert_rows(components_df.groupBy("component").count(), (0, 29_999))


def test_empty_edge_list_produces_no_components(spark):
    assert connected_components(create_df(spark, "a string, b string")).isEmpty()
