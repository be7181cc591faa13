"""Tests of the graph and edit-distance operators against brute-force implementations."""

from random import Random

from pyspark.sql.functions import col

from stressledger.operators.fuzzy import fuzzy_match_names
from stressledger.operators.graph import find_chain_roots, connected_components
from stressledger.sources.tables import create_local_dataframe
from tests.builders import collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((400, leaf) for leaf in range(300, 500)),
        (7, 7),
        (600, 600),
    ]
    edges += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(create_local_dataframe(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_find_chain_roots_resolves_chains_of_any_length(spark):
    edges = [(node, node + 1, float(node)) for node in range(37)] + [(50, 51, 0.5)]
    roots_df = find_chain_roots(
        create_local_dataframe(spark, edges, "node int, parent int, weight double")
    )
    expected = [
        (node, node + 1, 37, 37 - node, sum(range(node, 37))) for node in range(37)
    ]
    columns = ["node", "parent", "origin", "n_links", "weight"]
    assert collect_sorted_rows(roots_df, *columns) == [*expected, (50, 51, 51, 1, 0.5)]


def test_fuzzy_match_agrees_with_all_pairs_comparison(spark):
    rng = Random(0)
    queries, candidates = (
        sorted(
            {"".join(rng.choices("ab伝😀", k=rng.randrange(9))) for _ in range(count)}
        )
        for count in (250, 70)
    )
    queries.append("a" * 1_500)
    candidates.append("b" * 1_000)
    best_matches = {
        name: min(
            (edit_distance(name, candidate), candidate) for candidate in candidates
        )
        for name in queries
    }
    name_dfs = (
        create_local_dataframe(spark, zip(names), "name string").withColumn(
            "stem", col("name")
        )
        for names in (queries, candidates)
    )
    actual = {
        name: (distance, candidate)
        for name, candidate, distance in fuzzy_match_names(
            *name_dfs, 2, wildcard="."
        ).collect()
    }
    assert actual == {
        name: match for name, match in best_matches.items() if match[0] <= 2
    }
    assert {distance for distance, _ in best_matches.values()} >= {0, 1, 2, 3}
