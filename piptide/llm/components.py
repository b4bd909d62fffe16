"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from piptide.functions.sql import aggregate, extend, project, struct
from piptide.llm.joins import find_skewed_groups
from piptide.sources.workspace import materialize


def _group_neighbours(edges: DataFrame) -> DataFrame:
    """Return each `node` with its neighbours (`others`) and the `smallest` id among them and itself.

    High-degree nodes are salted, so their neighbours are split across several rows.
    """
    symmetric_edges = project(
        edges,
        f"inline(array({struct(node='a', other='b')}, {struct(node='b', other='a')}))",
    )
    skewed_nodes = find_skewed_groups(
        aggregate(symmetric_edges, "node", size="count(*)", hub_least="min(other)"),
        "node",
    )
    salted = extend(
        symmetric_edges.join(skewed_nodes, "node", "left"),
        salt="pmod(xxhash64(other), salts)",
    )
    adjacency_lists = aggregate(
        salted, "node", "salt", "hub_least", others="collect_set(other)"
    )
    return project(
        adjacency_lists,
        "node",
        "others",
        smallest="least(node, hub_least, array_min(others))",
    )


def _relink_to_min_neighbour(neighbourhoods: DataFrame, nodes_expr: str) -> DataFrame:
    return project(neighbourhoods, a=f"explode({nodes_expr})", b="smallest").filter(
        "a != b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` with its smallest reachable node, `component`. Roots are omitted.

    The edge count never grows, and the number of iterations is logarithmic in practice, even on long chains.
    """
    edges = edges.filter("a != b")
    while True:
        neighbourhoods = materialize(_group_neighbours(edges), "neighbourhoods")
        non_roots = neighbourhoods.filter("smallest < node")
        if non_roots.filter("others != array(smallest)").isEmpty():
            return project(non_roots, "node", component="smallest")
        large_star = _relink_to_min_neighbour(
            neighbourhoods, "filter(others, other -> other > node)"
        )
        edges = _relink_to_min_neighbour(
            _group_neighbours(large_star),
            "array_append(filter(others, other -> other < node), node)",
        )
