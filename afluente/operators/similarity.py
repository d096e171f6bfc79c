"""Set similarity join that avoids comparing all pairs, and connected components over the resulting edges."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.operators.joins import aggregate_for_skew_join, salted_join
from afluente.stages import materialize, materialize_with_counts

_MAX_BROADCAST_EDGES = 100_000


def find_similarity_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all sets with Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique ``id`` and an array of distinct ``items``. Connectivity is exact: every edge
    is a similar pair, and every similar pair is connected by some path.

    With items sorted by ascending frequency, similar sets must share an item in both their prefixes
    (prefix filtering; Xiao et al., WWW 2008). Among the sets that share such an item, those similar to
    a chosen pivot are connected through it and never compared with each other, so a large cluster
    of near-duplicate sets takes linear work.
    """
    p, q = threshold.numerator, threshold.denominator

    def is_similar_sql(left: str, right: str) -> str:
        return f"{p + q} * size(array_intersect({left}, {right})) >= {p} * (size({left}) + size({right}))"

    set_items = sets.selectExpr("id", "explode(items) AS item")
    prefix_items = (
        set_items.join(
            set_items.groupBy("item").agg(F.expr("count(*) AS frequency")), "item"
        )
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(frequency, item))) AS ranked"))
        .selectExpr("id", "ranked.item AS items", "posexplode(ranked) AS (rank, entry)")
        .filter(f"{q} * rank <= {q - p} * size(items) AND entry.frequency > 1")
        .selectExpr("id", "items", "rank", "entry.item")
    )
    pivots = prefix_items.groupBy("item").agg(
        F.expr("min(struct(size(items), id, items)) AS pivot")
    )
    prefix_index = materialize(
        prefix_items.join(pivots, "item").selectExpr(
            "* EXCEPT (pivot)",
            "pivot.id AS pivot_id",
            f"{is_similar_sql('items', 'pivot.items')} AS near_pivot",
        )
    )
    probe_key_expr = (
        "explode(IF(near_pivot, array(false), array(false, true))) AS near_pivot"
    )
    larger_sets = prefix_index.selectExpr("id AS a", "items", "item", probe_key_expr)
    # The smaller set of a pair must contain the shared item within an even shorter prefix.
    smaller_sets = prefix_index.filter(
        f"{q + p} * rank <= {q - p} * size(items)"
    ).selectExpr("id AS b", "items AS other", "item", "near_pivot")
    similar_pairs = salted_join(
        larger_sets, smaller_sets, ["item", "near_pivot"]
    ).filter(
        f"(size(other) < size(items) OR size(other) = size(items) AND b < a) AND {is_similar_sql('items', 'other')}"
    )
    pivot_edges = prefix_index.filter("near_pivot AND id != pivot_id").selectExpr(
        "id AS a", "pivot_id AS b"
    )
    return pivot_edges.union(similar_pairs.select("a", "b"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node ``id`` to its ``component``, the smallest ID it is connected to.

    The smallest ID of a component has no row of its own. Edges are rewired by the large-star and
    small-star steps of Kiveris et al. (SoCC 2014), which converge in a polylogarithmic number of passes
    even on long chains and only require a minimum over each node's neighbours.
    """
    distinct_edges = input_edges.selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS component"
    ).distinct()
    edges, counts = materialize_with_counts(distinct_edges, links="true")
    # No step adds edges, so the initial count bounds the size of every minimum-neighbour table.
    can_broadcast = counts["links"] <= _MAX_BROADCAST_EDGES
    changed = True

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        min_neighbours = aggregate_for_skew_join(
            df, ["id"], F.expr("min(component) AS smallest")
        )
        return F.broadcast(min_neighbours) if can_broadcast else min_neighbours

    while changed:
        parent_minima = get_min_neighbours(edges).withColumnRenamed("id", "component")
        large_star = edges.join(parent_minima, "component", "left").selectExpr(
            "id",
            "nvl(smallest, component) AS component",
            "smallest IS NOT NULL AS moved",
        )
        small_star = large_star.join(get_min_neighbours(large_star), "id").selectExpr(
            "IF(component = smallest, id, component) AS id",
            "smallest AS component",
            "moved OR component != smallest AS moved",
        )
        deduplicated = small_star.groupBy("id", "component").agg(
            F.expr("bool_or(moved) AS moved")
        )
        materialized, counts = materialize_with_counts(deduplicated, moved="moved")
        edges = materialized.drop("moved")
        changed = counts["moved"] > 0
    return edges
