"""Graph algorithms over similarity edges ``(product_id, similar_id, similarity)``.

Each iteration is a join followed by an aggregation with a map-side combine, so the edges of a high-degree node are
never collected in one task. Each iteration is materialized, so a lost executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastemill.functions.numbers import hash_bucket, round_score
from tastemill.operators.blocks import BlockPartitioner
from tastemill.session import task_count
from tastemill.sources.lookups import bloom_filter
from tastemill.sources.scratch import materialize, materialize_and_release_shuffles

_WEIGHT_BANDS = 20
_LAYERS_PER_MERGE = 8
# Target number of edges per block, and maximum per group of co-located source nodes.
_LINKS_PER_BLOCK = 250_000
_LINKS_PER_GROUP = 20_000


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the smallest reachable id, as ``(node, component_id)``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every iteration merges each node into the neighbour
    with the minimum hash, until no edges remain. Each new hash seed shrinks the graph by a constant fraction,
    regardless of its diameter. A seed is used twice, which is enough to contract a hub with all its neighbours.
    """
    roots = edges.selectExpr("a AS node", "b AS root").limit(0)
    contractions = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, b, b, a) AS (node, other)"
        )
        min_hash_neighbour = F.min_by(
            "other", F.xxhash64("other", F.lit(len(contractions) // 2))
        )
        mapping = materialize(
            adjacency.groupBy("node").agg(min_hash_neighbour.alias("root"))
        )
        contracted = (
            edges.join(mapping.toDF("a", "root_a"), "a")
            .join(mapping.toDF("b", "root_b"), "b")
            .filter("root_a <> root_b")
        )
        edges = materialize(
            contracted.selectExpr(
                "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
            ).distinct()
        )
        contractions.append(mapping)

    for mapping in reversed(contractions):
        roots = mapping.join(roots.toDF("root", "top"), "root", "left").selectExpr(
            "node", "coalesce(top, root) AS root"
        )
    roots = materialize(roots)
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return roots.join(component_ids, "root").select("node", "component_id")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(product_id, component_id, component_size)``, ignoring direction. The smallest id labels a component."""
    labels = component_labels(edges.selectExpr("product_id AS a", "similar_id AS b"))
    sizes = materialize(labels.groupBy("component_id").count())
    labelled_nodes = labels.join(sizes, "component_id").withColumnRenamed(
        "node", "product_id"
    )
    return nodes.join(labelled_nodes, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(component_id, product_id) AS component_id",
        "coalesce(count, 1L) AS component_size",
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(product_id, pagerank)``, weighting edges by similarity. Dangling nodes distribute rank uniformly."""
    out_weights = edges.groupBy("product_id").agg(F.sum("similarity").alias("outflow"))
    transitions = edges.join(out_weights, "product_id").selectExpr(
        "product_id", "similar_id", "similarity / outflow AS share"
    )
    transitions = materialize(transitions)
    node_count = max(nodes.count(), 1)

    # A node's rank is a base rank common to all nodes plus the contributions of its incoming edges.
    base_rank = 1 / node_count
    contribs = nodes.selectExpr("product_id", "0D AS received").limit(0)
    damped_contrib = damping * F.expr("coalesce(received, 0D)")
    for _ in range(iterations):
        by_target = transitions.join(contribs, "product_id", "left").groupBy(
            F.col("similar_id").alias("product_id")
        )
        contribs = by_target.agg(
            F.sum(F.col("share") * (base_rank + damped_contrib)).alias("received")
        )
        observation = Observation()
        contribs = materialize(
            contribs.observe(
                observation, F.expr("coalesce(sum(received), 0D) AS total")
            )
        )
        base_rank = (1 - damping * observation.get["total"]) / node_count
    return nodes.join(contribs, "product_id", "left").select(
        "product_id", (base_rank + damped_contrib).alias("pagerank")
    )


def strongest_paths(edges: DataFrame, threshold: float) -> DataFrame:
    """Return ``(product_id, similar_id, strength)`` for pairs with a path whose weight product exceeds ``threshold``.

    Only paths that improved in the last iteration are extended. Edges are banded by weight, and a path is joined
    only to the bands that can keep it above the threshold, which prunes the many weak edges of high-degree nodes.

    Paths stay partitioned by the block of their source node, and the edges they can follow are replicated to that
    block. Alternative paths between two products are compared locally and never shuffled.
    """
    direct_paths = edges.selectExpr(
        "product_id", "similar_id", "least(similarity, 1D) AS strength"
    )
    banded_edges = direct_paths.toDF("via", "target", "weight").withColumn(
        "band", F.expr(f"floor((1 - weight) * {_WEIGHT_BANDS})")
    )
    bands_expr = f"explode(sequence(0L, floor((1 - {threshold}D / strength) * {_WEIGHT_BANDS}))) AS band"

    def keep_strongest(paths: DataFrame) -> DataFrame:
        return paths.groupBy("block", "product_id", "similar_id").agg(
            F.max("strength").alias("strength")
        )

    partitioner = BlockPartitioner(
        task_count(edges.sparkSession, edges.count() / _LINKS_PER_BLOCK)
    )
    frontier = materialize_and_release_shuffles(
        direct_paths.join(
            _assign_source_blocks(edges, partitioner), "product_id", "left"
        ).fillna({"block": 0})
    )
    layers = [frontier]
    while not frontier.isEmpty():
        endpoints = frontier.groupBy("block", F.col("similar_id").alias("via")).agg(
            F.max("strength").alias("strength")
        )
        endpoints = materialize_and_release_shuffles(endpoints)
        sources = frontier.select("product_id").distinct()
        block_edges = endpoints.selectExpr("block", "via", bands_expr).join(
            bloom_filter(endpoints.select("via"))(banded_edges), ["via", "band"]
        )
        extended_paths = (
            partitioner.place(frontier)
            .selectExpr(
                "block", "product_id", "similar_id AS via", "strength", bands_expr
            )
            .join(partitioner.hold(block_edges), ["block", "via", "band"])
            .selectExpr(
                "block",
                "product_id",
                "target AS similar_id",
                "strength * weight AS strength",
            )
            .filter(
                (round_score(F.col("strength")) > threshold)
                & F.expr("product_id <> similar_id")
            )
        )
        known_paths = partitioner.hold(
            bloom_filter(sources)(reduce(DataFrame.unionByName, layers))
        )
        known_paths = known_paths.selectExpr(
            "block AS home",
            "product_id AS origin",
            "similar_id AS end",
            "strength AS best",
        )
        is_dominated = F.expr(
            "block = home AND product_id = origin AND similar_id = end AND strength <= best"
        )
        frontier = materialize_and_release_shuffles(
            keep_strongest(extended_paths).join(known_paths, is_dominated, "left_anti")
        )
        layers.append(frontier)
        if len(layers) > _LAYERS_PER_MERGE:
            layers = [
                materialize_and_release_shuffles(
                    keep_strongest(
                        partitioner.place(reduce(DataFrame.unionByName, layers))
                    )
                )
            ]
    return keep_strongest(
        partitioner.place(reduce(DataFrame.unionByName, layers))
    ).drop("block")


def _assign_source_blocks(edges: DataFrame, partitioner: BlockPartitioner) -> DataFrame:
    """Return ``(product_id, block)``, using MinHash so that products with similar neighbours tend to share a block."""
    min_hash = F.expr("least(min(xxhash64(similar_id)), xxhash64(product_id)) AS group")
    sources = edges.groupBy("product_id").agg(min_hash, F.count("*").alias("links"))
    salt_counts = sources.groupBy("group").agg(
        F.expr(f"ceil(sum(links) / {_LINKS_PER_GROUP}) AS pieces")
    )
    block = hash_bucket(
        partitioner.count, "group", hash_bucket(F.col("pieces"), "product_id")
    )
    return sources.join(salt_counts, "group").select("product_id", block.alias("block"))
