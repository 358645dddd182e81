"""Graph analytics over the citation and collaboration networks.

All are iterative DataFrame plans: every round is a join and an aggregation
over the edge list, and the loop state is checkpointed to the shared folder
each round, so plans stay short and a lost executor costs one round.  The
only value brought to the driver is the per-round convergence figure.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.session import RoundState, durable

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-10


def citation_graph(pubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every record id and every cited id) and distinct non-self edges."""
    cited = pubs.select(F.col("recid").alias("src"), F.explode("references").alias("dst")).where(
        F.col("dst").isNotNull()
    )
    nodes = pubs.select(F.col("recid").alias("id")).unionByName(cited.select(F.col("dst").alias("id"))).distinct()
    edges = cited.where(F.col("src") != F.col("dst")).distinct()
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """PageRank by power iteration until no rank moves by `tolerance` or more.

    Nodes without out-edges spread their rank evenly over all nodes, so the
    ranks stay a probability distribution.  Edges carry their share weight
    1/out(src) and are hash-partitioned by source once; ranks stay
    partitioned by id, so a round moves neither and shuffles only the partial
    in-flow sums per destination.  All nodes without in-edges have one and the
    same rank, so what they pass on is summed once, as a weight per destination.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_degree = edges.groupBy("src").agg(F.count("*").alias("out"))
    weighted = durable(
        edges.select("src", "dst").join(out_degree, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
        .repartition(parts, "src"),
        keep_partitioning=True,
    )
    targets = edges.select(F.col("dst").alias("src")).distinct()
    moving = durable(weighted.join(targets.repartition(parts, "src"), "src", "left_semi"), keep_partitioning=True)
    fixed = weighted.join(targets, "src", "left_anti").groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("fixed"))
    ranks = durable(
        nodes.join(out_degree.withColumnRenamed("src", "id"), "id", "left").join(fixed, "id", "left")
        .select("id", (F.coalesce("out", F.lit(0)) == 0).alias("sink"), F.coalesce("fixed", F.lit(0.0)).alias("fixed"), F.lit(1.0 / n_nodes).alias("rank"))
        .repartition(parts, "id"),
        keep_partitioning=True,
    )
    dangling = ranks.where("sink").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    without_citations = 1.0 / n_nodes  # the rank of every node without in-edges
    state = RoundState()
    while True:  # every round shrinks the error by the damping factor
        flow = (
            moving.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1 - damping) / n_nodes + damping * dangling / n_nodes
        inflow = F.coalesce("inflow", F.lit(0.0)) + F.col("fixed") * without_citations
        updated = state.keep(
            ranks.join(flow, ranks["id"] == flow["dst"], "left").select(
                "id", "sink", "fixed",
                (F.lit(base) + F.lit(damping) * inflow).alias("rank"),
                F.col("rank").alias("previous"),
            ),
            keep_partitioning=True,
        )
        # One pass gives both the convergence test and the next round's
        # rank held by nodes without out-edges.
        change, dangling = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("previous"))),
            F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.select("id", "sink", "fixed", "rank")
        without_citations = base
        if change < tolerance:
            return ranks.select("id", "rank")


def undirected_edges(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and both directions of every distinct non-self edge of (author, collaborator) pairs."""
    usable = pairs.where(
        F.col("author").isNotNull() & F.col("collaborator").isNotNull()
        & (F.col("author") != "") & (F.col("collaborator") != "")
    ).select(F.col("author").alias("u"), F.col("collaborator").alias("v"))
    nodes = usable.select(F.col("u").alias("name")).unionByName(usable.select(F.col("v").alias("name"))).distinct()
    links = usable.where(F.col("u") != F.col("v"))
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    return nodes, both


def index_names(nodes: DataFrame) -> DataFrame:
    """(name, nid): a 64-bit id per name, increasing in name order.

    A global sort range-partitions the names, so ids taken per partition in
    partition order keep the names' order; the table is checkpointed so the
    ids never change once handed out.
    """
    return durable(nodes.select("name").orderBy("name").withColumn("nid", F.monotonically_increasing_id()))


def to_ids(edges: DataFrame, index: DataFrame) -> DataFrame:
    """The edges (u, v) with ids from `index` in place of names."""
    by_u = index.select(F.col("name").alias("u"), F.col("nid").alias("a"))
    by_v = index.select(F.col("name").alias("v"), F.col("nid").alias("b"))
    return edges.join(by_u, "u").join(by_v, "v").select(F.col("a").alias("u"), F.col("b").alias("v"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each node's component, for every node on an edge (a, b).

    Alternates two steps that hang nodes on smaller ones (large-star and
    small-star, Kiveris et al. 2014) until every component is one star.  Each
    step roughly squares how far a label has travelled, so a long chain takes
    about the logarithm of its length in rounds.  A node with very many
    neighbours is never gathered: minima are combined before they are moved,
    and joined back to its edges.
    """
    edges = durable(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours of every node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = durable(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        # Every node and its smaller neighbours move to the smallest of these.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = durable(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        # Stars: every node has one edge, and no centre hangs on another node.
        several = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
        hanging = edges.select(F.col("b").alias("a")).join(edges.select("a"), "a", "left_semi")
        if several.unionByName(hanging).isEmpty():
            centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(name, component): the smallest name of each node's connected component.

    Names are replaced by order-preserving integer ids first, so every round
    joins and shuffles longs rather than strings.
    """
    index = index_names(nodes)
    labels = component_labels(to_ids(edges, index).select(F.col("u").alias("a"), F.col("v").alias("b")))
    heads = index.select(F.col("nid").alias("component"), F.col("name").alias("head"))
    return (
        index.join(labels, index["nid"] == labels["node"], "left")
        .join(heads, "component", "left")
        .select("name", F.coalesce("head", "name").alias("component"))
    )


def bfs_hops(source: DataFrame, edges: DataFrame) -> DataFrame:
    """(name, hops) for every name reachable from the one-row `source` (column name).

    Round k expands the names first reached in round k - 1; the frontier is
    read back from the one table of reached names, so only that table is
    carried between rounds.
    """
    edges = durable(edges)
    reached = durable(source.select("name", F.lit(0).alias("hops")))
    state = RoundState()
    for hop in count(1):
        frontier = reached.where(F.col("hops") == hop - 1).select(F.col("name").alias("u"))
        step = (
            edges.join(frontier, "u")
            .select(F.col("v").alias("name"))
            .distinct()
            .join(reached.select("name"), "name", "left_anti")
            .withColumn("hops", F.lit(hop))
        )
        reached = state.keep(reached.unionByName(step))
        grown = reached.where(F.col("hops") == hop).count()
        if grown == 0:
            return reached


# Reach sets up to this many ids are kept exactly; larger ones as a
# HyperLogLog sketch of 2^12 registers (about 1.6% relative error).
REACH_EXACT_LIMIT = 128
REACH_HLL_LG_K = 12


def _merge_ids(lists: Column, overflow: Column, limit: int) -> Column:
    """Distinct union of id lists; null when an input had already overflowed
    (`overflow`) or the union outgrows `limit`."""
    merged = F.array_distinct(F.flatten(lists))
    return F.when(overflow, F.lit(None)).when(F.size(merged) <= limit, merged)


def reach_estimates(recids: DataFrame, edges: DataFrame, exact_limit: int = REACH_EXACT_LIMIT,
                    lg_k: int = REACH_HLL_LG_K) -> DataFrame:
    """(recid, reach): distinct ids reachable from each record.

    reach(r) is the union over r's references c of {c} and reach(c).  Each
    node carries its reachable ids exactly while there are at most
    `exact_limit` of them (null once they outgrow it), and always a
    HyperLogLog sketch.  A round only re-sends what changed in the previous
    round, so the work shrinks as the sets settle.  Small reaches are
    therefore exact, with the record itself removed when it lies on a
    cycle; large ones are sketch estimates, where the record itself counts
    for at most one part in `exact_limit`.
    """
    edges = durable(edges.select("src", "dst"))
    direct = edges.groupBy("src").agg(
        _merge_ids(F.collect_list(F.array("dst")), F.lit(False), exact_limit).alias("ids"),
        F.hll_sketch_agg("dst", lg_k).alias("sk"),
    )
    state = durable(direct.select(
        F.col("src").alias("id"), "ids", "sk",
        F.lit(None).cast("binary").alias("before"), F.lit(None).cast("array<bigint>").alias("before_ids"),
        F.lit(True).alias("moved"),
    ))
    rounds = RoundState()
    while True:
        changed = state.where("moved").select(F.col("id").alias("dst"), F.col("ids").alias("cids"), F.col("sk").alias("csk"))
        inflow = (
            edges.join(changed, "dst")
            .groupBy("src")
            .agg(
                F.collect_list("cids").alias("lists"),
                F.max(F.col("cids").isNull()).alias("overflow"),
                F.hll_union_agg("csk").alias("add"),
            )
        )
        joined = state.join(inflow, state["id"] == inflow["src"], "left")
        ids = F.when(F.col("add").isNull(), F.col("ids")).otherwise(
            _merge_ids(F.concat(F.array(F.coalesce("ids", F.array().cast("array<bigint>"))), F.col("lists")),
                       F.col("ids").isNull() | F.col("overflow"), exact_limit)
        )
        sk = F.when(F.col("add").isNull(), F.col("sk")).otherwise(F.hll_union("sk", "add"))
        merged = joined.select("id", ids.alias("ids"), sk.alias("sk"), F.col("sk").alias("before"),
                               F.col("ids").alias("before_ids"))
        merged = merged.withColumn(
            "moved", (F.col("sk") != F.col("before")) | ~F.col("ids").eqNullSafe(F.col("before_ids"))
        )
        state = rounds.keep(merged)
        moved = state.where("moved").count()
        if moved == 0:
            break
    reach = F.when(F.col("sk").isNull(), F.lit(0)).when(
        F.col("ids").isNotNull(), F.size(F.array_remove("ids", F.col("id")))
    ).otherwise(F.round(F.hll_sketch_estimate("sk")))
    return (
        recids.select(F.col("recid").alias("id")).distinct()
        .join(state, "id", "left")
        .select(F.col("id").alias("recid"), reach.cast("long").alias("reach"))
    )
