"""Graph analytics over the airport route network.

Nodes are airport codes appearing as ORIGIN or DEST of corrected flights; edges are routes,
aggregated from flights first (one partial count per route and task), so every iteration below
works on the route table, never on flights. Iterations are DataFrame joins and aggregates; the
lineage is cut by checkpoints to the shared working folder, so a lost executor recomputes at
most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import time_correct_flights
from tarmac.sources.tables import BROADCAST_ROW_LIMIT, shared_dir, durable

# Iterations between checkpoints of an iterative computation.
CHECKPOINT_EVERY = 8


def route_counts(flights: DataFrame) -> DataFrame:
    """``src, dst, w``: flights per directed route between non-null codes."""
    return (flights.filter(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
            .groupBy(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"))
            .agg(F.count("*").alias("w")))


def _nodes(routes: DataFrame) -> DataFrame:
    return (routes.select(F.col("src").alias("airport"))
            .union(routes.select(F.col("dst").alias("airport"))).distinct())


def connected_components(routes: DataFrame) -> DataFrame:
    """``airport, component, size``: each node labelled by the least code connected to it by an
    undirected path. Labels propagate to neighbours until none changes (as many rounds as the
    longest shortest path)."""
    edges = (routes.select("src", "dst")
             .union(routes.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .distinct().transform(durable))
    labels = _nodes(routes).withColumn("label", F.col("airport")).transform(durable)
    while True:
        proposed = (edges.join(labels.withColumnRenamed("airport", "src"), "src")
                    .groupBy(F.col("dst").alias("airport")).agg(F.min("label").alias("offer")))
        updated = (labels.join(proposed, "airport", "left")
                   .select("airport", F.least("label", F.coalesce("offer", "label"))
                           .alias("label"), (F.col("offer") < F.col("label")).alias("moved"))
                   .transform(durable))
        if not updated.filter("moved").limit(1).count():
            labels = updated.drop("moved")
            break
        labels = updated.drop("moved")
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("airport", F.col("label").alias("component"),
                                              "size")


def pagerank(routes: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
             max_iterations: int = 1000) -> DataFrame:
    """``airport, rank``: the PageRank fixed point on routes weighted by flight counts, with the
    rank of nodes without outgoing routes spread evenly over all nodes.

    With uniform teleport and uniform spreading of dangling rank, every node receives the same
    constant besides the flow along routes, so the ranks are proportional to the solution of
    ``y = 1 + damping * flow(y)``. Iterating that needs no global total per step (no scalar is
    joined onto every node); the ranks are ``y`` divided by its sum, taken once at the end."""
    nodes = _nodes(routes).transform(durable)
    n = nodes.count()
    out = routes.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Edges are hash-partitioned by destination once, so each step's sum by destination needs
    # no shuffle; the rank vector (one row per airport) is what moves, by broadcast when small.
    # A zero-weight self edge per node makes every node appear in each step's sum, so a step is
    # one join and one aggregate, with no join against the node table.
    edges = (routes.join(out, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .unionByName(nodes.select(F.col("airport").alias("src"),
                                       F.col("airport").alias("dst"), F.lit(0.0).alias("p")))
             .repartition("dst").transform(durable))
    y = nodes.withColumn("y", F.lit(1.0)).transform(durable)

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= BROADCAST_ROW_LIMIT else df
    # Each step refers to the previous ranks once, so the plan grows linearly between
    # checkpoints; convergence compares two consecutive checkpoints.
    checked = y
    for i in range(1, max_iterations + 1):
        y = (edges.join(small(y.withColumnRenamed("airport", "src")), "src")
             .groupBy(F.col("dst").alias("airport"))
             .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("p") * F.col("y"))).alias("y")))
        if i % CHECKPOINT_EVERY == 0:
            y = y.transform(durable)
            change = (y.join(checked.withColumnRenamed("y", "old"), "airport")
                      .agg(F.max(F.abs(F.col("y") - F.col("old")) / F.col("y"))).first()[0])
            checked = y
            if change is None or change < tolerance:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} steps")
    y = y.transform(durable)
    total = y.agg(F.sum("y")).first()[0]
    return y.select("airport", (F.col("y") / F.lit(total)).alias("rank"))


def shortest_hops(routes: DataFrame, hub: str) -> DataFrame:
    """``airport, hops``: the fewest directed routes from ``hub`` to each reachable airport
    (breadth-first: one join per hop)."""
    edges = routes.select("src", "dst").distinct().transform(durable)
    spark = routes.sparkSession
    reached = spark.createDataFrame([(hub, 0)], "airport string, hops int").transform(durable)
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = (edges.join(frontier.select(F.col("airport").alias("src")), "src")
                .select(F.col("dst").alias("airport")).distinct()
                .join(reached, "airport", "left_anti")
                .withColumn("hops", F.lit(hops)).transform(durable))
        if not step.limit(1).count():
            return reached
        reached = reached.unionByName(step).transform(durable)
        frontier = step


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected route network, labelled by least airport code."""
    shared_dir(spark)
    return connected_components(route_counts(time_correct_flights(spark, folder)).transform(durable))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of airports on the route network weighted by flight counts."""
    shared_dir(spark)
    return pagerank(route_counts(time_correct_flights(spark, folder)).transform(durable))


def busiest_origin(routes: DataFrame) -> str | None:
    """The origin code with the most flights, ties to the least code."""
    top = (routes.groupBy("src").agg(F.sum("w").alias("flights"))
           .orderBy(F.col("flights").desc(), F.col("src").asc()).first())
    return None if top is None else top["src"]


def min_hops_from_hub(spark: SparkSession, folder: str, hub: str | None = None) -> DataFrame:
    """Fewest flights needed to reach each airport from ``hub`` (by default the busiest origin,
    ties to the least code)."""
    shared_dir(spark)
    routes = route_counts(time_correct_flights(spark, folder)).transform(durable)
    hub = busiest_origin(routes) if hub is None else hub
    if hub is None:
        return spark.createDataFrame([], "airport string, hops int")
    return shortest_hops(routes, hub)
