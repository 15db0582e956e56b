"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lookup import materialize_for_join
from tillbook.storage.workspace import measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest id reachable from it.

    `edges` must be materialized and have the vertex id columns `larger` and `smaller`. The smallest
    id of each component is omitted from the result.

    In each iteration, every vertex takes its smallest neighbour as its parent, and each edge is
    rewired to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows, and
    path lengths halve with every iteration until each component is a star graph.
    """
    while True:
        parents = materialize_for_join(edges.groupBy("larger").agg(F.min("smaller")))
        edges_with_parents = edges.join(
            parents.toDF("larger", "parent"), "larger"
        ).join(parents.toDF("smaller", "above"), "smaller", "left")
        rewired_edges = edges_with_parents.selectExpr(
            "IF(parent = smaller, larger, parent) AS one",
            "coalesce(above, smaller) AS other",
            "parent <> smaller OR above IS NOT NULL AS moved",
        )
        distinct_edges = rewired_edges.groupBy(
            F.greatest("one", "other").alias("larger"),
            F.least("one", "other").alias("smaller"),
        ).agg(F.bool_or("moved").alias("moved"))
        materialized_df, metrics = measure(distinct_edges, moved=F.count_if("moved"))
        edges = materialized_df.where("larger <> smaller").drop("moved")
        if not metrics["moved"]:
            return edges.toDF("doc_id", "component_id")
