"""Graph analysis of the pipe network: nodes are pipe endpoints, and edges run from upstream to downstream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.functions.assets import valid_length_or_zero
from drainfeed.operators import graph
from drainfeed.operators.inspections import with_inspected_flag
from drainfeed.operators.keyed import join_aggregate
from drainfeed.operators.upstream import MAX_BLOCK_ROWS, compute_upstream_totals
from drainfeed.sources.folders import frees_scratch, materialize
from drainfeed.sources.tables import Source, Tables


def _get_pipe_edges(tables: Tables) -> DataFrame:
    """Return a directed edge for each pipe whose endpoints are both known."""
    pipes_df = tables["drain_pipes"].filter("usfacilityid <> '' AND dsfacilityid <> ''")
    return pipes_df.selectExpr(
        "pipeoi", "usfacilityid AS src", "dsfacilityid AS dst", "length_fl"
    )


@frees_scratch
def pipe_network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each node's connected component and its size. Small components suggest missing or wrong endpoints."""
    edges_df = _get_pipe_edges(Tables(spark, source))
    nodes_df = graph.connected_components(edges_df)
    out_degrees_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("pipes")
    )
    components_df = (
        nodes_df.join(out_degrees_df, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("component_id"),
            F.count("*").alias("node_count"),
            F.sum("pipes").alias("pipe_count"),
        )
    )
    # Once materialized, the components have a known size, so Spark can broadcast them and avoid a heavily skewed shuffle.
    joined_df = nodes_df.join(materialize(components_df), "component")
    return joined_df.selectExpr(
        "node AS node_id", "component_id", "node_count", "pipe_count"
    )


@frees_scratch
def pipe_outfall_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Return each node's nearest outfall by hop count, or null if no outfall is reachable."""
    nearest_sinks_df = graph.find_nearest_sinks(_get_pipe_edges(Tables(spark, source)))
    return nearest_sinks_df.selectExpr(
        "node AS node_id", "sink AS outfall_id", "CAST(hops AS int) AS hops"
    )


@frees_scratch
def pipe_flow_loops(spark: SparkSession, source: Source) -> DataFrame:
    """Find pipes whose recorded endpoints form a directed cycle, each with its loop id and node count."""
    edges_df = _get_pipe_edges(Tables(spark, source))
    cycle_nodes_df = graph.find_cycle_members(edges_df)
    cycles_df = cycle_nodes_df.groupBy("loop").agg(
        F.min("node").alias("loop_id"), F.count("*").alias("loop_nodes")
    )
    cycle_edges_df = (
        edges_df.join(cycle_nodes_df.toDF("src", "loop"), "src", "left")
        .join(cycle_nodes_df.toDF("dst", "dst_loop"), "dst", "left")
        .filter("loop = dst_loop OR src = dst")
    )
    return join_aggregate(cycle_edges_df, cycles_df, ["loop"]).selectExpr(
        "pipeoi",
        "src AS usfacilityid",
        "dst AS dsfacilityid",
        "coalesce(loop_id, src) AS loop_id",
        "coalesce(loop_nodes, 1) AS loop_nodes",
    )


@frees_scratch
def pipe_upstream_coverage(
    spark: SparkSession, source: Source, max_block_rows: int = MAX_BLOCK_ROWS
) -> DataFrame:
    """Compute the count and total length of each node's upstream pipes, and how many were never inspected.

    The job fails if flows diverge without rejoining across a subgraph of more than `max_block_rows` nodes and pipes.
    """
    tables = Tables(spark, source)
    edges_df = _get_pipe_edges(tables)
    flagged_edges_df = with_inspected_flag(
        edges_df, tables["facilities"], tables["work_history"]
    )
    endpoints_df = flagged_edges_df.withColumn(
        "length", valid_length_or_zero(F.col("length_fl"))
    ).selectExpr(
        "stack(2, dst, 1, length, int(NOT inspected), src, 0, 0D, 0) AS (node, pipes, length, uninspected)"
    )
    incoming_totals_df = endpoints_df.groupBy("node").agg(
        F.sum("pipes").alias("upstream_pipes"),
        F.sum("length").alias("upstream_length"),
        F.sum("uninspected").alias("uninspected_pipes"),
    )
    return compute_upstream_totals(
        edges_df, incoming_totals_df, max_block_rows=max_block_rows
    ).withColumnRenamed("node", "node_id")
