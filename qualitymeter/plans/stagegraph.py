"""Stage dependency graphs from job starts: depth and weighted critical path.

Each JobStart lists its stages with their parent stages. Longest paths in these
graphs are found by extending all paths by one edge a round, so the number of rounds is
the graph's height. Each round joins only the nodes that longer paths still reach, and
is written as a table of its own: a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.plans.eventmetrics import EVENT_LINES, stage_metrics
from qualitymeter.session import reusable, work_path
from qualitymeter.sources.eventlog import job_starts
from qualitymeter.sources.eventlog import read_event_lines
from qualitymeter.tables import table_path


def longest_paths(nodes: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Per node: the greatest total weight of a path ending at it (itself included).

    ``nodes``: keys..., node, weight. ``edges``: keys..., src, dst, both nodes
    of the same graph (keys). Round ``r`` holds the nodes at which a path of ``r`` edges
    ends, with the heaviest such path. A graph in which that goes on for more rounds
    than it has nodes has a cycle, which raises an error.
    """
    spark = nodes.sparkSession
    # Materialise the graph once so rounds do not re-derive it from the log.
    weights = reusable(nodes.select(*keys, "node", "weight"))
    edges = reusable(edges.select(*keys, "src", "dst"))
    largest = weights.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    rounds = work_path(spark, "longest-paths")
    ends = weights.select(*keys, "node", F.col("weight").alias("dist"))
    for step in range(largest + 1):
        ends.write.parquet(f"{rounds}/step={step}")
        written = spark.read.schema(ends.schema).parquet(f"{rounds}/step={step}")
        if written.isEmpty():
            return spark.read.parquet(rounds).groupBy(*keys, "node").agg(F.max("dist").alias("dist"))
        ends = (written.withColumnRenamed("node", "src").join(edges, [*keys, "src"])
                .groupBy(*keys, F.col("dst").alias("node")).agg(F.max("dist").alias("_via"))
                .join(weights, [*keys, "node"])
                .select(*keys, "node", (F.col("_via") + F.col("weight")).alias("dist")))
    raise RuntimeError("stage graph has a cycle: its paths do not end")


def _listed(lines: DataFrame) -> DataFrame:
    """(appId, jobId, stageId, parents) for every stage a JobStart lists."""
    return (job_starts(lines)
            .select("appId", "jobId", F.explode("stageInfos").alias("s"))
            .select("appId", "jobId", F.col("s.`Stage ID`").alias("stageId"),
                    F.col("s.`Parent IDs`").alias("parents"))
            .where(F.col("stageId").isNotNull()))


def stage_dependency_depth(lines: DataFrame) -> DataFrame:
    """Depth of every stage in its application's stage graph (0 for no parent)."""
    listed = _listed(lines)
    nodes = (listed.select("appId", F.col("stageId").alias("node")).distinct()
             .withColumn("weight", F.lit(1).cast("long")))
    raw_edges = (listed.select("appId", F.explode("parents").alias("src"),
                               F.col("stageId").alias("dst")).distinct())
    edges = raw_edges.join(nodes.select("appId", F.col("node").alias("src")), ["appId", "src"])
    dist = longest_paths(nodes, edges, ["appId"])
    return dist.select("appId", F.col("node").cast("int").alias("stageId"),
                       (F.col("dist") - 1).cast("int").alias("depth"))


def stage_critical_path(lines: DataFrame) -> DataFrame:
    """Per job: the longest chain of its stages, weighted by stage duration.

    A stage's weight is the duration of its highest completed attempt, 0 when
    it never completed. Every job start has a row; one listing no stages has
    a path of 0 over 0 stages.
    """
    listed = _listed(lines)
    done = stage_metrics(lines)
    weight = (done.groupBy("appId", "stageId")
              .agg(F.max_by("stageDuration", "stageAttemptId").alias("weight")))
    nodes = (listed.select("appId", "jobId", F.col("stageId").alias("node")).distinct()
             .join(weight.withColumnRenamed("stageId", "node"), ["appId", "node"], "left")
             .select("appId", "jobId", "node",
                     F.coalesce(F.col("weight"), F.lit(0)).cast("long").alias("weight")))
    raw_edges = (listed.select("appId", "jobId", F.explode("parents").alias("src"),
                               F.col("stageId").alias("dst")).distinct())
    edges = raw_edges.join(nodes.select("appId", "jobId", F.col("node").alias("src")),
                           ["appId", "jobId", "src"])
    dist = longest_paths(nodes, edges, ["appId", "jobId"])
    per_job = dist.groupBy("appId", "jobId").agg(F.max("dist").alias("criticalPathMs"))
    listed_ids = F.filter(F.transform("stageInfos", lambda s: s["Stage ID"]),
                          lambda i: i.isNotNull())
    counts = job_starts(lines).select(
        "appId", "jobId",
        F.coalesce(F.size(F.array_distinct(listed_ids)), F.lit(0)).cast("int").alias("stages"))
    return (counts.join(per_job, ["appId", "jobId"], "left")
            .select("appId", F.col("jobId").cast("int").alias("jobId"),
                    F.coalesce(F.col("criticalPathMs"), F.lit(0)).cast("long")
                    .alias("criticalPathMs"), "stages"))


def stage_dependency_depth_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_dependency_depth(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))


def stage_critical_path_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_critical_path(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))
