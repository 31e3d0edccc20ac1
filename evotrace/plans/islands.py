"""Jobs over the console logs of the islands behind the per-population metric files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.functions import columns as C
from evotrace.operators import entries as E
from evotrace.operators import readings as R
from evotrace.sources.tables import ISLAND_LINES, METRIC_LINES, read_lines, table_path

ISLANDS_ROOT = "/data/evo/islands"


def migration_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents that every island sent and received at every tick.

    Sent are those to islands of the same node and of other nodes. Ticks without any migration
    counter give no row.
    """
    near, far, received = (E.metric(name) for name in ("migration", "node_migration", "received_agents"))
    zero = F.lit(0.0)
    lines = read_lines(spark, tables_dir, ISLAND_LINES).where(C.at_depth(ISLANDS_ROOT, 4, r"console\.log"))
    moves = E.accepted(lines, ["origin", "tick", (F.coalesce(near, zero) + F.coalesce(far, zero)).alias("sent"),
                               F.coalesce(received, zero).alias("received")],
                       root=ISLANDS_ROOT, where=F.coalesce(near, far, received).isNotNull())
    flow = moves.groupBy("path", "origin", "tick").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    return flow.select(
        C.segment_below(ISLANDS_ROOT).alias("series"), C.segment_from_end(4).alias("experiment"),
        C.segment_from_end(3).alias("host"), C.segment_from_end(2).alias("node"), "origin", "tick",
        "sent", "received", (F.col("received") - F.col("sent")).alias("net"))


def population_log_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a population's agents_count file and the log of its island disagree.

    Both records are brought to one value per file path and Unix second, the last one written,
    and compared there. Populations of unknown islands have mapped = false.
    """
    files = R.last_per_timestamp(R.readings(
        read_lines(spark, tables_dir, METRIC_LINES), where=F.col("path").endswith("/agents_count"), distinct=False)
        .select("path", "line_no", "timestamp", "value"))
    files = files.where(~F.isnan("value") & (F.abs("value") < float("inf")))
    islands = spark.read.parquet(table_path(tables_dir, "population_islands")).select(
        F.concat("folder", F.lit("/agents_count")).alias("path"), "log_path", "origin").distinct()
    count = E.metric("agents_count")
    logged = R.last_per_timestamp(E.accepted(
        read_lines(spark, tables_dir, ISLAND_LINES),
        ["origin", F.unix_seconds(C.utc_clock(F.col("clock_text"))).alias("timestamp"), count.alias("value")],
        root=ISLANDS_ROOT, distinct=False, where=count.isNotNull())
        .where("timestamp is not null").withColumnRenamed("path", "log_path"), keys=("log_path", "origin"))
    none = F.lit(None).cast("double")
    both = (files.select("path", "timestamp", F.col("value").alias("file"), none.alias("log"), F.lit(False).alias("mapped"))
            .union(logged.join(islands, ["log_path", "origin"]).select("path", "timestamp", none, "value", F.lit(True)))
            .union(islands.select("path", F.lit(None).cast("bigint"), none, none, F.lit(True))))
    seconds = both.groupBy("path", "timestamp").agg(
        F.max("file").alias("file"), F.max("log").alias("log"), F.max("mapped").alias("mapped"))
    difference = F.abs(F.col("file") - F.col("log"))
    return (seconds.groupBy("path").agg(
        F.max("mapped").alias("mapped"), F.count("file").alias("file_seconds"), F.count("log").alias("log_seconds"),
        F.count(difference).alias("shared"), F.count_if(difference > 0).alias("differing"),
        F.max(difference).alias("max_difference")).where("file_seconds > 0"))
