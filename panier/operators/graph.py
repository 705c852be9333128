"""Iterative graph operators: upward walks in a hierarchy and connected components.

Both run as a short driver loop of DataFrame joins; each iteration's frontier
is checkpointed to the session's shared checkpoint folder so the lineage
stays one step long and a lost executor only recomputes that step. The
number of iterations is the depth of the hierarchy, or the diameter of the
component graph, not the size of the data. Labels of components are joined with
themselves at each round, so they are kept in Parquet files there instead: a
checkpoint passes on its plan's estimated size, which each such join squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panier.session import materialize, scratch_dir


def walk_up(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> tuple[DataFrame, DataFrame]:
    """Walk each node's parent links up to the top.

    ``nodes`` has one row per node with its parent id (NULL at a root). A
    parent id that is not a node ends the walk, as does meeting a node a
    second time (a cycle). Returns ``(chain, summary)``: ``chain`` has one row
    per node and ancestor reached, ``(id, ancestor_id, steps)`` with the node
    itself at step 0; ``summary`` has per node ``(id, depth, root_id, cycle)``
    where ``depth`` is the number of steps walked and ``root_id`` the last
    node reached.
    """
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    known = base.select(F.col("id").alias("parent"))
    links = base.join(known, "parent", "left_semi").select(F.col("id").alias("cur"), F.col("parent").alias("nxt"))

    frontier = materialize(base.select("id", F.col("id").alias("cur"), F.lit(0).alias("steps"),
                                F.array(F.col("id")).alias("seen")))
    chain = [frontier.select("id", F.col("cur").alias("ancestor_id"), "steps")]
    cycles = []
    while True:
        step = frontier.join(links, "cur", "inner").select(
            "id", F.col("nxt").alias("cur"), (F.col("steps") + 1).alias("steps"), "seen",
            F.array_contains("seen", F.col("nxt")).alias("repeat"))
        step = materialize(step)
        cycles.append(step.where("repeat").select("id"))
        frontier = step.where(~F.col("repeat")).select("id", "cur", "steps", F.array_append("seen", F.col("cur"))
                                                       .alias("seen"))
        if frontier.isEmpty():
            break
        chain.append(frontier.select("id", F.col("cur").alias("ancestor_id"), "steps"))

    all_chain = chain[0]
    for part in chain[1:]:
        all_chain = all_chain.unionByName(part)
    cyc = cycles[0]
    for part in cycles[1:]:
        cyc = cyc.unionByName(part)
    cyc = cyc.distinct().withColumn("cycle", F.lit(True))
    summary = (all_chain.groupBy("id").agg(F.max("steps").alias("depth"),
                                           F.max_by("ancestor_id", "steps").alias("root_id"))
               .join(cyc, "id", "left").withColumn("cycle", F.coalesce("cycle", F.lit(False))))
    return all_chain, summary


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of the connected component of every node.

    ``edges`` has columns ``(src, dst)``; ``nodes`` a column ``id``. The labels
    start at the node's own id and take, at each round, the smallest label of
    any neighbour; after each round a pointer-jumping step replaces a label by
    the label of the node it names, which halves long chains. The loop stops
    when no label changes. Edges are expected to be sparse (stars, not all
    pairs of a group).
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = materialize(und.where(F.col("src") != F.col("dst")).distinct())
    spark = und.sparkSession
    folders = [scratch_dir(spark, "component_labels") for _ in range(2)]

    def keep(df: DataFrame) -> DataFrame:
        """Write this round's labels over those of the round before the last."""
        folders.reverse()
        df.write.mode("overwrite").parquet(folders[0])
        return spark.read.parquet(folders[0])

    labels = keep(nodes.select("id", F.col("id").alias("label")))
    while True:
        nb = (und.join(labels.withColumnRenamed("id", "dst").withColumnRenamed("label", "nl"), "dst")
              .groupBy(F.col("src").alias("id")).agg(F.min("nl").alias("nl")))
        prop = labels.join(nb, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label"))
        jump = (prop.alias("a").join(prop.alias("b"), F.col("a.label") == F.col("b.id"), "left")
                .select(F.col("a.id").alias("id"), F.col("a.old").alias("old"),
                        F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new = keep(jump.select("id", "label", (F.col("label") != F.col("old")).alias("changed")))
        labels = new.select("id", "label")
        if new.where("changed").isEmpty():
            break
    return labels
