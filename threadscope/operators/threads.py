"""Reply trees: thread roots, depths, subtree sizes and reply pairs.

A comment's parent is the comment named by its ``parent_id``; a comment whose
``parent_id`` equals its ``link_id`` hangs directly under the thread and has
depth 0.  Chains can be hundreds deep and the data may hold loops or point to
parents that were never crawled.

Both tree walks use *pointer doubling*: every node keeps a pointer to an
ancestor and the distance to it, and each round replaces the pointer by the
ancestor's own pointer, doubling the distance covered.  A chain of length
``d`` is resolved in about ``log2(d)`` rounds instead of ``d`` rounds of a
level-by-level walk.  Each round is computed once (persisted) and saved with a
reliable ``checkpoint()`` in the shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be re-read rather than recomputed.

The join of a round is keyed by the ancestor pointer.  Many nodes may point to
the same ancestor (a popular comment, a long thread); that side is the
probe side and adaptive execution splits its skewed partitions, while the
build side holds one row per node.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.operators.grouping import require_columns
from threadscope.operators.ranking import top_overall
from threadscope.session import fresh_output_dir

NODE_FIELDS = ("parent_id", "link_id", "subreddit", "author", "created_utc")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a table in the shared checkpoint folder.

    Its size is then known, so Spark broadcasts it in joins once a round is small."""
    path = fresh_output_dir(df.sparkSession, "thread_rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def thread_nodes(comments: DataFrame) -> DataFrame:
    """One row per distinct non-null ``name`` with its parent, thread,
    subreddit, author and time.  Rows sharing a name are expected to agree;
    where they do not, the least value of each field is taken."""
    require_columns(comments, "name", *NODE_FIELDS)
    return (comments.filter(F.col("name").isNotNull())
            .groupBy("name")
            .agg(*[F.min(c).alias(c) for c in NODE_FIELDS]))


# A node's name; a node or missing name ``steps`` above it; its place, if known.
CHAIN = ["name", "next", "steps", "root", "depth"]


def follow_once(links: DataFrame, targets: DataFrame) -> DataFrame:
    """``links`` moved on from their ``next`` to where ``targets`` say that it leads,
    with ``found`` telling which ones have a target.  Others stay as they are."""
    t = targets.select(F.col("name").alias("next"), F.struct(*CHAIN[1:]).alias("t"))
    found = F.col("t").isNotNull()
    return links.join(t, "next", "left").select(
        "name",
        F.when(found, F.col("t.next")).otherwise(F.col("next")).alias("next"),
        (F.col("steps") + F.coalesce("t.steps", F.lit(0))).alias("steps"),
        F.coalesce("root", "t.root").alias("root"),
        F.coalesce("depth", F.col("steps") + F.col("t.depth")).alias("depth"),
        *[c for c in links.columns if c not in CHAIN],
        found.alias("found"))


def follow_chains(links: DataFrame) -> DataFrame:
    """Where the chain of every node leads.

    ``links`` has the columns ``CHAIN``, one row per name, and any others.  Nodes
    whose chain reaches a known place get their ``root`` and ``depth``.  For others
    ``next`` becomes the missing name at the end of their chain, ``steps`` away, or
    NULL if the chain ends without one or loops.

    Nodes that no other points to wait until the end; they are most nodes.  Among the
    rest, each round joins the open nodes with those that the round before finished,
    then with one another, which doubles their steps.  So a finished node takes part
    in one round only, and ``log2(depth)`` rounds suffice.
    """
    pointed_at = links.select(F.col("next").alias("name")).filter("name is not null").distinct()
    flagged = cut_lineage(pointed_at.withColumn("inner", F.lit(True)).join(links.withColumn("node", F.lit(True)), "name", "full"))
    columns = links.columns
    inner, leaves = flagged.filter("inner and node").select(*columns), flagged.filter("inner is null").select(*columns)
    # A missing name counts as a node whose chain ends at itself.
    missing = flagged.filter("node is null").select("name", F.col("name").alias("next"), F.lit(0).cast("bigint").alias("steps"),
                                                    "root", "depth")
    waits = F.col("depth").isNull() & F.col("next").isNotNull()
    finished = [inner.filter(~waits)]
    fresh, pending = finished[0].select(*CHAIN).unionByName(missing), inner.filter(waits)
    while True:
        met = cut_lineage(follow_once(pending, fresh))
        done = met.filter("found").select(*columns)
        if done.isEmpty():
            break  # chains have no gaps, so only loops are left, if anything
        finished.append(done)
        fresh = done.select(*CHAIN)
        # A node whose target has just finished stays and finds that out in the next round.
        others = met.filter("not found").select(*columns)
        pending = follow_once(others, others.select(*CHAIN)).select(*columns)
    loops = met.select(*columns).withColumn("next", F.lit(None).cast("string"))
    placed = reduce(DataFrame.unionByName, finished, loops)
    hung = follow_once(leaves.filter(waits), placed).select(*columns)
    return reduce(DataFrame.unionByName, [placed, leaves.filter(~waits), hung])


def reply_links(nodes: DataFrame) -> DataFrame:
    """Every node as the start of a chain to its parent; top-level comments are placed."""
    top = F.col("parent_id") == F.col("link_id")
    return nodes.select(
        "name",
        F.when(top, F.lit(None)).otherwise(F.col("parent_id")).alias("next"),
        F.lit(1).cast("bigint").alias("steps"),
        F.when(top, F.col("name")).alias("root"),
        F.when(top, F.lit(0)).cast("bigint").alias("depth"),
        "link_id")


def thread_positions(nodes: DataFrame) -> DataFrame:
    """``(name, link_id, root, depth)`` for every node.

    ``depth`` is 0 when ``parent_id = link_id``, else the parent's depth plus
    one; ``root`` is the depth-0 ancestor.  Both are NULL when the chain of
    parents reaches a missing parent or loops.
    """
    return follow_chains(reply_links(nodes)).select("name", "link_id", "root", "depth")


def positioned_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes with their ``root`` and ``depth`` columns added."""
    pos = thread_positions(nodes).select("name", "root", "depth")
    return nodes.join(pos, "name")


def subtree_sizes(positioned: DataFrame) -> DataFrame:
    """``(name, depth, subtree_size)`` for nodes with a depth: one plus the
    number of nodes whose chain of parents passes through the node.

    Pointer doubling again: ``D_k(v)`` counts descendants at distance 1 to
    ``2^k``; with ``p_k(w)`` the ancestor of ``w`` at distance ``2^k``,
    ``D_{k+1}(v) = D_k(v) + sum(D_k(w) for w with p_k(w) = v)``.  Each round
    is one aggregation by ancestor (partial in every task) and one join, and
    ``ceil(log2(max depth))`` rounds suffice.
    """
    valid = positioned.filter(F.col("depth").isNotNull())
    parent = F.when(F.col("depth") > 0, F.col("parent_id"))
    state = valid.select("name", "depth", parent.alias("jump"))
    children = (state.filter(F.col("jump").isNotNull())
                .groupBy(F.col("jump").alias("name")).agg(F.count(F.lit(1)).alias("c")))
    state = cut_lineage(state.join(children, "name", "left")
                 .select("name", "depth", "jump", F.coalesce("c", F.lit(0)).alias("desc")))
    deepest = state.agg(F.max("depth")).first()[0] or 0
    # After round k every node counts its descendants up to distance 2^(k+1).
    for _ in range(max(0, math.ceil(math.log2(deepest)) if deepest > 1 else 0)):
        gained = (state.filter(F.col("jump").isNotNull())
                  .groupBy(F.col("jump").alias("name"))
                  .agg(F.sum("desc").alias("gain")))
        nxt = state.select(F.col("name").alias("jump"), F.col("jump").alias("next_jump"))
        summed = state.join(gained, "name", "left").select(
            "name", "depth", "jump", (F.col("desc") + F.coalesce("gain", F.lit(0))).alias("desc"))
        # Nodes whose jumps have passed the top share the pointer NULL; they skip the join.
        moved = (summed.filter("jump is not null").join(nxt, "jump", "left")
                 .select("name", "depth", F.col("next_jump").alias("jump"), "desc"))
        width = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        state = cut_lineage(summed.filter("jump is null").unionByName(moved).coalesce(width))
    return state.select("name", "depth", (F.col("desc") + 1).cast("bigint").alias("subtree_size"))


def comments_per_root(positioned: DataFrame) -> DataFrame:
    """``(grp, n_roots, avg_comments_per_root)``: mean tree size per root,
    grouped by the root's subreddit."""
    sizes = (positioned.filter(F.col("root").isNotNull())
             .groupBy("root").agg(F.count(F.lit(1)).alias("size")))
    roots = positioned.filter(F.col("depth") == 0).select(
        F.col("name").alias("root"), F.col("subreddit").alias("grp"))
    per_root = roots.filter(F.col("grp").isNotNull()).join(sizes, "root")
    return per_root.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_roots"),
        F.avg(F.col("size").cast("double")).alias("avg_comments_per_root"))


def score_by_depth(comments: DataFrame, positions: DataFrame) -> DataFrame:
    """``(grp, depth, n, avg_score)`` over comment rows with a known depth,
    once under 'ALL' and once under the row's subreddit."""
    rows = (comments.filter(F.col("name").isNotNull() & F.col("score").isNotNull())
            .select("name", "subreddit", "score")
            .join(positions.filter(F.col("depth").isNotNull()).select("name", "depth"), "name"))
    grouped = rows.select(
        F.explode(F.array_compact(F.array(F.lit("ALL"), F.col("subreddit")))).alias("grp"),
        "depth", "score")
    return grouped.groupBy("grp", "depth").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("double")).alias("avg_score"))


def max_depth(positioned: DataFrame) -> DataFrame:
    """``(grp, n_nodes, n_threads, max_depth)`` per subreddit."""
    kept = positioned.filter(F.col("depth").isNotNull() & F.col("subreddit").isNotNull())
    return kept.groupBy(F.col("subreddit").alias("grp")).agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.countDistinct("link_id").cast("bigint").alias("n_threads"),
        F.max("depth").alias("max_depth"))


def replies(nodes: DataFrame) -> DataFrame:
    """Nodes that reply to another node, with that node's author and time."""
    parents = nodes.select(F.col("name").alias("parent_id"),
                           F.col("author").alias("parent_author"),
                           F.col("created_utc").alias("parent_created"))
    return nodes.filter(F.col("parent_id").isNotNull()).join(parents, "parent_id")


def reply_latency(nodes: DataFrame) -> DataFrame:
    """``(grp, n_replies, avg_latency, max_latency)``: seconds from a comment
    to each direct reply, per subreddit of the reply."""
    pairs = (replies(nodes)
             .filter(F.col("parent_id").startswith("t1_")
                     & F.col("created_utc").isNotNull() & F.col("parent_created").isNotNull()
                     & F.col("subreddit").isNotNull())
             .select(F.col("subreddit").alias("grp"),
                     (F.col("created_utc") - F.col("parent_created")).alias("latency")))
    return pairs.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.avg(F.col("latency").cast("double")).alias("avg_latency"),
        F.max("latency").alias("max_latency"))


def top_reply_pairs(nodes: DataFrame, k: int = 20) -> DataFrame:
    """``(replier, parent_author, n, rnk)``: the ``k`` author pairs with the
    most direct replies."""
    pairs = (replies(nodes)
             .filter(F.col("author").isNotNull() & F.col("parent_author").isNotNull())
             .groupBy(F.col("author").alias("replier"), "parent_author")
             .agg(F.count(F.lit(1)).alias("n")))
    ranked = top_overall(pairs, k, [F.col("n").desc(), F.col("replier").asc(),
                                    F.col("parent_author").asc()])
    return ranked.select("replier", "parent_author", "n", "rnk")
