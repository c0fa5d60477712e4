"""Select conversation paths from reply trees.

Paths are found by pointer jumping with self-joins, so a depth of d takes log2(d) passes over ids
and scores, and each pass includes only the trees deep enough to need it. Paths are expanded only
after they have been selected. Message texts are then grouped by path in a single shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nanvl,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarmac.operators.skew import estimate_salt_counts
from tarmac.session import materialize_as_parquet

LAST_TURN = 2**63 - 1


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert linear logs (`conv_id`, integer `turn`, `role`, `text`) to `select_best_paths` input.

    Each turn replies to the previous one, and rows with a null turn come last. Rows with the same
    turn share a message id, so set `keep_duplicates` in `join_path_turns` to retain them all.
    """
    message_id = coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("message_id")
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    return turns.select("conv_id", message_id, "role", "text").withColumns(
        {"parent_id": nullif(previous_id, col("message_id")), "score": lit(0.0)}
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's best root-to-leaf paths, without reading text.

    Paths are ranked by mean message score (descending), then length (descending), then leaf id.
    Each row has `conv_id`, `path_rank` (1-based), `path_score`, `turn` (0-based) and `message_id`.

    A message with a null or missing parent is a root. Messages in a cycle, and their descendants,
    are excluded. Null and NaN scores count as 0. Rows with the same id are deduplicated by highest
    score, then highest parent id; rows with a null id are ignored. Rows with a null `conv_id` form
    one conversation. Empty input produces empty output.

    Args:
        messages: Rows with `conv_id`, `message_id`, `parent_id` and `score`. Ids only need to be
            unique within their conversation.
        paths_per_tree: Number of paths to select per conversation, or None for all.
    """
    if paths_per_tree is not None and paths_per_tree < 1:
        raise ValueError(f"choose at least one path, not {paths_per_tree}")
    nodes = materialize_as_parquet(
        _key_by_node(messages, _parent_link().alias("link"))
        .groupBy("tree", "node")
        .agg(F.max("link").alias("link"))
        .select("tree", "node", "link.*")
    )
    levels = _build_ancestor_levels(nodes)

    rooted_nodes = reduce(DataFrame.unionByName, levels).filter(isnull("above"))
    parents = nodes.select("tree", col("parent").alias("node")).distinct()
    rank_window = Window.partitionBy("tree").orderBy(
        desc("path_score"), desc("steps"), "node"
    )
    ranked_leaves = (
        rooted_nodes.join(parents, ["tree", "node"], "left_anti")
        .withColumn("path_score", col("total") / col("steps"))
        .withColumn("path_rank", row_number().over(rank_window))
    )
    if paths_per_tree is not None:
        # Spark applies this rank limit within each task before the shuffle.
        ranked_leaves = ranked_leaves.filter(col("path_rank") <= paths_per_tree)

    path_cols = ["tree", "path_rank", "path_score"]
    steps = col("steps")
    turns = ranked_leaves.select(*path_cols, "node", (steps - 1).alias("turn"))
    # Skip the last level: none of its ancestor pointers lead to a node on a path.
    for level in reversed(levels[:-1]):
        # Each jump, from longest to shortest, doubles the number of resolved messages per path.
        jumps = level.filter(isnotnull("above")).drop("total")
        current = struct("node", "turn")
        ancestor = struct(
            col("above").alias("node"), (col("turn") - steps).alias("turn")
        )
        expanded = when(isnull("above"), array(current)).otherwise(
            array(current, ancestor)
        )
        turns = turns.join(jumps, ["tree", "node"], "left").select(
            *path_cols, inline(expanded)
        )
    return turns.select(
        "tree.conv_id", *path_cols[1:], "turn", col("node").alias("message_id")
    )


def join_path_turns(
    messages: DataFrame, paths: DataFrame, keep_duplicates: bool = False
) -> DataFrame:
    """Add each message's `role` and `text` to `select_best_paths` rows; nulls become empty strings.

    The output is partitioned by an extra `bundle` column shared by all turns of a path, so grouping
    by bundle and path needs no further shuffle. A bundle is normally a whole tree. Trees large
    enough to cause skew get one bundle per path, and their messages that aren't on any path are
    filtered out first.

    Args:
        keep_duplicates: Whether to keep all rows with the same id instead of only the highest
            scoring one. `part` numbers them from 0, ordered by role and then text.
    """
    role_and_text = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    if keep_duplicates:
        content = role_and_text
        parts = sort_array(collect_list("content"))
    else:
        content = struct(_parent_link().alias("link"), role_and_text.alias("said"))
        parts = array(F.max("content")["said"])
    texts = _key_by_node(messages, content.alias("content"))
    position = struct("path_rank", "path_score", "turn").alias("place")
    positions = materialize_as_parquet(_key_by_node(paths, position))

    # Skew can come from a tree's message count or from the paths that repeat those messages.
    salt_counts = estimate_salt_counts(
        texts.select("tree").unionByName(positions.select("tree")), "tree"
    )
    is_skewed = lit(False) if salt_counts is None else salt_counts > 1
    tree_key = xxhash64("tree")
    path_key = tree_key.bitwiseXOR(col("place.path_rank"))
    positions = positions.withColumn(
        "bundle", when(is_skewed, path_key).otherwise(tree_key)
    )
    union_inputs = (
        texts.filter(~is_skewed).withColumn("bundle", tree_key),
        texts.filter(is_skewed).join(
            positions.filter(is_skewed).drop("place"), ["tree", "node"]
        ),
        positions,
    )
    # Union and aggregate: a join would repartition by message and spread paths across partitions.
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), union_inputs
        )
        .repartition("bundle")
        .groupBy("bundle", "tree", col("node").alias("message_id"))
        .agg(parts.alias("parts"), collect_list("place").alias("places"))
        .select("bundle", "tree.conv_id", inline("places"), "message_id", "parts")
        .select("*", posexplode("parts").alias("part", "said"))
        .select("*", "said.*")
        .drop("parts", "said")
    )


def _key_by_node(messages: DataFrame, value: Column) -> DataFrame:
    """Key `value` by (`tree`, `node`). `tree` wraps `conv_id` in a struct for null-safe joins."""
    return messages.filter(isnotnull("message_id")).select(
        struct("conv_id").alias("tree"), col("message_id").alias("node"), value
    )


def _parent_link() -> Column:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    return struct(score.alias("score"), col("parent_id").alias("parent"))


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build the ancestor tables for pointer jumping, one per level.

    Level k holds the `total` score over up to 2**k `steps` from each node, and the next ancestor
    (`above`). A node whose steps end at its root has a null `above` and is excluded from later
    levels. It remains a join target only while other nodes still jump to it. Both join sides are
    materialized, so Spark automatically handles skew from messages with many replies.
    """
    parent_lookup = nodes.select(
        "tree", col("node").alias("parent"), col("node").alias("above")
    )
    initial_cols = lit(1).cast("long").alias("steps"), col("score").alias("total")
    level = nodes.join(parent_lookup, ["tree", "parent"], "left")
    level = targets = materialize_as_parquet(
        level.select("tree", "node", "above", *initial_cols)
    )
    levels = []
    while True:
        levels.append(level)
        n_nodes, n_unresolved = level.agg(count("*"), count("above")).first()
        # If no node reached a root at this level, all remaining nodes lead into cycles.
        if n_unresolved in (0, n_nodes):
            return levels
        ancestor = struct("node", "above", "steps", "total").alias("landing")
        ancestor_lookup = targets.select("tree", col("node").alias("above"), ancestor)
        next_level = materialize_as_parquet(
            level.join(ancestor_lookup, ["tree", "above"]).select(
                "tree",
                "node",
                "landing.above",
                (col("steps") + col("landing.steps")).alias("steps"),
                (col("total") + col("landing.total")).alias("total"),
                when(isnull("landing.above"), col("landing")).alias("landing"),
            )
        )
        level = next_level.drop("landing")
        # Any target of a longer jump is also the target of a jump of the current length.
        resolved_targets = (
            next_level.filter(isnull("above")).select("tree", "landing.*").distinct()
        )
        targets = level.unionByName(resolved_targets)
