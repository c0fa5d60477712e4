"""Build a proximity graph without enumerating all pairs of nearby points.

A site with a million points has half a trillion nearby pairs, but a million edges give the same
connectivity. Points are bucketed into cubic grid cells whose diagonal is the distance threshold,
so all points in a cell are within range and link to its smallest id, the anchor. Two cells need
only one edge between their anchors if any pair of their points is within range. Each cell's sample
point and bounding box nearly always decide this; the few unresolved pairs are subdivided into
smaller cells until they are resolved.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from tarmac.functions.geo import (
    AXES,
    chord_distance,
    arc_to_chord,
    grid_cell,
    length,
    point_columns,
)
from tarmac.operators.skew import salted_join
from tarmac.session import materialize, materialize_as_parquet

# Width of the blocks used to join neighbouring cells, as a multiple of the distance threshold.
BLOCK_WIDTH = 4
SPLITS_PER_AXIS = 4
# A cell with at most this many points is split directly into individual points.
SMALL_CELL_MAX_POINTS = 16
# Double precision can't distinguish points on Earth that are closer than this many metres.
RESOLUTION_METRES = 1e-9


def find_proximity_edges(points: DataFrame, metres: float) -> DataFrame:
    """Return edges (`node`, `other`) with the same connectivity as all pairs within `metres`.

    Args:
        points: One row per `id`, with its position on the Earth's surface as `x`, `y` and `z`.
        metres: The maximum great-circle distance at which two points are connected.
    """
    if metres <= 0:
        raise ValueError(f"the distance must be positive: {metres}")
    max_chord = arc_to_chord(metres)
    cell_size = max_chord / math.sqrt(3)
    points = materialize(
        points.select("id", *AXES, grid_cell(point_columns(), cell_size).alias("cell"))
    )
    cells = materialize(_summarise_cells(points, "cell"))

    with_anchor = salted_join(
        points, cells.select("cell", "anchor"), "cell", spread_by="id"
    )
    edges = [with_anchor.select(col("id").alias("node"), col("anchor").alias("other"))]
    pairs = _find_neighbouring_cells(cells, max_chord)
    while cell_size > RESOLUTION_METRES:
        pairs = materialize(_filter_within_distance(pairs, max_chord))
        new_edges = pairs.filter("samples_close").select("node", "other")
        edges.append(new_edges)
        unresolved_pairs = pairs.join(new_edges, ["node", "other"], "left_anti")
        if unresolved_pairs.isEmpty():
            break
        cell_size /= SPLITS_PER_AXIS
        points, pairs = _subdivide_cells(points, unresolved_pairs, cell_size)
    return reduce(DataFrame.unionByName, edges)


def _summarise_cells(points: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's count, anchor, sample point (the anchor's position) and bounding box."""
    return points.groupBy(*group_cols).agg(
        count("*").alias("points"),
        F.min("id").alias("anchor"),
        *(min_by(axis, "id").alias(axis) for axis in AXES),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _find_neighbouring_cells(cells: DataFrame, max_chord: float) -> DataFrame:
    """Return cell pairs (`a`, `b`) that may be within range, with their anchors (`node`, `other`).

    Each cell is indexed in one block and probes up to eight blocks within range. The geometry
    bounds the number of cells per block, regardless of how many points they contain.
    """
    block_size = BLOCK_WIDTH * max_chord
    block_cols = [f"block_{axis}" for axis in AXES]
    indexed = cells.select(
        struct("*").alias("b"),
        *(
            floor(col(axis) / block_size).alias(name)
            for axis, name in zip(AXES, block_cols)
        ),
    )
    # The other cell is indexed by its sample, which may be a cell width beyond its nearest point.
    margin = max_chord + max_chord / math.sqrt(3)
    probes = cells.select(struct("*").alias("a"))
    for axis, name in zip(AXES, block_cols):
        first_block = floor((col(f"a.low_{axis}") - margin) / block_size)
        last_block = floor((col(f"a.high_{axis}") + margin) / block_size)
        probes = probes.withColumn(name, explode(sequence(first_block, last_block)))
    return (
        probes.join(indexed, block_cols)
        .filter(col("a.anchor") > col("b.anchor"))
        .select(col("a.anchor").alias("node"), col("b.anchor").alias("other"), "a", "b")
    )


def _filter_within_distance(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Keep pairs whose bounding boxes are within range, and flag those whose samples are too."""

    def axis_gap(axis: str) -> Column:
        a_above = col(f"a.low_{axis}") - col(f"b.high_{axis}")
        b_above = col(f"b.low_{axis}") - col(f"a.high_{axis}")
        return greatest(a_above, b_above, lit(0.0))

    return pairs.filter(length([axis_gap(axis) for axis in AXES]) <= max_chord).select(
        "node",
        "other",
        *(col(f"{side}.cell").alias(f"{side}_cell") for side in ("a", "b")),
        *(col(f"{side}.points").alias(f"{side}_points") for side in ("a", "b")),
        (chord_distance(point_columns("a."), point_columns("b.")) <= max_chord).alias(
            "samples_close"
        ),
    )


def _subdivide_cells(
    points: DataFrame, pairs: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the cells in `pairs` to `cell_size`; return their points and the subcell pairs."""
    stacked_cells = stack(lit(2), "a_cell", "a_points", "b_cell", "b_points")
    cells_to_split = pairs.select(stacked_cells.alias("cell", "points")).distinct()
    subcell_size = when(col("points") > SMALL_CELL_MAX_POINTS, cell_size).otherwise(
        RESOLUTION_METRES
    )
    points = materialize_as_parquet(
        salted_join(points, cells_to_split, "cell", spread_by="id").select(
            "id",
            *AXES,
            col("cell").alias("parent"),
            grid_cell(point_columns(), subcell_size).alias("cell"),
        )
    )
    subcells = _summarise_cells(points, "parent", "cell")
    for side in ("a", "b"):
        side_subcells = subcells.select(
            col("parent").alias(f"{side}_cell"), struct("*").alias(side)
        )
        pairs = pairs.join(side_subcells, f"{side}_cell")
    return points, pairs
