"""The organisation tree: depth, systems, ancestors and unreachable units.

Depth is defined by walking *down* from the consortium root (unit 1, depth
0), so orphans, cycles and second roots get no depth. A library system is a
unit at depth 1; every unit below it belongs to it, and a system is its own
ancestor.

The walk is computed upwards in one pass: each unit follows its parent
links through a chain of joins with the (broadcast) unit table, recording
the path it has walked. A unit reaches the root, or stops at a missing
parent, a second root, or a repeated unit (a cycle). Few trees are deeper than
the chain. For those, each unit's path is joined with the path of the unit at
its end, again and again, which doubles all paths each time: a tree of depth d
takes about log2(d) joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.operators.joins import broadcast_when_small, is_small
from shelfcheck.session import stored

ROOT_ID = 1
SYSTEM_DEPTH = 1
# Length of the chain of joins; few trees are deeper.
FIRST_STEPS = 8

REACHABLE = "reachable"
CYCLE = "cycle"
UNREACHABLE = "unreachable"


def org_paths(
    org: DataFrame, root: int = ROOT_ID, steps: int = FIRST_STEPS, small: bool | None = None
) -> DataFrame:
    """Each unit's walk towards the root.

    Columns: ``org_id, parent_ou, path`` (the unit first, the root last when
    reached), ``status`` (``reachable``, ``cycle`` when the walk returns to
    the unit itself, else ``unreachable``) and ``depth`` (NULL unless
    reachable).
    """
    small = small if small is not None else is_small(org)
    walk = _walk(org, root, steps, small)
    if walk.filter(F.col("status").isNull()).isEmpty():
        return walk
    return _double(org, root)


def _double(org: DataFrame, root: int) -> DataFrame:
    """``org_paths`` of a tree of any depth.

    ``up`` is the unit that a path leads to next, NULL once the walk is over: at
    the root, at a missing parent, or when the path meets a unit again.
    """
    known = org.select(F.col("id").alias("up"))
    paths = (
        org.select("id", "parent_ou", F.when(F.col("id") != root, F.col("parent_ou")).alias("up"))
        .join(known, "up", "left_semi")
        .select("id", "parent_ou", "up", F.array("id").alias("path"))
    )
    ends = org.join(paths, "id", "left_anti").select("id", "parent_ou", F.lit(None).cast("long").alias("up"), F.array("id").alias("path"))
    paths = stored(paths.unionByName(ends), "org-paths")
    while not paths.filter(F.col("up").isNotNull()).isEmpty():
        further = paths.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        longer = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
        paths = paths.join(further, "up", "left").select("id", "parent_ou", F.col("next").alias("up"), longer.alias("path"))
        again = F.size(F.array_distinct("path")) < F.size("path")
        paths = stored(paths.withColumn("up", F.when(~again, F.col("up"))), "org-paths")
    reached = F.array_contains("path", F.lit(root))
    status = (
        F.when(reached, F.lit(REACHABLE))
        .when(F.array_contains(F.slice("path", 2, F.size("path")), F.col("id")), F.lit(CYCLE))
        .otherwise(F.lit(UNREACHABLE))
    )
    return paths.select(
        F.col("id").alias("org_id"),
        "parent_ou",
        F.when(reached, F.col("path")).alias("path"),
        status.alias("status"),
        F.when(reached, (F.size("path") - 1).cast("int")).alias("depth"),
    )


def _walk(org: DataFrame, root: int, max_depth: int, small: bool) -> DataFrame:
    """``org_paths`` after ``max_depth`` steps; a unit still walking has no status."""
    aliases = [f"p{level}" for level in range(1, max_depth + 1)]
    hint = f"/*+ BROADCAST({', '.join(aliases)}) */ " if small else ""
    joins = "\n".join(
        f"LEFT JOIN {{org}} AS p{level} ON p{level}.id = "
        + ("u.parent_ou" if level == 1 else f"p{level - 1}.parent_ou")
        for level in range(1, max_depth + 1)
    )
    steps = ", ".join(f"p{level}.id AS step_{level}" for level in range(1, max_depth + 1))
    chain = org.sparkSession.sql(
        f"SELECT {hint}u.id AS step_0, u.parent_ou, {steps} FROM {{org}} AS u\n{joins}",
        org=org.select("id", "parent_ou"),
    )
    walked = F.array(*[F.col(f"step_{level}") for level in range(max_depth + 1)])
    root_at = F.array_position(walked, F.lit(root))
    # The walk breaks at the first NULL: a missing parent or a second root.
    broken_at = F.array_position(F.transform(walked, lambda x: x.isNull()), F.lit(True))
    ends = F.when(broken_at > 0, broken_at - 1).otherwise(F.lit(max_depth + 1))
    path = F.when(root_at > 0, F.slice(walked, 1, root_at)).otherwise(F.slice(walked, 1, ends))
    steps = F.filter(path, lambda x: x.isNotNull())
    repeats = F.size(F.array_distinct(steps)) < F.size(steps)
    returns = F.array_position(F.slice(walked, 2, max_depth), F.col("step_0")) > 0
    open_walk = (root_at == 0) & (broken_at == 0) & ~repeats
    status = (
        F.when(root_at > 0, F.lit(REACHABLE))
        .when(open_walk, F.lit(None).cast("string"))
        .when(returns, F.lit(CYCLE))
        .otherwise(F.lit(UNREACHABLE))
    )
    return chain.select(
        F.col("step_0").alias("org_id"),
        "parent_ou",
        F.when(root_at > 0, F.slice(walked, 1, root_at)).alias("path"),
        status.alias("status"),
    ).withColumn("depth", F.when(F.col("status") == REACHABLE, (F.size("path") - 1).cast("int")))


def _ancestor(depth: int):
    return F.when(
        F.col("depth") >= depth, F.element_at(F.col("path"), (F.size("path") - depth).cast("int"))
    )


def org_tree(org: DataFrame, depth: int = SYSTEM_DEPTH, root: int = ROOT_ID) -> DataFrame:
    """``org_id, depth, ancestor_id`` for every unit reachable from ``root``.

    ``ancestor_id`` is the unit at ``depth`` on the path to the root, or NULL
    for units shallower than ``depth``.
    """
    if depth < 0:
        raise ValueError("depth must be >= 0")
    return (
        org_paths(org, root)
        .filter(F.col("status") == REACHABLE)
        .select("org_id", "depth", _ancestor(depth).cast("bigint").alias("ancestor_id"))
    )


def ancestor_at_depth(org: DataFrame, depth: int = SYSTEM_DEPTH, root: int = ROOT_ID) -> DataFrame:
    """Each reachable unit at least ``depth`` deep with its ancestor at ``depth``."""
    return org_tree(org, depth, root).filter(F.col("depth") >= depth)


def org_directory(org: DataFrame, root: int = ROOT_ID, small: bool | None = None) -> DataFrame:
    """Every unit with its depth, system and the system's short name.

    Units the root does not reach have NULL depth and system.
    """
    small = small if small is not None else is_small(org)
    paths = org_paths(org, root, small=small)
    names = org.select(F.col("id").alias("system_id"), F.col("shortname").alias("system_shortname"))
    names = F.broadcast(names) if small else names
    return (
        org.select(F.col("id").alias("org_id"), "name", "shortname")
        .join(paths, "org_id", "inner")
        .withColumn("system_id", _ancestor(SYSTEM_DEPTH).cast("bigint"))
        .join(names, "system_id", "left")
        .select("org_id", "name", "shortname", "parent_ou", "depth", "system_id", "system_shortname")
    )


def unit_systems(org: DataFrame, root: int = ROOT_ID) -> DataFrame:
    """Lookup from a unit inside a system to its name and system.

    Columns: ``unit_id, library_name, system_id, system_shortname``; one row
    per organisation unit at most, broadcast after a size check.
    """
    small = is_small(org)
    units = (
        org_directory(org, root, small)
        .filter(F.col("system_id").isNotNull())
        .select(
            F.col("org_id").alias("unit_id"),
            F.col("name").alias("library_name"),
            "system_id",
            "system_shortname",
        )
    )
    return F.broadcast(units) if small else units


def assign_system(copies: DataFrame, org: DataFrame, root: int = ROOT_ID) -> DataFrame:
    """Each copy with the system above its circulating library (NULL if none)."""
    systems = unit_systems(org, root).select(
        F.col("unit_id").alias("circ_lib"), "system_id", "system_shortname"
    )
    return (
        copies.select(F.col("id").alias("copy_id"), "circ_lib")
        .join(systems, "circ_lib", "left")
        .select("copy_id", "circ_lib", "system_id", "system_shortname")
    )


def unreachable_units(org: DataFrame, copies: DataFrame | None = None, root: int = ROOT_ID) -> DataFrame:
    """Units the root never reaches, with the cause and their copies.

    ``reason`` is ``missing_parent`` (parent id not in the table),
    ``other_root`` (no parent and not the root), ``cycle`` (following parent
    links returns to the unit) or ``under_unreachable``.
    """
    ids = broadcast_when_small(org.select(F.col("id").alias("parent_ou"), F.lit(True).alias("parent_exists")))
    unreached = org_paths(org, root).filter(F.col("status") != REACHABLE).join(ids, "parent_ou", "left")
    reason = (
        F.when(F.col("parent_ou").isNotNull() & F.col("parent_exists").isNull(), "missing_parent")
        .when(F.col("parent_ou").isNull() & (F.col("org_id") != root), "other_root")
        .when(F.col("status") == CYCLE, "cycle")
        .otherwise("under_unreachable")
    )
    result = unreached.select("org_id", "parent_ou", reason.alias("reason"))
    if copies is None:
        return result
    counts = copies.groupBy(F.col("circ_lib").alias("org_id")).agg(F.count(F.lit(1)).alias("copies"))
    return result.join(counts, "org_id", "left").select(
        "org_id", "parent_ou", "reason", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")
    )
