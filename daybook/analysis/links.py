"""Graph analysis of linked records: master account hierarchies and groups connected by shared members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    zeroifnull,
)

from daybook.operators.graph import connected_components, resolve_roots
from daybook.operators.skew import HotKeys
from daybook.runtime.workspace import new_folder, stored


def find_hierarchy_roots(records: DataFrame, parent: str) -> DataFrame:
    """Return the root record and depth of each ``recid`` in the hierarchy defined by the ``parent`` column."""
    roots = resolve_roots(
        records.select(col("recid").alias("node"), col(parent).alias("parent"))
    )
    return roots.select(
        col("node").alias("recid"),
        col("root").alias("root_recid"),
        col("depth").cast("int"),
        col("root").isNull().alias("reaches_loop"),
    )


def find_connected_components(records: DataFrame, members_col: str) -> DataFrame:
    """Group records whose ``members_col`` arrays share a value, directly or transitively.

    Returns each ``recid`` with ``group_id`` (the group's smallest recid) and the group's
    ``n_records`` and ``n_members``. Records are linked to one representative record per member rather
    than pairwise, so a member shared by a million records produces only a million edges.
    """
    work_dir = new_folder(records.sparkSession, "groups")
    records = stored(
        records.select("recid", array_distinct(members_col).alias("members")),
        f"{work_dir}/records",
    )
    memberships = records.select("recid", explode("members").alias("member"))
    representatives = memberships.groupBy("member").agg(F.min("recid").alias("holder"))
    representatives = stored(representatives, f"{work_dir}/holders")
    edges = HotKeys(memberships, "member").join(
        memberships, representatives, "member", spread_by="recid"
    )
    components = connected_components(edges.select("recid", "holder").toDF("a", "b"))

    # Count each member once, on its representative record.
    member_counts = representatives.groupBy(col("holder").alias("recid")).count()
    labelled = records.join(
        components.toDF("recid", "component"), "recid", "left"
    ).join(member_counts, "recid", "left")
    labelled = labelled.select(
        "recid", coalesce("component", "recid").alias("component"), "count"
    )
    labelled = stored(labelled, f"{work_dir}/labelled")
    group_stats = labelled.groupBy("component").agg(
        F.min("recid").alias("group_id"),
        count("*").alias("n_records"),
        zeroifnull(F.sum("count")).alias("n_members"),
    )
    joined = HotKeys(labelled, "component").join(
        labelled, group_stats, "component", spread_by="recid"
    )
    return joined.drop("component", "count")
