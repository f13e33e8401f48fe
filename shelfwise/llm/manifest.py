"""Merkle manifest of a table: a digest for each row, for each group and for the whole, with proofs.

The rows of a group, such as a source, are the leaves of a tree in which every
node covers up to ``FANOUT`` neighbours; the groups' roots are the leaves of one
more tree.  A proof holds the siblings on the way from a row to the root, so a
single row can be checked without the others.

Proofs come from pointer jumping.  Every node first points to its parent and
holds the siblings on that step.  Joining the table with itself doubles the
distance of all pointers and appends their siblings, until all reach the root.
Rows take part only in the last join, as nothing points to them.  A node is
joined by at most ``FANOUT ** distance`` others, however large its group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import materialise
from shelfwise.operators.ordering import with_global_position

FANOUT = 16
#: Number of the tree over the groups; groups count from 0.
TOP = -1
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values, each led by its length in bytes; a null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _node(tree, level, at) -> Column:
    return F.concat_ws("/", tree, F.lit(level).cast("string"), at)


def _siblings(slot: Column) -> Column:
    """One step of a path: the digests of a run before and after ``slot``."""
    return F.array(F.struct(F.array_join(F.slice("digests", 1, slot), "").alias("left"),
                            F.array_join(F.slice("digests", slot + 2, FANOUT), "").alias("right"))).cast(PATH)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their group's number and size, the number of groups, and their place in the group.

    Rows are sorted across partitions, so a group may span many tasks; only
    counts for each group and partition are added up.
    """
    keys = ["group", "id", "leaf"]
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialise(leaves.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
                       .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "leaves")
    same = Window.partitionBy("group")
    parts = materialise(rows.groupBy("_part", "group").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first")).select(
        "_part", "group", "_first", F.sum("_rows").over(same).alias("size"),
        (F.sum("_rows").over(same.orderBy("_part")) - F.col("_rows")).alias("_before")), "leaf-counts")
    groups, number = with_global_position(parts.where("_before = 0").select("group"), ["group"], "tree", with_total=True)
    found = parts.alias("p").join(groups.alias("g"), F.expr("p.group <=> g.group")).select("p.*", "g.tree")
    return rows.alias("r").join(found.alias("f"), F.expr("r._part = f._part and r.group <=> f.group")).select(
        *(f"r.{c}" for c in leaves.columns), "f.tree", "f.size", F.lit(number).alias("groups"),
        F.expr("f._before + r._row - f._first").alias("at"))


def _grow(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level above ``nodes(tree, at, size, node, digest)``, and the node left of each tree."""
    runs, left = [], nodes.where("size = 1")
    while largest > 1:
        members = F.array_sort(F.collect_list(F.struct("at", "node", "digest")))
        grouped = nodes.where("size > 1").withColumn("above", F.expr(f"at div {FANOUT}")).groupBy("tree", "above").agg(
            F.max("size").alias("size"), members.alias("members"))
        nodes = materialise(grouped.select(
            "tree", F.col("above").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
            _node("tree", len(runs) + 1, "above").alias("node"), F.sha2(F.array_join("members.digest", ""), 256).alias("digest"),
            F.col("members.node").alias("nodes"), F.col("members.digest").alias("digests")), "runs")
        runs.append(nodes)
        left = left.unionByName(nodes.where("size = 1").select(left.columns))
        largest = -(-largest // FANOUT)
    return runs, left


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves(group, id, leaf)``, further columns kept, with ``subroot``, ``root`` and ``path``.

    Groups follow each other by name, null first, and rows of a group by id, then
    digest; a null id comes first, and a repeated row is one more leaf.  ``path``
    holds the siblings left and right of the node on each level.  An empty table
    gives no rows.
    """
    placed = materialise(_placed(leaves), "placed-leaves")
    largest, groups = placed.agg(F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.max("groups"), F.lit(0))).first()
    inner, subroots = _grow(placed.select("tree", "at", "size", _node("tree", 0, "at").alias("node"), F.col("leaf").alias("digest")),
                            largest)
    outer, top = _grow(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("at"), F.lit(groups).alias("size"),
                                       "node", "digest"), groups)
    root = top.first()
    root = F.lit(root["digest"] if root else None).cast("string")
    empty = F.array().cast(PATH)
    if not inner and not outer:
        return placed.select(*leaves.columns, F.col("leaf").alias("subroot"), root.alias("root"), empty.alias("path"))

    pointers = [run.select(F.posexplode("nodes").alias("slot", "node"), F.col("node").alias("parent"), "digests",
                           F.lit(run is outer[0] if outer else False).alias("is_subroot")) for run in inner[1:] + outer]
    paths = None
    if pointers:
        paths = pointers[0]
        for more in pointers[1:]:
            paths = paths.unionByName(more)
        paths = materialise(paths.select("node", "parent", _siblings(F.col("slot")).alias("path"), F.when(
            F.col("is_subroot"), F.get("digests", F.col("slot"))).alias("subroot")), "pointers")
        for _ in range((len(pointers) - 1).bit_length()):
            onward = paths.select(F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("path").alias("rest"),
                                  F.col("subroot").alias("found"))
            paths = materialise(paths.join(onward, "parent", "left").select(
                "node", F.col("next").alias("parent"), F.concat("path", F.coalesce("rest", empty)).alias("path"),
                F.coalesce("subroot", "found").alias("subroot")), "pointers")

    parents = (inner[:1] + outer[:1])
    runs = parents[0].select("node", "digests")
    for more in parents[1:]:
        runs = runs.unionByName(more.select("node", "digests"))
    if paths is None:
        ways = runs.select(F.col("node").alias("parent"), "digests", F.lit(None).cast("string").alias("above"), empty.alias("rest"))
    else:
        ways = runs.join(paths.drop("parent"), "node", "left").select(
            F.col("node").alias("parent"), "digests", F.col("subroot").alias("above"), F.coalesce("path", empty).alias("rest"))
    alone = F.col("size") == 1
    parent = F.when(alone, _node(F.lit(TOP), 1, F.expr(f"tree div {FANOUT}"))).otherwise(_node("tree", 1, F.expr(f"at div {FANOUT}")))
    slot = (F.when(alone, F.col("tree")).otherwise(F.col("at")) % FANOUT).cast("int")
    first = F.when(F.col("digests").isNull(), empty).otherwise(_siblings(slot))
    return placed.withColumn("parent", parent).join(ways, "parent", "left").select(
        *leaves.columns, F.when(alone, F.col("leaf")).otherwise(F.coalesce("above", root)).alias("subroot"), root.alias("root"),
        F.concat(first, F.coalesce("rest", empty)).alias("path"))


def verify_copies(documents: DataFrame, received: str = "received") -> DataFrame:
    """Check the text in column ``received`` of each document against the manifest of the table itself.

    Returns each row's digests, its proof's digest, the root that follows from the
    received text and whether it is the manifest's.  A text is compared as it is:
    a null equals only a null.
    """
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = row_digest(*row, F.col(received))
    leaves = documents.select(
        F.col("source").alias("group"), F.col("doc_id").alias("id"), row_digest(*row, F.col("text")).alias("leaf"),
        F.when(~F.col("text").eqNullSafe(F.col(received)), changed).alias("received_leaf"))
    proofs = merkle_proofs(materialise(leaves, "row-digests"))
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.coalesce("received_leaf", "leaf"), F.col("path")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
