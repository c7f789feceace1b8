"""A Merkle manifest of a table: one hash that vouches for every row, and a short proof for each.

Rows are hashed, the hashes of one language form a binary tree in the order of ``doc_id``,
and the tops of those trees form another one, whose top is the root of the table.  A parent
is the SHA-256 of its children's hexadecimal hashes, one after another; a last child without
a neighbour is hashed alone.  One of several roots can so be recomputed from a row and the
neighbours on its way up, without the other rows.

The trees are built by aligned builders.  Each gets ``WIDTH`` neighbouring nodes, and appends
every node to its log once it is complete, which is postorder.  Where a node lies in such a log
follows from the sizes of the subtrees before it, so a proof is read by position and the log
needs no index.  The tops of all builders are the nodes of the next tier.  A task holds the log
of one builder at a time, however large the table is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import load_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that one builder completes, and the nodes that it starts from.
LEVELS = 10
WIDTH = 1 << LEVELS


def record_hash(**changed: Column) -> Column:
    """The hash of a row of documents: ``FIELDS`` as ``<bytes>:<value>``, or ``-`` for null.

    A field given by name is taken from that column instead.
    """
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(f) for f in FIELDS]), 256)


def parent(children: bytes) -> bytes:
    return hashlib.sha256(children).hexdigest().encode()


def tree_height(nodes: int) -> int:
    return (nodes - 1).bit_length()


def append_log(nodes: Iterable[bytes], height: int) -> list[bytes]:
    """All nodes of the tree above ``nodes`` in the order in which they are complete; the top is the last."""
    log: list[bytes] = []
    open_nodes: list[bytes] = []
    count = 0
    for node in nodes:
        log.append(node)
        level = 0
        while count >> level & 1:
            node = parent(open_nodes.pop() + node)
            log.append(node)
            level += 1
        open_nodes.append(node)
        count += 1
    # The right edge: what is left is joined from the smallest subtree up.
    node = open_nodes.pop()
    for level in range((count & -count).bit_length() - 1, height):
        has_left = (count - 1) >> level & 1
        node = parent(open_nodes.pop() + node if has_left else node)
        log.append(node)
    return log


def log_position(level: int, place: int, nodes: int) -> int:
    """Where the log holds the node ``place`` of a level, in a tree above ``nodes`` nodes."""
    first = place << level
    if first + (1 << level) <= nodes:
        return 2 * first - first.bit_count() + (2 << level) - 2
    return 2 * nodes - nodes.bit_count() + level - (nodes & -nodes).bit_length()


def siblings(log: list[bytes], place: int, nodes: int, height: int) -> list[bytes]:
    """The neighbours on the way from a node to the top: ``L`` or ``R`` and the hash, or ``-`` where there is none."""
    path = []
    for level in range(height):
        other = (place >> level) ^ 1
        if other << level < nodes:
            path.append((b"R" if other & 1 else b"L") + log[log_position(level, other, nodes)])
        else:
            path.append(b"-")
    return path


def fold(node: bytes, path: Iterable[bytes]) -> bytes:
    """The root that a node and its neighbours give."""
    for step in path:
        side = step[:1]
        node = parent(step[1:] + node if side == b"L" else node + step[1:] if side == b"R" else node)
    return node


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's size ``places``.

    Rows are sorted over all tasks and counted from the start of each task, so that no task
    needs a whole tree.
    """
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path)
    runs = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("run"))
    tree = Window.partitionBy("tree")
    before = F.sum("run").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("run")
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("run").over(tree).alias("places"))
    return stored.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _tier(nodes: DataFrame, path: str) -> DataFrame:
    """One builder's log for every ``WIDTH`` neighbouring nodes ``(tree, place, places, node)``, stored at ``path``."""
    def build(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        places = group["places"][0].as_py()
        height = LEVELS if places > WIDTH else tree_height(places)
        log = append_log((n.encode() for n in group["node"].to_pylist()), height)
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "blocks": [-(-places // WIDTH)],
                         "size": [group.num_rows], "height": [height], "top": [log[-1].decode()], "log": [b"".join(log)]})

    (nodes.select("tree", F.shiftright("place", LEVELS).alias("block"), "place", "places", "node")
     .groupBy("tree", "block").applyInArrow(build, "tree string, block long, blocks long, size long, height long, top string, log binary")
     .write.parquet(path))
    return nodes.sparkSession.read.parquet(path)


def _tiers(nodes: DataFrame, path: str) -> list[tuple[DataFrame, DataFrame]]:
    """Tier above tier ``(nodes, logs)``, until every tree has one top."""
    tiers = []
    while True:
        logs = _tier(nodes, f"{path}-{len(tiers)}")
        tiers.append((nodes, logs))
        if logs.where("blocks > 1").isEmpty():
            return tiers
        nodes = logs.select("tree", F.col("block").alias("place"), F.col("blocks").alias("places"), F.col("top").alias("node"),
                            F.col("tree").alias("of_tree"), F.col("block").alias("of_block"))


def _split_log(log: bytes) -> list[bytes]:
    return [log[i:i + 64] for i in range(0, len(log), 64)]


def _descend(nodes: DataFrame, logs: DataFrame, above: DataFrame, subroots: bool) -> DataFrame:
    """For the tops of a lower tier's logs: their path to the root, their language's top and the root."""
    def extend(group: pa.Table, segment: pa.Table) -> pa.Table:
        log, rest = _split_log(segment["log"][0].as_py()), segment["above"][0].as_py()
        size, height = segment["size"][0].as_py(), segment["height"][0].as_py()
        paths = [siblings(log, p % WIDTH, size, height) + rest for p in group["place"].to_pylist()]
        top = group["node"] if subroots else pa.array(segment["subroot"].to_pylist() * group.num_rows, pa.string())
        return pa.table({"tree": group["of_tree"], "block": group["of_block"], "above": pa.array(paths, pa.list_(pa.binary())),
                         "subroot": top, "root": pa.array(segment["root"].to_pylist() * group.num_rows, pa.string())})

    placed = nodes.select("tree", F.shiftright("place", LEVELS).alias("block"), "place", "node", "of_tree", "of_block")
    return (placed.groupBy("tree", "block").cogroup(logs.join(above, ["tree", "block"]).groupBy("tree", "block"))
            .applyInArrow(extend, "tree string, block long, above array<binary>, subroot string, root string"))


def verified_documents(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of ``docs``.

    ``leaf`` is the row's hash, ``subroot`` the top of its language's tree, ``root`` that of the
    table, and ``proof_sha256`` the hash of its neighbours on the way up.  ``folded_root`` is the
    root that the ``claimed`` hash (the row's own by default) leads to with these neighbours;
    it is verified if that is the root.

    ``docs`` needs the columns ``FIELDS``; others are ignored.  A null field has a hash of its own,
    unlike that of an empty text.  Rows without a language form the first tree, and rows without an
    id come first in theirs.  Rows that share an id are ordered by their hashes; equal rows are
    leaves of their own.  An empty table gives no rows.
    """
    path = fresh_dir(docs.sparkSession, "manifest")
    leaf = record_hash()
    # A mark before the language keeps null apart from an empty name, and leaves the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    (docs.select(tree.alias("tree"), "doc_id", leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"),
                 F.monotonically_increasing_id().alias("row")).write.parquet(f"{path}/hashes"))
    hashes = docs.sparkSession.read.parquet(f"{path}/hashes")
    leaves = _numbered(hashes, ["doc_id", "node", "row"], f"{path}/leaves")
    tiers = _tiers(leaves, f"{path}/log")
    tops = (tiers[-1][1].select(F.lit("").alias("tree"), F.col("top").alias("node"),
                                F.col("tree").alias("of_tree"), F.col("block").alias("of_block")))
    # Trees that were complete on a lower tier passed through the later ones as lone nodes.
    upper = _tiers(_numbered(tops, ["of_tree"], f"{path}/tops"), f"{path}/top-log")
    above = upper[-1][1].select("tree", "block", F.array().cast("array<binary>").alias("above"),
                                F.lit(None).cast("string").alias("subroot"), F.col("top").alias("root"))
    for i, (nodes, logs) in reversed(list(enumerate(upper))):
        above = _descend(nodes, logs, above, subroots=i == 0)
    for nodes, logs in reversed(tiers[1:]):
        above = _descend(nodes, logs, above, subroots=False)
    above.write.parquet(f"{path}/above")
    above = docs.sparkSession.read.parquet(f"{path}/above")

    def verify(group: pa.Table, segment: pa.Table) -> pa.Table:
        log, rest = _split_log(segment["log"][0].as_py()), segment["above"][0].as_py()
        size, height = segment["size"][0].as_py(), segment["height"][0].as_py()
        proofs, folded = [], []
        for place, claim in zip(group["place"].to_pylist(), group["claimed"].to_pylist()):
            way = siblings(log, place % WIDTH, size, height) + rest
            proofs.append(hashlib.sha256(b"".join(step[1:] for step in way)).hexdigest())
            folded.append(fold(claim.encode(), way).decode())
        subroot, root = segment["subroot"][0].as_py(), segment["root"][0].as_py()
        return pa.table({"doc_id": group["doc_id"], "leaf": group["node"], "subroot": [subroot] * len(folded),
                         "root": [root] * len(folded), "proof_sha256": proofs, "folded_root": folded,
                         "verified": [f == root for f in folded]})

    placed = leaves.select("tree", F.shiftright("place", LEVELS).alias("block"), "doc_id", "place", "node", "claimed")
    logs = tiers[0][1].join(above, ["tree", "block"])
    return (placed.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block"))
            .applyInArrow(verify, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, "
                                  "root string, proof_sha256 string, folded_root string, verified boolean"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of the stored documents, with each row's own hash verified."""
    return verified_documents(load_table(spark, base_dir, "documents"))
