"""A Merkle tree over a table of documents, with an inclusion proof for each row.

Every row is a leaf.  Within a language, leaves stand in order of id, and runs of
``FANOUT`` nodes hash to a parent until one node, the subroot, is left; the subroots
of all languages form a tree of the same kind above them.  Whoever keeps the root
can tell later whether a document has changed, from its siblings alone.

A parent keeps a copy of its hash state before each child.  To fold a changed child
into the root, the matching state resumes with the new digest and the siblings to
the right; those to the left are not hashed again.  Tasks work on blocks of
neighbouring nodes, ``LEVELS`` levels high, so a language that holds most rows is spread over many
tasks, and what travels between blocks is one row per block.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.functions.ordering import global_position
from shelfcast.sources.workspace import materialize

FANOUT = 8
LEVELS = 4
#: Trees whose sizes are sent to all tasks, about 100 bytes each; more are joined by a shuffle.
SENT_TREES = 100_000

#: What a leaf consists of, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as '-' if null, else its length in bytes, ':' and its text."""
    texts = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


@dataclass
class _Parent:
    """A run of children with the hash states before each of them."""

    children: list[str]

    def __post_init__(self) -> None:
        state, self.states = hashlib.sha256(), []
        for child in self.children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()
        self.right = ["".join(self.children[i + 1 :]).encode() for i in range(len(self.children))]

    def fold(self, slot: int, child: str) -> str:
        """The parent's digest if ``child`` stood at ``slot``."""
        state = self.states[slot].copy()
        state.update(child.encode())
        state.update(self.right[slot])
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1 :])


def _levels(nodes: list[str], tree_size: int, height: int) -> list[list[_Parent]]:
    """Parents above one block of a tree whose lowest level has ``tree_size`` nodes."""
    levels: list[list[_Parent]] = []
    while tree_size > 1 and len(levels) < height:
        levels.append([_Parent(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [p.digest for p in levels[-1]]
        tree_size = -(-tree_size // FANOUT)
    return levels


NODE = ["tree", "place", "size", "digest"]
_NODE = "tree string, place long, size long, digest string"
_ABOVE = f"{_NODE}, subroot string, root string, path array<struct<slot:long,children:array<string>>>"
_STEPS = pa.list_(pa.struct([("slot", pa.int64()), ("children", pa.list_(pa.string()))]))
_TEXTS = [pa.field(c, pa.string()) for c in ("digest", "subroot", "root")]
_ARROW = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), *_TEXTS, ("path", _STEPS)])


def _in_blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("block", F.expr(f"place div {FANOUT**height}")).groupBy("tree", "block")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """One node for each block of ``nodes``; the node of a tree that has no other stays as it is."""

    def run(block: pa.Table) -> pa.Table:
        rows = block.sort_by("place").to_pydict()
        size = rows["size"][0]
        levels = _levels(rows["digest"], size, height)
        top = levels[-1][0].digest if levels else rows["digest"][0]
        return pa.table([rows["tree"][:1], rows["block"][:1], [-(-size // FANOUT**height)], [top]], NODE)

    return _in_blocks(nodes.select(*NODE), height).applyInArrow(run, _NODE)


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes``, their blocks, the blocks of these and so on, until each tree has one node."""
    tiers = [nodes]
    while not tiers[-1].where("size > 1").isEmpty():
        tiers.append(materialize(_blocks(tiers[-1], height)))
    return tiers


def _with_paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with the runs of children from each up to the root; ``above`` has those of their blocks."""

    def run(block: pa.Table, upper: pa.Table) -> pa.Table:
        rows, over = block.sort_by("place").to_pylist(), upper.to_pylist()[0]
        levels = _levels([r["digest"] for r in rows], rows[0]["size"], height)
        for at, row in enumerate(rows):
            steps = []
            for parents in levels:
                steps.append({"slot": at % FANOUT, "children": parents[at // FANOUT].children})
                at //= FANOUT
            row |= {"subroot": over["subroot"], "root": over["root"], "path": steps + over["path"]}
        return pa.Table.from_pylist(rows, _ARROW)

    return _in_blocks(nodes.select(*NODE), height).cogroup(above.groupBy("tree", "place")).applyInArrow(run, _ABOVE)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` in their tree, from 0, and the tree's ``size``."""
    placed = global_position(rows, [F.col("tree").asc(), *order], "_at")
    trees = materialize(placed.groupBy("tree").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("size")))
    if trees.count() <= SENT_TREES:
        # A shuffle by tree would gather the rows of a large one in one task.
        trees = F.broadcast(trees)
    return placed.join(trees, "tree").withColumn("place", F.col("_at") - F.col("_first")).drop("_at", "_first")


def _subroot_paths(subroots: DataFrame, height: int) -> DataFrame:
    """The paths from the subroots (tree, digest) of all trees to the root above them."""
    nodes = _numbered(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("own")), [F.col("own").asc()])
    tiers = _tiers(nodes, height)
    no_path = F.array().cast("array<struct<slot:long,children:array<string>>>")
    above = tiers[-1].select(*NODE, F.lit("").alias("subroot"), F.col("digest").alias("root"), no_path.alias("path"))
    for tier in reversed(tiers[:-1]):
        above = materialize(_with_paths(tier, above, height))
    return nodes.select("place", "own").join(above, "place").select(
        F.col("own").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path"
    )


def build_manifest(docs: DataFrame, current_text: Column | None = None, height: int = LEVELS) -> DataFrame:
    """Leaf, subroot, root and proof of every row of ``docs``, checked against the text it has now.

    ``current_text`` is the text to check (default: the recorded one).  Returns doc_id,
    leaf, subroot, root, ``proof`` (the siblings' digests from the leaf up to the root, as
    one text), ``folded_root`` (where the checked text leads) and ``verified`` (whether
    that is the root).  A task works on blocks of 8^``height`` rows.

    A null language is a tree of its own, before all others.  Within a tree, rows without
    an id come first; rows that share one are ordered by leaf, and equal rows are leaves
    of their own.  Missing columns count as null, further ones play no part.  An empty
    table has an empty manifest.
    """
    value = {c: F.col(c) if c in docs.columns else F.lit(None).cast("string") for c in FIELDS}
    checked = value if current_text is None else value | {"text": current_text}
    # The letter keeps a missing language apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("l"), value["lang"].cast("string")), F.lit(""))
    rows = docs.select(
        value["doc_id"].alias("doc_id"),
        tree.alias("tree"),
        leaf_digest(*value.values()).alias("digest"),
        leaf_digest(*checked.values()).alias("now"),
    )
    leaves = _numbered(rows, [F.col("doc_id").asc_nulls_first(), F.col("digest").asc(), F.col("now").asc()])
    tiers = _tiers(leaves, height)
    above = materialize(_subroot_paths(tiers[-1], height))
    for tier in reversed(tiers[1:-1]):
        above = materialize(_with_paths(tier, above, height))

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block, over = block.sort_by("place"), upper.to_pylist()[0]
        levels = _levels(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        rest = [(_Parent(step["children"]), step["slot"]) for step in over["path"]]
        shared = "".join(parent.siblings(slot) for parent, slot in rest)
        proofs, roots = [], []
        for at, node in enumerate(block["now"].to_pylist()):
            siblings = []
            for parents in levels:
                parent, slot = parents[at // FANOUT], at % FANOUT
                siblings.append(parent.siblings(slot))
                node = parent.fold(slot, node)
                at //= FANOUT
            for parent, slot in rest:
                node = parent.fold(slot, node)
            proofs.append("".join(siblings) + shared)
            roots.append(node)
        same = [[over[c]] * len(block) for c in ("subroot", "root")]
        columns = [block["doc_id"], block["digest"], *(pa.array(c, pa.string()) for c in (*same, proofs, roots))]
        return pa.table(columns, ["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])

    kind = dict(rows.dtypes)["doc_id"]
    texts = "leaf string, subroot string, root string, proof string, folded_root string"
    proved = _in_blocks(leaves, height).cogroup(above.groupBy("tree", "place")).applyInArrow(prove, f"doc_id {kind}, {texts}")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
