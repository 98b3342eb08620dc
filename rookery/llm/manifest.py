"""A Merkle manifest of a document table: one digest that vouches for every row.

Every document becomes a leaf digest. The leaves of a source, in the order of their ids, are hashed in
runs of sixteen, level by level, down to one digest; those of all sources, in the order of
their names, are hashed the same way down to the root. Whoever holds the root can check any single document
against it with the few digests beside its path.

Leaves are placed without sorting them. Each source keeps the ids that it has as a bitmap of 64-bit words,
without the empty words. A directory counts the ids before each word, over blocks of 1,024 words,
blocks of blocks and so on, so no task ever sees more than one block. A leaf's place is the count before its
word plus the bits below its own. Each level then gathers sixteen digests by their slots.

Defined results: a null field has a mark of its own. Documents without a source form a source that comes first,
and those without an id come first in their source. Rows that share an id are each a leaf, ordered by
digest. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.session import written

#: A run is 2**4 digests, a block of the directory 2**10 words or blocks.
RUN_BITS, BLOCK_BITS = 4, 10
RUN = 1 << RUN_BITS
#: Stands for the word of documents without an id, before all others.
NO_ID = -(1 << 58)


def digest_of(parts: Column) -> Column:
    """Digest of an array of texts, joined."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of one row: each field with its length in bytes, or ``-`` if null."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, fields)), 256)


def _count_before(nodes: DataFrame, low: int, high: int) -> DataFrame:
    """Adds to ``nodes (tree, word, n)`` the sum of ``n`` ``before`` each word in its tree, and the tree's
    ``size``. ``low`` and ``high`` bound the words."""
    whole = high - low < 1 << BLOCK_BITS
    block = [F.col("tree")] if whole else [F.col("tree"), F.shiftright("word", BLOCK_BITS)]
    here = Window.partitionBy(*block)
    inside = (F.sum("n").over(here.orderBy("word")) - F.col("n")).alias("before")
    if whole:
        return nodes.select("*", inside, F.sum("n").over(here).alias("size"))
    blocks = nodes.groupBy("tree", F.shiftright("word", BLOCK_BITS).alias("word")).agg(F.sum("n").alias("n"))
    above = _count_before(blocks, low >> BLOCK_BITS, high >> BLOCK_BITS).select(
        "tree", F.col("word").alias("block"), F.col("before").alias("skipped"), "size")
    return (nodes.select("*", inside, F.shiftright("word", BLOCK_BITS).alias("block")).join(above, ["tree", "block"])
            .withColumn("before", F.col("before") + F.col("skipped")).drop("block", "skipped"))


def with_positions(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Adds each leaf's ``position`` in its tree and the tree's ``size`` to ``leaves (tree, doc_id, leaf, ...)``;
    also returns the size of the largest tree."""
    rows = leaves.select("*", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)).alias("word"),
                         F.expr("int(coalesce(doc_id & 63, 0))").alias("bit"))
    words = written(rows.groupBy("tree", "word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count(F.lit(1)).alias("n")), "manifest_words")
    repeated = F.expr("n > bit_count(bits)")
    low, high, repeats = words.agg(F.min("word"), F.max("word"), F.max(repeated)).first()
    if low is None:
        return rows.select(*leaves.columns, F.lit(0).cast("long").alias("position"), F.lit(0).cast("long").alias("size")), 0
    directory = written(words.join(_count_before(words.select("tree", "word", "n"), low, high).drop("n"), ["tree", "word"]),
                        "manifest_directory")
    placed = rows.join(directory, ["tree", "word"])
    below = F.expr("before + bit_count(bits & ~shiftleft(-1L, bit))")
    result = placed.filter(~repeated).select(*leaves.columns, below.alias("position"), "size")
    if repeats:  # the bits can't tell rows that share an id apart
        order = Window.partitionBy("tree", "word").orderBy("doc_id", "leaf")
        result = result.unionByName(placed.filter(repeated).select(
            *leaves.columns, (F.col("before") + F.row_number().over(order) - 1).alias("position"), "size"))
    return result, directory.agg(F.max("size")).first()[0]


def reduce_levels(nodes: DataFrame, largest: int, name: str) -> list[DataFrame]:
    """Hashes ``nodes (tree, position, size, node)`` in runs until each tree has one digest left.

    ``node`` is a struct with the field ``digest``. Each level has ``tree, run, size, nodes, digest``: how
    many nodes the tree had before the level, and the run's own in order. A tree with one node is only passed on.
    """
    levels: list[DataFrame] = []
    while largest > 1 or not levels:
        slot = F.col("position").bitwiseAND(RUN - 1)
        slots = F.map_from_entries(F.collect_list(F.struct(slot, "node")))
        runs = nodes.groupBy("tree", F.shiftright("position", RUN_BITS).alias("run")).agg(
            slots.alias("slots"), F.max("size").alias("size"))
        runs = runs.select("tree", "run", "size", F.array_compact(F.array(
            *[F.try_element_at("slots", F.lit(i).cast("long")) for i in range(RUN)])).alias("nodes"))
        levels.append(written(runs.withColumn("digest", F.when(F.col("size") > 1, digest_of(F.col("nodes.digest")))
                                              .otherwise(F.col("nodes")[0]["digest"])), name))
        largest = -(-largest // RUN)
        nodes = levels[-1].select("tree", F.col("run").alias("position"), F.ceil(F.col("size") / RUN).alias("size"),
                                  F.struct("digest").alias("node"))
    return levels


def _step(slot: Column) -> Column:
    """What stands left and right of a node in its run; nothing if the run was only passed on."""
    digests, slot = F.col("nodes.digest"), slot.cast("int")
    sides = F.struct(F.array_join(F.slice(digests, F.lit(1), slot), "").alias("left"),
                     F.array_join(F.slice(digests, slot + 2, F.lit(RUN)), "").alias("right"))
    return F.filter(F.array(F.when(F.col("size") > 1, sides)), lambda s: s.isNotNull())


def paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """One row per node of the lowest level: the fields of ``node``, all columns of its tree in ``above (tree,
    path, ...)``, and its whole ``path``: the digests beside it from its own run up to the root."""
    carried = [c for c in above.columns if c not in ("tree", "path")]

    def descend(upper: DataFrame, runs: DataFrame) -> DataFrame:
        slot = F.col("run").bitwiseAND(RUN - 1)
        upper = upper.select("tree", F.col("run").alias("parent"), "size", "nodes", "path", *carried)
        lower = runs.select("tree", F.shiftright("run", RUN_BITS).alias("parent"), "run",
                            F.struct("size", "nodes").alias("own"))
        return (upper.join(lower, ["tree", "parent"]).withColumn("path", F.concat(_step(slot), "path"))
                .select("tree", "run", "own.size", "own.nodes", "path", *carried))

    lowest = reduce(descend, reversed(levels[:-1]), levels[-1].drop("digest").join(above, "tree"))
    return (lowest.select("*", F.posexplode("nodes").alias("slot", "node"))
            .select("node.*", F.concat(_step(F.col("slot")), "path").alias("path"), *carried))


def _in_order(trees: DataFrame) -> tuple[DataFrame, int]:
    """Numbers ``trees (tree, digest)`` by name, as nodes of the tree above them. Each task numbers
    its own range of names."""
    sorted_trees = written(trees.orderBy("tree").withColumn("place", F.monotonically_increasing_id()), "manifest_sources")
    task = F.shiftrightunsigned("place", 33)
    counts = sorted_trees.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    skipped = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("skipped"))
    total = sorted_trees.count()
    return sorted_trees.withColumn("task", task).join(skipped, "task").select(
        F.lit("").alias("tree"), (F.col("skipped") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("position"),
        F.lit(total).cast("long").alias("size"), F.struct("digest", F.col("tree").alias("name")).alias("node")), total


def build_manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot`` of its source, ``root``, and the ``path`` of digests ``left``
    and ``right`` of it on each level. ``received_leaf`` is the leaf as it would be if the text were that of the
    column ``received``."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text, other = F.col("text"), F.col(f"`{received or 'text'}`")
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))  # "-" sorts before "="
    leaves = written(
        docs.select(source.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*fields, text).alias("leaf"),
                    F.when(~text.eqNullSafe(other), leaf_digest(*fields, other)).alias("other"))
        .withColumn("received_leaf", F.coalesce("other", "leaf")).drop("other"), "manifest_leaves")
    placed, largest = with_positions(leaves)
    node = F.struct(F.col("leaf").alias("digest"), "doc_id", "received_leaf").alias("node")
    levels = reduce_levels(placed.select("tree", "position", "size", node), largest, "manifest_level")
    sources, count = _in_order(levels[-1].select("tree", "digest"))
    upper = reduce_levels(sources, count, "manifest_upper_level")
    root = upper[-1].select("tree", F.array().cast("array<struct<left: string, right: string>>").alias("path"),
                            F.col("digest").alias("root"))
    subroots = paths(upper, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return paths(levels, subroots).select("doc_id", F.col("digest").alias("leaf"), "received_leaf", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Holds each document's text as ``received`` against the manifest of ``docs``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. The proof's digest covers all
    digests beside the path, level by level.
    """
    proof = digest_of(F.transform("path", lambda side: F.concat(side["left"], side["right"])))
    return build_manifest(docs, received).select(
        "doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
