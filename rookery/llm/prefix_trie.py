"""The trie of conversation beginnings, found by peeling off last turns.

A node stands for a distinct sequence of first turns, and its members are the conversations that begin
with it. Peeling starts at the deepest turn. The nodes of one depth lose their last turn
and are grouped again, together with the conversations that end one turn earlier. Counts,
leaves and saved tokens are added up on the way, so each node is visited once.

Equal conversations are merged first. Then a depth is chosen from which on no node has more than
``TASK_CONVERSATIONS`` different ones; each subtree there is peeled inside one task, so a conversation of hundreds
of turns doesn't cost hundreds of jobs. The few depths above are peeled by grouping tables, where a
beginning that very many conversations share is merged before it is sent.

A sequence is known by 128-bit digests, each taken over the one before and the next turn.

Defined results: a null role or text is empty. Turns in a conversation go by ``turn``, null first, then role and text; a
repeated turn counts again. Turns without a ``conv_id`` belong to no conversation. A conversation without
turns ends at the root. An empty table gives no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import to_batch
from rookery.session import written

KEY = 16
#: Different conversations in a subtree that one task peels.
TASK_CONVERSATIONS = 500
#: Ids that are sorted and written out together.
IDS_AT_ONCE = 4096

TURNS = "array<struct<role: string, text: string>>"
COUNTS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = pa.schema([("key", pa.binary()), ("depth", pa.int64()), *((c, pa.int64()) for c in COUNTS),
                   ("parent_conv_id", pa.int64()), ("keys", pa.binary()), ("words", pa.list_(pa.int32()))])
NODE_COLUMNS = "key binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, " \
               "parent_conv_id long, keys binary, words array<int>"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conversations (conv_id, turn, role, text)`` to one row each: ``conv_id, turns``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).cast(TURNS).alias("turns")))


def sequences(gathered: DataFrame) -> DataFrame:
    """``conv_id``; the ``keys`` of its beginnings, in a row; the ``words`` in each turn; ``key``, that of the
    whole conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("key", pa.binary()), ("keys", pa.binary()), ("words", pa.list_(pa.int32()))])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"]):
                key, keys, words = b"", [], []
                for turn in turns.as_py() or ():
                    role, text = (turn["role"] or "").encode(), (turn["text"] or "").encode()
                    key = blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=KEY).digest()
                    keys.append(key)
                    words.append(len(text.split()))
                rows.append((conv_id, key, b"".join(keys), words))
            yield to_batch(dict(zip(schema.names, zip(*rows))) if rows else dict.fromkeys(schema.names, []), schema)

    return gathered.select("conv_id", "turns").mapInArrow(digest, "conv_id long, key binary, keys binary, words array<int>")


def peel(ended: list[dict], top: int) -> list[dict]:
    """All nodes from depth ``top`` on that the different sequences ``ended`` (conv_id, n_convs, keys, words) have in common."""
    by_depth: dict[int, list[dict]] = {}
    for sequence in ended:
        by_depth.setdefault(len(sequence["words"]), []).append(sequence | {"n_leaves": 0, "saved_tokens": 0, "child": 0})
    done, surviving = [], []
    for depth in range(max(by_depth), top - 1, -1):
        nodes: dict[bytes, dict] = {}
        for part in surviving + by_depth.get(depth, []):
            key = part["keys"][KEY * (depth - 1):KEY * depth] if depth else b""
            node = nodes.get(key)
            if node is None:
                node = nodes[key] = {"key": key, "depth": depth, "conv_id": part["conv_id"], "parent_conv_id": None,
                                     "keys": part["keys"], "words": part["words"],
                                     "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for count in ("n_convs", "n_leaves", "saved_tokens"):
                node[count] += part[count]
            node["n_children"] += part["child"]
            part["node"] = node
        for part in surviving:
            part["parent_conv_id"] = part.pop("node")["conv_id"]
        for node in nodes.values():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * (node["words"][depth - 1] if depth else 0)
            node["child"] = 1
        surviving = list(nodes.values())
        done += surviving
    return done


def _subtrees(distinct: DataFrame, top: int) -> DataFrame:
    """Nodes from depth ``top`` on. The topmost keep ``keys`` and ``words``, to be peeled further."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        out: list[dict] = []
        for _, members in groupby(rows, key=lambda row: row["branch"]):
            for node in peel(list(members), top):
                above = node["depth"] == top
                out.append(node | {"keys": node["keys"][:KEY * top] if above else None, "words": node["words"][:top] if above else None})
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, NODES)
                out = []
        yield pa.RecordBatch.from_pylist(out, NODES)

    deep = distinct.filter(F.size("words") >= top).select(
        _key_at(top).alias("branch"), "conv_id", "n_convs", "keys", "words")
    return deep.repartition("branch").sortWithinPartitions("branch").mapInArrow(grow, NODE_COLUMNS)


def _key_at(depth: int):
    return F.substring("keys", KEY * (depth - 1) + 1, KEY) if depth else F.lit(b"")


def _deepest_large(distinct: DataFrame) -> int:
    """The greatest depth at which a node has more than ``TASK_CONVERSATIONS`` different members, or -1."""
    at = distinct.select("keys", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("depth"))
    key = F.expr(f"IF(depth = 0, X'', substring(keys, {KEY} * (depth - 1) + 1, {KEY}))")
    sizes = at.groupBy("depth", key.alias("key")).agg(F.count(F.lit(1)).alias("members"))
    deepest = sizes.filter(F.col("members") > TASK_CONVERSATIONS).agg(F.max("depth")).first()[0]
    return -1 if deepest is None else deepest


def trie_nodes(found: DataFrame) -> DataFrame:
    """Nodes of the trie of ``found``, the result of :func:`sequences`.

    ``key`` names the node, ``conv_id`` is its smallest member and ``parent_conv_id`` that of its parent;
    ``depth, n_convs, n_children``; ``n_leaves`` and ``saved_tokens`` cover its subtree. Tokens are
    words, saved where members beyond the first repeat the node's last turn.
    """
    distinct = written(found.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("keys").alias("keys"),
        F.any_value("words").alias("words")), "trie_sequences")
    top = _deepest_large(distinct) + 1
    level = written(_subtrees(distinct, top), "trie_subtrees")
    result = ["key", "depth", *COUNTS, "parent_conv_id"]
    finished = [level.filter(F.col("depth") > top).select(*result)]
    level = level.filter(F.col("depth") == top)
    for depth in range(top - 1, -1, -1):
        none = F.lit(0).cast("long")
        ending = distinct.filter(F.size("words") == depth).select(
            _key_at(depth).alias("key"), "conv_id", "n_convs", none.alias("child"), none.alias("n_leaves"),
            none.alias("saved_tokens"), "keys", "words")
        peeled = level.select(_key_at(depth).alias("key"), "conv_id", "n_convs", F.lit(1).cast("long").alias("child"),
                              "n_leaves", "saved_tokens", "keys", "words")
        again = F.col("words")[depth - 1] if depth else F.lit(0)
        nodes = written(
            peeled.unionByName(ending).groupBy("key").agg(
                F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
                F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
                F.any_value("keys").alias("keys"), F.any_value("words").alias("words"))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * again)
            .withColumn("depth", F.lit(depth).cast("long")).withColumn("parent_conv_id", F.lit(None).cast("long")), "trie_level")
        parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        finished.append(level.drop("parent_conv_id").withColumn("parent", _key_at(depth)).join(parents, "parent").select(*result))
        level = nodes
    finished.append(level.select(*result))
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def id_digests(members: DataFrame) -> DataFrame:
    """``members (key, conv_id)`` to one row per ``key`` with ``ids_sha256``, the digest of its ids in decimal, ascending and
    joined by commas.

    Ids are sorted and written out in ranges, wherever they lie. Only the digest itself, which must read them in
    turn, takes a key's ranges one after another in one task, without holding them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, sha256()
        for batch in batches:
            keys, digests = [], []
            for row_key, text in zip(batch["key"].to_pylist(), batch["ids"]):
                if row_key == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        keys.append(key)
                        digests.append(digest.hexdigest())
                    key, digest = row_key, sha256()
                digest.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ids_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ids_sha256"])

    part = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")
    ids = members.groupBy("key", part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ids.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(run, "key binary, ids_sha256 string")


def conversation_trie(gathered: DataFrame) -> DataFrame:
    """The trie of ``gathered (conv_id, turns)``, and for each node ``ends_sha256``, the digest of the
    ids of the conversations that end there (see :func:`id_digests`)."""
    found = written(sequences(gathered), "conversation_keys")
    digests = id_digests(found.select("key", "conv_id")).withColumnRenamed("ids_sha256", "ends_sha256")
    return trie_nodes(found).join(digests, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest()))).drop("key")
