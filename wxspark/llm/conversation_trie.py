"""A trie of conversations: which beginnings they share, and what sharing them saves.

Every beginning of a conversation has a key, chained over its turns. Conversations
with the same turns are one path. Paths are kept in containers, one for each
head of the trie; a container of too many paths bursts by the next turns, and its
beginnings become heads themselves. What is left in a container is sorted and
swept into nodes by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .arrays import Spans
from .tables import saved

#: Paths of a container, at most, unless one conversation goes on where another ends.
CONTAINER = 1_000
#: Conversation ids are digested in chunks of 2 to this power.
CHUNK_BITS = 12
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NOTHING = hashlib.sha256().hexdigest()


def paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, keys, chars): the key of each beginning of a conversation, from the empty one, and the length of its last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("id"), F.length(text).alias("chars"))
    lists = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    lists = ids.where("conv_id is not null").select("conv_id").distinct().join(lists, "conv_id", "full")
    lists = lists.select("conv_id", F.col("turns.id").alias("keys"), F.col("turns.chars").alias("chars"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, chars = [], []
            for own, sizes in zip(batch.column("keys"), batch.column("chars"), strict=True):
                own = np.array(own.as_py() or [], np.int64).view(np.uint64)
                keys.append(Spans(own).of(np.zeros(len(own) + 1, int), np.arange(len(own) + 1)).view(np.int64))
                chars.append([0, *(sizes.as_py() or [])])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(keys, pa.list_(pa.int64())), pa.array(chars, pa.list_(pa.int64()))], ["conv_id", "keys", "chars"])

    return lists.mapInArrow(chain, "conv_id long, keys array<long>, chars array<long>")


def endings(found: DataFrame) -> DataFrame:
    """For each different path: ``conv_id``, the smallest of its conversations, their number ``n`` and the digest of their ids.

    A digest is read in one go, so ids are joined in chunks first; memory holds
    one batch of chunks, however many conversations are equal.
    """
    chunk = found.groupBy(F.element_at("keys", -1).alias("key"), F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
    chunks = chunk.agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    chunks = chunks.select("key", "chunk", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, count, sha = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for x in batch.to_pylist():
                if x["key"] != key:
                    if count:
                        done.append((first, count, sha.hexdigest()))
                    key, first, count, sha = x["key"], x["first"], 0, hashlib.sha256()
                sha.update(("," * (count > 0) + x["ids"]).encode())
                count += x["n"]
            yield rows(done)
        yield rows([(first, count, sha.hexdigest())] if count else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("conv_id", "n", "digest"), x, strict=True)) for x in done], pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("digest", pa.string())]))

    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(digest, "conv_id long, n long, digest string")


def sweep(depth: int, rows: list[dict]) -> list[dict]:
    """The nodes of a container, from its head at ``depth``; ``rows`` are its different paths in order of their keys."""
    nodes: list[dict] = []
    chars: list[int] = []
    above: list[int] = []
    way: list[int] = []
    for x in rows:
        keys = x["keys"]
        while way and (depth + len(way) > len(keys) or nodes[way[-1]]["key"] != keys[depth + len(way) - 1]):
            way.pop()
        for at in range(depth + len(way), len(keys)):
            above.append(way[-1] if way else -1)
            way.append(len(nodes))
            chars.append(x["chars"][at])
            nodes.append(
                {"key": keys[at], "depth": at, "conv_id": x["conv_id"], "parent_conv_id": None, "n_convs": 0}
                | {"n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NOTHING, "parent": None, "path": None}
            )
        nodes[way[-1]] |= {"ends_sha256": x["digest"], "n_convs": x["n"], "conv_id": min(nodes[way[-1]]["conv_id"], x["conv_id"])}
    for i in range(len(nodes) - 1, -1, -1):
        own = nodes[i]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * chars[i]
        if above[i] >= 0:
            parent = nodes[above[i]]
            parent["conv_id"] = min(parent["conv_id"], own["conv_id"])
            parent["n_children"] += 1
            for x in ("n_convs", "n_leaves", "saved_tokens"):
                parent[x] += own[x]
    for own, parent in zip(nodes[1:], above[1:], strict=True):
        own["parent_conv_id"] = nodes[parent]["conv_id"]
    if depth:
        nodes[0] |= {"parent": rows[0]["keys"][depth - 1], "path": rows[0]["keys"][:depth]}
    return nodes


def sweep_containers(settled: DataFrame) -> DataFrame:
    """The nodes of all containers; the first of each has a ``path``, the heads above it, and ``parent``, the last of them."""
    kind = pa.schema([*((x, pa.string() if x == "ends_sha256" else pa.int64()) for x in [*COLUMNS, "parent"]), ("path", pa.list_(pa.int64()))])

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x for batch in batches for x in batch.to_pylist())
        waiting: list[dict] = []
        for (_, depth), own in groupby(rows, lambda x: (x["head"], x["depth"])):
            waiting += sweep(depth, list(own))
            if len(waiting) > 10_000:
                yield pa.RecordBatch.from_pylist(waiting, kind)
                waiting = []
        yield pa.RecordBatch.from_pylist(waiting, kind)

    return settled.repartition("head").sortWithinPartitions("head", "keys").mapInArrow(nodes_of, from_arrow_schema(kind))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """All beginnings of conversations (conv_id, turn, role, text), each as a node of a trie.

    A conversation's turns are in order of ``turn``, nulls first; turns that share
    a number are in order of role, then of a hash. A null role or text is empty.
    ``ids`` may name further conversations, which have no turns. Rows without a
    conv_id belong to no conversation. Repeated rows are turns of their own.

    Returns for each node ``conv_id``, its smallest member, ``depth`` (0 for the
    root), ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (of its subtree), ``saved_tokens`` (characters that its subtree
    holds once instead of once for each member) and ``ends_sha256`` of the
    comma-joined ids that end there. Without conversations, there is no root.

    One task handles the turns of a conversation as one row, 20 bytes a turn.
    """
    found = saved(paths(turns, turns if ids is None else ids), "paths")
    different = endings(found).join(found, "conv_id")
    waiting = saved(different.withColumn("depth", F.lit(0)), "waiting")
    heads, settled, step = None, None, 1
    while True:
        head = F.get("keys", F.col("depth"))
        full = waiting.groupBy(head.alias("head")).count().where(F.col("count") > container).select("head", F.lit(True).alias("full"))
        marked = saved(waiting.withColumn("head", head).join(full, "head", "left"), "marked")
        small = marked.where("full is null").drop("full")
        settled = small if settled is None else settled.unionByName(small)
        if marked.where("full").isEmpty():
            break
        burst = marked.where("full").drop("full", "head")
        # The beginnings within the next turns become heads; longer paths go on in new containers.
        upto = F.least(F.size("keys") - 1, F.col("depth") + step - 1)
        each = burst.withColumn("at", F.explode(F.sequence("depth", upto)))
        own = each.groupBy(F.get("keys", F.col("at")).alias("key")).agg(
            F.max("at").cast("long").alias("depth"),
            F.max(F.when(F.col("at") > 0, F.get("keys", F.col("at") - 1))).alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n").alias("n_convs"),
            F.max(F.get("chars", F.col("at"))).alias("chars"),
            F.max(F.when(F.col("at") == F.size("keys") - 1, F.col("digest"))).alias("digest"),
        )
        heads = own if heads is None else heads.unionByName(own)
        waiting = saved(burst.withColumn("depth", F.col("depth") + step).where(F.size("keys") > F.col("depth")), "waiting")
        step *= 2
    nodes = saved(sweep_containers(settled), "nodes")
    if heads is None:
        return nodes.select(*COLUMNS)

    # Heads and the first nodes of containers: what they hold counts for all heads on their way from the root.
    tops = nodes.where("path is not null")
    heads = saved(heads, "heads")
    children = heads.select("parent").union(tops.select("parent")).groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    heads = heads.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    ways = heads.join(found.select("conv_id", "keys"), "conv_id").select(
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        F.slice("keys", 1, F.col("depth").cast("int") + 1).alias("path"),
    )
    ways = ways.union(tops.select("saved_tokens", "n_leaves", "path")).select("saved", "leaves", F.explode("path").alias("key"))
    sums = ways.groupBy("key").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    upper = heads.join(sums, "key").withColumn("ends_sha256", F.coalesce("digest", F.lit(NOTHING)))
    names = ["parent", *(x for x in COLUMNS if x != "parent_conv_id")]
    above = heads.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = upper.select(*names).union(tops.select(*names)).join(above, "parent", "left")
    return nodes.where("path is null").select(*COLUMNS).union(joined.select(*COLUMNS))
