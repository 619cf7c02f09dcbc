"""Build the trie of conversation openings: which ones are shared, and by how many.

Every turn gets a digest of the conversation up to it, so equal digests mean equal
openings.  Conversations are first grouped by the digests at the end of each block
of several turns.  Most blocks are entered and left by the same conversations, and
all their turns share one count.  Only where several blocks follow the same opening
are the turns inside them compared, to find where they part.

Sorted by their digests, the conversations below a node stand together.  So the
sums over a subtree are differences of running totals, whatever its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyflow.llm.common import BROADCAST_ROWS, send_code

send_code(__name__)

#: Bytes of the digest of an opening.
DIGEST = 16
BLOCK_TURNS = 4
#: Conversation ids that differ in these low bits only are written out together.
LISTED_BITS = 16
ROOT = b""


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 200) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, at_once):
            yield from batch.slice(at, at_once).to_pylist()


def opening_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path``, ``chars``.

    ``path`` holds the digests of the first turn, the first two turns, and so on;
    ``chars`` the number of characters of each turn's text.
    """

    def paths(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, said in groupby(rows, key=lambda r: r["conv_id"]):
            so_far, path, chars = hashlib.blake2b(digest_size=DIGEST), [], []
            for turn in said:
                role, text = turn["role"] or "", turn["text"] or ""
                for part in (role, text):
                    data = part.encode("utf-8", "surrogatepass")
                    so_far.update(len(data).to_bytes(8, "little") + data)
                path.append(so_far.digest())
                chars.append(len(text))
            yield conv_id, b"".join(path), chars

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"conv_id": pa.int64(), "path": pa.binary(), "chars": pa.list_(pa.int64())}
        found = paths(_rows(batches))
        while held := list(islice(found, 1000)):
            columns = [pa.array(c, t) for c, t in zip(zip(*held), kinds.values())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kinds])

    ordered = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id bigint, path binary, chars array<bigint>"
    )


def _digest_at(path: Column, depth: Column) -> Column:
    """The digest of the first ``depth`` turns; that of none is empty."""
    return F.when(depth > 0, F.substring(path, (depth - 1) * DIGEST + 1, F.lit(DIGEST))).otherwise(F.lit(ROOT))


def join_many_to_one(many: DataFrame, one: DataFrame, key: str, count: str) -> DataFrame:
    """Join on ``key``, unique in ``one``, whose ``count`` tells how many rows of ``many`` have it.

    Keys with over a hundred-thousandth of all rows, which are fewer than a hundred
    thousand, are sent to every executor; the others are shuffled.
    """
    rows = one.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * BROADCAST_ROWS > rows
    hot = one.where(often).drop(count)
    spread = many.join(F.broadcast(hot.select(key)), key, "left_anti").join(one.where(~often).drop(count), key)
    return many.join(F.broadcast(hot), key).unionByName(spread)


def shared_openings(sequences: DataFrame, block_turns: int) -> DataFrame:
    """One row per node below the root: ``node``, ``parent``, ``depth``, ``chars``, ``n_convs``, ``conv_id``, ``low``, ``high``.

    ``sequences`` has a row for each different conversation, with ``place``, its
    place in their order; ``low`` and ``high`` are the first and last place below
    the node.
    """
    start = F.col("start")
    end = F.least(start + block_turns, "turns")
    counts = [F.sum("n_convs").alias("n_convs"), *(F.min(c).alias(c) for c in ("conv_id", "low")), F.max("high").alias("high")]
    blocks = (
        sequences.where("turns > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("turns") - 1, F.lit(block_turns))).alias("start"))
        .select(
            "n_convs", "conv_id", F.col("place").alias("low"), F.col("place").alias("high"), "start",
            _digest_at(F.col("path"), start).alias("before"), _digest_at(F.col("path"), end).alias("after"),
            F.substring("path", start * DIGEST + 1, (end - start) * DIGEST).alias("digests"),
            F.slice("chars", start + 1, end - start).alias("chars"),
        )
        # Equal digests after a block mean equal turns in it.
        .groupBy("start", "before", "after").agg(*counts, F.min("digests").alias("digests"), F.min("chars").alias("chars"))
        .checkpoint()
    )

    def nodes(rows: DataFrame) -> DataFrame:
        at = F.col("at")
        return rows.select("*", F.posexplode("chars").alias("at", "said")).select(
            F.substring("digests", at * DIGEST + 1, F.lit(DIGEST)).alias("node"),
            F.when(at > 0, _digest_at(F.col("digests"), at)).otherwise(F.col("before")).alias("parent"),
            (F.col("start") + at + 1).alias("depth"), F.col("said").alias("chars"), "n_convs", "conv_id", "low", "high",
        )

    following = blocks.groupBy("before").agg(F.count(F.lit(1)).alias("ways")).checkpoint()
    kinds = join_many_to_one(blocks, following.select("before", (F.col("ways") > 1).alias("parting"), "ways"), "before", "ways")
    parted = nodes(kinds.where("parting")).groupBy("node", "parent", "depth", "chars").agg(*counts)
    return nodes(kinds.where("NOT parting")).unionByName(parted)


def ending_lists(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids: ``node``, ``ends_sha256``.

    Ids are sorted and written out in groups first, so the one task that has to
    read a node's whole list gets few rows, and keeps none of them.
    """
    ids = paths.select(_digest_at(F.col("path"), F.length("path") / DIGEST).alias("node"), "conv_id")
    listed = ids.groupBy("node", F.shiftright("conv_id", LISTED_BITS).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("text")
    )

    def digests(rows: Iterator[dict]) -> Iterator[tuple[bytes, str]]:
        for node, parts in groupby(rows, key=lambda r: r["node"]):
            digest = hashlib.sha256(next(parts)["text"].encode())
            for part in parts:
                digest.update(b"," + part["text"].encode())
            yield node, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = digests(_rows(batches))
        while held := list(islice(found, 1000)):
            nodes, hashes = zip(*held)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes)], names=["node", "ends_sha256"])

    return listed.repartition("node").sortWithinPartitions("node", "part").mapInArrow(run, "node binary, ends_sha256 string")


def running_totals(sums: DataFrame, names: list[str], bucket: int = 1 << 16) -> DataFrame:
    """Running totals by ``place``, summed up within buckets first and then over the buckets."""
    key = F.floor(F.col("place") / bucket)
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("bucket").orderBy("place")
    sums = sums.withColumn("bucket", key)
    earlier = sums.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).select(
        "bucket", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(f"{n}_before") for n in names]
    )
    return sums.select("bucket", "place", *[F.sum(n).over(inside).alias(n) for n in names]).join(earlier, "bucket").select(
        "place", *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in names]
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Return one row for each different opening of ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``.  ``conversations`` may name more
    ``conv_id``, which count as conversations without turns unless they have some.
    The columns are:

    * ``conv_id``, the smallest conversation that starts so, and ``depth``, its turns;
    * ``parent_conv_id``, that of the opening without its last turn (null for the empty one);
    * ``n_convs``, conversations that start so, and ``n_children``, ways to go on by a turn;
    * ``n_leaves``, openings at or below this one that nothing follows;
    * ``saved_tokens``, characters that need no second reading at or below this one;
    * ``ends_sha256``, the hash of the ids of conversations that end here.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated turns
    all count.  Null roles and texts are empty.  Rows with a null ``conv_id`` belong
    to no conversation.  No conversations give no rows; other columns are not read.
    """
    paths = opening_paths(turns).checkpoint()
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left_anti")
        none = F.array().cast("array<bigint>")
        paths = paths.union(silent.select("conv_id", F.lit(ROOT), none)).checkpoint()
    # Range partitions and the rows in them follow the order, so the row number does too.
    sequences = (
        paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("chars").alias("chars"))
        .orderBy("path").select("*", F.size("chars").alias("turns"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    root = sequences.agg(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"),
        F.lit(0).cast("bigint").alias("chars"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.min("place").alias("low"), F.max("place").alias("high"),
    ).where("n_convs > 0")
    nodes = shared_openings(sequences, block_turns).unionByName(root).checkpoint()

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns({
        "leaf": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("chars"),
    }).checkpoint()
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = join_many_to_one(nodes.where("depth > 0").select("node", "parent"), above, "parent", "n_children")
    parents = below.select("node", "parent_conv_id")

    # A node belongs to the first conversation below it: its subtree is the rest of that
    # one and all that belongs to the others.
    sums = ["leaf", "saved"]
    deeper = Window.partitionBy("low").orderBy(F.desc("depth"))
    totals = running_totals(nodes.groupBy(F.col("low").alias("place")).agg(*[F.sum(s).alias(s) for s in sums]), sums).checkpoint()

    def total_at(name: str) -> DataFrame:
        return totals.select(F.col("place").alias(name), *[F.col(s).alias(f"{s}_{name}") for s in sums])

    rest = {f"{s}_own": F.sum(s).over(deeper) for s in sums}
    summed = nodes.withColumns(rest).join(total_at("low"), "low").join(total_at("high"), "high")

    def subtree(name: str) -> Column:
        return F.col(f"{name}_own") + F.col(f"{name}_high") - F.col(f"{name}_low")

    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return summed.join(parents, "node", "left").join(ending_lists(paths), "node", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
        "n_children", subtree("leaf").alias("n_leaves"), subtree("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
