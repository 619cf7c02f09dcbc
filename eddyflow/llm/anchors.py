"""Find passages of a fixed length that stand at several places.

To find equal windows of a fixed length, every window names one short run of
symbols inside it, the one with the lowest hash, as its anchor.  Equal windows
name equal anchors at the same distance, so windows whose anchor occurs only once
in the corpus occur only once themselves.  Neighbouring windows mostly share an
anchor; together they form a segment.

Most segments with a repeated anchor are equal as a whole, which a hash of their
content tells without moving any text.  Only where one anchor has different
contents is one copy of each cut out and compared with the others.

An anchor may have too many contents to compare in one task, such as a phrase on
a third of all documents.  There each window of a content goes out alone, named by
a 192-bit digest, and equal ones are summed up before they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.llm.common import send_code
from eddyflow.llm.word_hashes import SpanHasher, mix
from eddyflow.session import work_dir

send_code(__name__)

#: Makes, in each task, a function from texts to the symbols of each.
Reader = Callable[[], Callable[[list], Iterator[np.ndarray]]]


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` (a power of two) values."""
    hashes, step, factor = values, 1, 0x9E3779B97F4A7C15
    while step < length:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        step, factor = step * 2, factor * factor % 2**64
    return mix(hashes)


def segments(values: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, first windows and numbers of windows of the segments of one text.

    ``values`` has a well-mixed number for each symbol.
    """
    if len(values) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = run_hashes(values, run)
    # Half a hash above its place, so that the minimum of a doubling span is its first lowest.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, window - run + 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(place[1:] != place[:-1]) + 1)
    return hashes[place[first]], first, np.append(first[1:], len(place)) - first


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``id``, ``tag``, ``text``: an id without nulls, and a hash that tells repeated ids apart."""
    return docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("tag"), "text")


def repeated_spans(
    docs: DataFrame, reader: Reader, window: int, run: int, cut: Callable[[str], Callable[[int, int], bytes]],
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], split: int, later_only: bool,
) -> DataFrame:
    """Find the spans of each text that are covered by windows which stand elsewhere too.

    ``docs`` comes from :func:`keyed`.  ``cut`` gives a text's content between two
    symbols.  ``compare`` gets the contents of whole anchors, sorted by ``anchor``,
    with ``hash``, ``copies`` and ``low`` (the smallest id that has the content); it
    returns ``anchor``, ``hash`` and ``marks``, the repeated spans in that content with
    the smallest id that has them.  An anchor with more than ``split`` contents is
    split to windows instead.  With ``later_only`` a span counts only in documents
    with a larger id than the smallest that has it.  Returns ``id``, ``tag``, ``spans``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, contents = reader(), SpanHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found, hashes = batch.slice(at, 500), [], []
                for symbols in read(part["text"].to_pylist()):
                    values = mix(symbols.astype(np.uint64) + np.uint64(1))
                    anchor, start, count = segments(values, window, run)
                    hashes.append(contents(values, start, start + count + (window - 1)))
                    found.append((anchor, start, count))
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                anchor, start, count = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(owner), part["tag"].take(owner), pa.array(anchor.view(np.int64)),
                     pa.array(np.concatenate(hashes).view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["id", "tag", "anchor", "hash", "start", "count"],
                )

    everywhere = docs.mapInArrow(find, "id bigint, tag bigint, anchor bigint, hash bigint, start int, count int")
    again = everywhere.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
        (F.min("hash") < F.max("hash")).alias("several"),
    ).where("low < high" if later_only else "n > 1").select("anchor", "several", *["low"] * later_only)
    # Stored first, so that both sides of the join are plain shuffles and a common anchor's part can be split.
    again = again.checkpoint()
    folder = work_dir(docs.sparkSession, "repeated-places")
    everywhere.join(again, "anchor").write.parquet(folder)
    places = docs.sparkSession.read.parquet(folder)

    # One copy of each content, cut out of the first text that has it.
    contents = places.where("several").groupBy("anchor", "hash").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "tag", "start", "count")).alias("first")
    )
    crowds = contents.groupBy("anchor").agg((F.count(F.lit(1)) > split).alias("whole"))
    contents.join(crowds, "anchor").write.parquet(f"{folder}-contents")
    contents = docs.sparkSession.read.parquet(f"{folder}-contents")
    kinds = {
        "anchor": pa.int64(), "hash": pa.int64(), "copies": pa.int64(), "low": pa.int64(), "at": pa.int32(),
        "content": pa.binary(),
    }

    def pieces(row: dict) -> Iterator[tuple]:
        content = cut(row["text"])
        for f in row["found"]:
            name = f["anchor"], f["hash"], f["copies"], row["id"]
            if not f["whole"]:
                yield *name, None, content(f["start"], f["start"] + f["count"] + window - 1)
                continue
            for at in range(f["count"]):
                data = content(f["start"] + at, f["start"] + at + window)
                yield *name, at, hashlib.blake2b(data, digest_size=24).digest()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = [piece for row in batch.slice(at, 100).to_pylist() for piece in pieces(row)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=[*kinds]
                )

    def cut_out(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy(F.col("first.id").alias("id"), F.col("first.tag").alias("tag")).agg(
            F.collect_list(F.struct("first.start", "first.count", "anchor", "hash", "copies", "whole")).alias("found")
        )
        return docs.join(wanted, ["id", "tag"]).select("id", "tag", "text", "found").mapInArrow(
            extract, "anchor bigint, hash bigint, copies bigint, low bigint, at int, content binary"
        )

    compared = cut_out(contents.where("NOT whole")).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "anchor bigint, hash bigint, marks array<struct<a: int, b: int, low: bigint>>"
    )
    windows = cut_out(contents.where("whole"))
    equal = windows.groupBy("content").agg(F.sum("copies").alias("n"), F.min("low").alias("low")).where("n > 1")
    alone = windows.select("anchor", "hash", "at", "content").join(equal, "content").groupBy("anchor", "hash").agg(
        F.collect_list(F.struct(F.col("at").alias("a"), (F.col("at") + window).alias("b"), "low")).alias("marks")
    )

    def span(a, b):
        return F.struct((F.col("start") + a).alias("a"), (F.col("start") + b).alias("b"))

    marks = F.filter("marks", lambda m: m["low"] < F.col("id")) if later_only else F.col("marks")
    settled = places.where("NOT several AND low < id" if later_only else "NOT several").select(
        "id", "tag", F.array(span(F.lit(0), F.col("count") + (window - 1))).alias("spans")
    )
    checked = places.where("several").join(compared.union(alone), ["anchor", "hash"]).select(
        "id", "tag", F.transform(marks, lambda m: span(m["a"], m["b"])).alias("spans")
    ).where(F.size("spans") > 0)
    return settled.union(checked).groupBy("id", "tag").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def by_anchor(batches: Iterator[pa.RecordBatch], size: int, rows: int = 2000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``anchor`` to tables of about ``size`` bytes that split no anchor.

    Tables grow by ``rows`` rows at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            if held and sum(b.nbytes for b in held) >= size:
                other = part["anchor"].to_numpy() != held[-1]["anchor"][-1].as_py()
                same = int(other.argmax()) if other.any() else len(other)
                held.append(part.slice(0, same))
                if same == len(other):
                    continue
                yield pa.Table.from_batches(held)
                held, part = [], part.slice(same)
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def covered(spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in any of the spans."""
    change = np.zeros(length + 1, np.int64)
    if spans:
        np.add.at(change, [s["a"] for s in spans], 1)
        np.add.at(change, [s["b"] for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
