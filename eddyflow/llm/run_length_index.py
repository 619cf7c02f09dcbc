"""Remove repeated passages with a run-length compressed Burrows-Wheeler transform.

A suffix array puts equal passages next to each other; the transform lists the
byte before each suffix in that order.  In a repetitive text it consists of few
long runs of one byte.  Only the ends of runs need a sample of how far a suffix
agrees with its neighbour: inside a run, stepping one byte on in the text makes
the match one byte shorter.  So the samples, streamed along the text, give every
place its longest match anywhere else, and those of full length are removed.

Anchors (see :mod:`eddyflow.llm.anchors`) choose what to index and deal it to
tasks, so that each index is small and no passage is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.anchors import by_anchor, covered, keyed, repeated_spans
from eddyflow.llm.common import send_code
from eddyflow.sources.tables import read_table

send_code(__name__)

INDEX_BYTES = 1 << 16  # small enough to be sorted in a processor's cache


def match_lengths(parts: list[bytes]) -> np.ndarray:
    """For each byte of the parts, in order, the longest match with any other place.

    Matches end with their part.  Each part is followed by a separator of its own,
    whose place is included.
    """
    n = sum(map(len, parts)) + len(parts)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + len(parts)
    text[ends] = np.arange(len(parts))

    # Rank the suffixes by their first 1, 2, 4, ... symbols until all ranks differ.
    ranks, span = [np.unique(text, return_inverse=True)[1]], 1
    while ranks[-1].max() + 1 < n:
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[:-span] += ranks[-1][span:] + 1
        order = np.argsort(key)
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
        ranks.append(rank)
        span *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[ranks[-1]] = np.arange(n)

    before = np.where(suffixes > 0, text[suffixes - 1], -1)
    ends_run = np.flatnonzero(before[1:] != before[:-1])  # between this suffix and the next
    a, b = suffixes[ends_run].copy(), suffixes[ends_run + 1].copy()
    sample = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(len(a), bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        step = same * (1 << level)
        sample, a, b = sample + step, a + step, b + step

    longest = np.zeros(n, np.int64)
    for edge, lone in ((suffixes[ends_run], suffixes[-1]), (suffixes[ends_run + 1], suffixes[0])):
        # The first or last suffix has no neighbour on that side.
        at, length = np.r_[edge, lone], np.r_[sample, 0]
        until = np.full(n, -1, np.int64)
        until[at] = at + length
        latest = np.maximum.accumulate(np.where(until >= 0, np.arange(n), -1))
        reach = np.where(latest >= 0, until[latest], 0)
        longest = np.maximum(longest, reach - np.arange(n))
    return longest


def _index(length: int):
    """Index the contents of each anchor and return their spans that occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("low", pa.int64())]))
        for table in by_anchor(batches, INDEX_BYTES, rows=50):
            contents = table["content"].to_pylist()
            found = match_lengths(contents) >= length
            rows, at = [], 0
            for content, copies in zip(contents, table["copies"].to_pylist()):
                starts = found[at : at + len(content)]
                at += len(content) + 1
                if copies > 1:
                    rows.append([{"a": 0, "b": len(content)}])
                    continue
                edges = np.flatnonzero(np.diff(starts, prepend=False, append=False))
                rows.append([{"a": int(a), "b": int(b) + length - 1} for a, b in zip(edges[::2], edges[1::2])])
            yield from pa.table(
                {"anchor": table["anchor"], "hash": table["hash"], "marks": pa.array(rows, kind)}
            ).to_batches()

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400, split: int = 20_000) -> DataFrame:
    """Remove every byte that lies in a passage of ``length`` bytes that also starts elsewhere.

    Texts are judged as UTF-8, each on its own, so no passage spans two of them;
    repeats within a text count.  ``split`` bounds the contents that one index
    has to hold.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    remaining bytes (a cut may split a character).

    A null text is empty.  Texts shorter than ``length`` stay whole.  Rows that
    repeat a ``doc_id`` or a whole row are documents of their own.  An empty table
    gives no rows; other columns are not read.
    """
    texts = keyed(docs)

    def reader():
        return lambda texts: (np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8) for t in texts)

    def cut(text: str):
        data = text.encode("utf-8", "surrogatepass")
        return lambda a, b: data[a:b]

    # Long anchors keep common phrases apart; a passage may be too short for them.
    run = 1 << max(0, (length // 3).bit_length() - 1)
    spans = repeated_spans(texts, reader, length, run, cut, _index(length), split, later_only=False)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, rows = batch.slice(at, 200), []
                for text, removed in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                    gone = covered(removed, len(data))
                    runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone)) if len(gone) else 0
                    rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
                n, removed, runs, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, pa.int64()) for c in (n, removed, runs)), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return (
        texts.join(spans, ["id", "tag"], "left")
        .select(F.nullif("id", F.lit(-(2**63))).alias("doc_id"), "text", "spans")
        .mapInArrow(keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too.

    In ``text`` the bytes of a character that was cut in two become U+FFFD.
    """
    left = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
