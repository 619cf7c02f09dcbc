"""Remove passages that an earlier document has, with prefix-partitioned suffix trees.

One suffix tree of a corpus would fit no machine.  But suffixes that begin alike
lie in one subtree, so they can be dealt out by prefix, and each subtree is built
alone.  Here the prefix is the anchor of a segment; where too many segments share
an anchor, the prefix grows to the whole window.  In a subtree, an inner node as
deep as the window stands for a passage that occurs at all places below it, and
the lowest document below it is the one that keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.anchors import by_anchor, covered, keyed, repeated_spans
from eddyflow.llm.common import send_code
from eddyflow.llm.word_hashes import WordHasher
from eddyflow.sources.tables import read_table

send_code(__name__)

TREE_BYTES = 1 << 23


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; bytes are split at ASCII white space only."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def first_owners(words: np.ndarray, owners: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For the window of ``length`` words at each start, the lowest owner of an equal one.

    The suffixes, ranked by their first 1, 2, 4, ... words, are the leaves of the
    subtree in order, and an inner node is as deep as the common prefix of the
    leaves beside each other below it.  So the nodes at least ``length`` words deep
    begin where two leaves have a shorter one in common.
    """
    padded = np.append(words, np.zeros(2 * length, words.dtype))
    ranks, span = [np.unique(padded, return_inverse=True)[1].astype(np.int64)], 1
    while span < length:
        pairs = ranks[-1][:-span] * len(padded) + ranks[-1][span:]
        ranks.append(np.unique(pairs, return_inverse=True)[1])
        span *= 2
    order = np.argsort(ranks[-1][starts], kind="stable")
    leaves = starts[order]
    common = np.zeros(len(leaves) - 1, np.int64)
    for rank in reversed(ranks):
        common += span * (rank[leaves[:-1] + common] == rank[leaves[1:] + common]) * (common < length)
        span //= 2
    nodes = np.flatnonzero(np.append(True, common < length))
    lowest = np.minimum.reduceat(owners[order], nodes)
    out = np.empty(len(starts), np.int64)
    out[order] = np.repeat(lowest, np.diff(nodes, append=len(order)))
    return out


def _subtrees(length: int):
    """Build the subtree of each anchor; return each window with the lowest document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for table in by_anchor(batches, TREE_BYTES):
            contents = table["content"].to_pylist()
            sizes = np.array([c.count(b" ") + 1 for c in contents])
            words = hasher.block(b" ".join(contents))[0]
            begins = np.cumsum(sizes) - sizes
            counts = sizes - length + 1
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            owners = np.repeat(table["low"].to_numpy(), counts)
            lowest = first_owners(words, owners, np.repeat(begins, counts) + at, length)
            marks = pa.StructArray.from_arrays(
                [pa.array(at, pa.int32()), pa.array(at + length, pa.int32()), pa.array(lowest)], ["a", "b", "low"]
            )
            offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
            yield from pa.table({
                "anchor": table["anchor"], "hash": table["hash"], "marks": pa.ListArray.from_arrays(offsets, marks),
            }).to_batches()

    return run


def remove_later_passages(docs: DataFrame, length: int = 13, split: int = 50_000) -> DataFrame:
    """Remove every word in a run of ``length`` words that a document with a smaller id has too.

    Words are runs of anything but ASCII white space, unchanged.  ``split`` bounds
    the contents of one subtree.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by
    one space.

    A null text has no words.  Texts of fewer words stay whole.  Repeats within a
    document stay.  A null ``doc_id`` counts as the smallest.  Rows that repeat a
    ``doc_id`` are judged alone and take nothing from each other.  An empty table
    gives no rows; other columns are not read.
    """
    texts = keyed(docs)

    def reader():
        return WordHasher().texts

    def cut(text: str):
        words = split_words(text)
        return lambda a, b: b" ".join(words[a:b])

    spans = repeated_spans(texts, reader, length, 4, cut, _subtrees(length), split, later_only=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, rows = batch.slice(at, 200), []
                for text, removed in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    words = split_words(text)
                    if not removed:
                        rows.append((len(words), 0, b" ".join(words)))
                        continue
                    gone = covered(removed, len(words))
                    edges = np.flatnonzero(np.diff(~gone, prepend=False, append=False)).tolist()
                    kept = b" ".join(b" ".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(words), int(gone.sum()), kept))
                n, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return (
        texts.join(spans, ["id", "tag"], "left")
        .select(F.nullif("id", F.lit(-(2**63))).alias("doc_id"), "text", "spans")
        .mapInArrow(keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    )


def documents_without_later_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    left = remove_later_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return left.select("doc_id", "n_words", "n_removed", digest, F.col("kept").alias("text"))
