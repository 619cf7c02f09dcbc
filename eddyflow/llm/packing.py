"""Tokenize documents and pack them into training sequences."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.common import send_code, shared_lookup
from eddyflow.llm.cutting_stock import plan_sequences
from eddyflow.sources.tables import read_table

send_code(__name__)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Piece lengths are planned in steps of this many tokens.
STEP = 8

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, spaces.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: Unicode's white space, as in the pattern above; Python's own ``\s`` takes four more characters.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: tiktoken remembers each character of a run that has text after it, and panics at a million.
LONG_RUN = 100_000
_LONG_RUNS = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_RUN},}}")


def read_ranks(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Read the tokens of a byte-level BPE file as bytes with their ids, and its special tokens as text.

    Such files write each byte as a printable character: itself where it is
    printable, else the next free one from code point 256 on.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        data = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}, special


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(encoding, text: str) -> list[int]:
    """The ids of a text with special tokens and white-space runs of any length.

    A long run is encoded on its own.  That changes no id: a run is a piece by
    itself, except for its last character, which belongs to the text after it
    unless that is a special token.
    """
    ids, at, special = [], 0, tuple(encoding.special_tokens_set)
    for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
        whole = run.end() == len(text) or text.startswith(special, run.end())
        end = run.end() if whole else run.end() - 1
        ids += encoding.encode(text[at : run.start()], allowed_special="all")
        ids += encoding.encode(text[run.start() : end], allowed_special="all")
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def token_ids(docs: DataFrame, tokenizer_json: str, row) -> "callable":
    """A function for ``mapInArrow``: tokenizes ``text`` and hands (doc_id, ids) to ``row``.

    The ids equal those of the tokenizers library for the same file; tiktoken
    merges the same vocabulary several times faster.  The text of a special token
    gets that token's id.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, special = tokens.value
        encoding = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = (
                    np.array([*encode(encoding, t or ""), END_OF_DOCUMENT], "<u4")
                    for t in part["text"].to_pylist()
                )
                yield row(part["doc_id"], ids)

    return run


def _piece_batch(doc_ids: pa.Array, documents: Iterator[np.ndarray]) -> pa.RecordBatch:
    rows = [
        (n, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
        for n, ids in enumerate(documents)
        for start in range(0, len(ids), SEQUENCE_TOKENS)
        for piece in [ids[start : start + SEQUENCE_TOKENS]]
    ]
    n, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(n), *columns], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    )


def _with_rank(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each ``size`` from 0, without bringing a size into one task.

    ``pieces`` is checkpointed, so its partitions and their order are fixed: a
    piece's rank is its place in its partition after all earlier partitions.
    """
    row = F.monotonically_increasing_id()
    marked = pieces.withColumn("row", row).withColumn("part", F.shiftright("row", 33))
    counts = marked.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).checkpoint()
    place = F.row_number().over(Window.partitionBy("part", "size").orderBy("row")) - 1
    return marked.withColumn("place", place).join(shared_lookup(offsets), ["part", "size"]).withColumn(
        "rank", F.col("place") + F.col("before")
    )


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has ``length`` (1 to 1024) and any other columns, which are passed
    on; it is read several times, so give a checkpointed table.  Pieces fill a
    sequence from 0 without gaps.  Equal pieces are packed one by one; an empty
    table gives no rows.
    """
    spark, columns = pieces.sparkSession, [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    sized = pieces.select(*columns, F.ceil(F.col("length") / STEP).cast("int").alias("size"))
    demand = np.zeros(SEQUENCE_TOKENS // STEP, np.int64)
    for r in sized.groupBy("size").count().collect():  # one row per size, 128 at most
        demand[r["size"] - 1] = r["count"]
    rows, first, taken = [], 0, np.zeros_like(demand)
    for times, pattern in plan_sequences(demand):
        for i in np.flatnonzero(pattern):
            rows.append((int(i) + 1, int(taken[i]), int(taken[i] + times * pattern[i]), int(pattern[i]), first))
            taken[i] += times * pattern[i]
        first += times
    plan = spark.createDataFrame(rows, "plan_size int, from_rank bigint, to_rank bigint, each int, first bigint")
    ranked = _with_rank(sized)
    fits = (
        (ranked["size"] == plan["plan_size"]) & (ranked["rank"] >= plan["from_rank"]) & (ranked["rank"] < plan["to_rank"])
    )
    # The plan has a few hundred rows, as it depends on the number of sizes only.
    placed = ranked.join(F.broadcast(plan), fits).withColumn(
        "sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each"))
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` and pack all tokens into sequences of at most 1024.

    Each document gets id 0 at its end and is cut every 1024 tokens; only its
    last piece shares a sequence with others.  Returns one row per piece:
    ``doc_id``, ``start`` (tokens before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset``.  A null or empty text is one
    token, the end.  Repeated rows are packed each.  An empty table gives no rows;
    other columns are not read.
    """
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    texts = docs.select("doc_id", "text")
    pieces = texts.mapInArrow(token_ids(texts, tokenizer_json, _piece_batch), schema).checkpoint()
    return pack(pieces)


def sequences(docs: DataFrame, packed: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write the sequences out: ``sequence_id``, ``ids`` and ``n_tokens``, how many of the ids are not padding.

    Sequences are padded with id 0 to 1024, except those whose length is a power of two.
    ``packed`` comes from :func:`pack_documents` for the same documents, whose
    ``doc_id`` must not repeat.  The documents are tokenized again, which costs
    less than keeping all tokens while the plan is made.
    """

    def batch(doc_ids: pa.Array, documents: Iterator[np.ndarray]) -> pa.RecordBatch:
        ids = [*documents]
        cut = [(n, s, x[s : s + SEQUENCE_TOKENS]) for n, x in enumerate(ids) for s in range(0, len(x), SEQUENCE_TOKENS)]
        n, start, pieces = zip(*cut)
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(n)), pa.array(start, pa.int64()), pa.array(pieces, pa.list_(pa.int32()))],
            names=["doc_id", "start", "ids"],
        )

    texts = docs.select("doc_id", "text")
    pieces = texts.mapInArrow(token_ids(texts, tokenizer_json, batch), "doc_id bigint, start bigint, ids array<int>")
    padded = F.concat("ids", F.array_repeat(F.lit(0), SEQUENCE_TOKENS - F.col("n_tokens")))
    return (
        pieces.join(packed.select("doc_id", "start", "sequence_id", "offset"), ["doc_id", "start"])
        .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
        .select("sequence_id", F.flatten("p.ids").alias("ids"))
        .withColumn("n_tokens", F.size("ids"))
        .withColumn("ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded))
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_json: str | None = None) -> DataFrame:
    """Pack all documents; the tokenizer file defaults to one in the folder TOKENIZER_DIR."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json or default_tokenizer())
