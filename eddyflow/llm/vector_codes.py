"""Compress vectors to short codes: one codebook entry for each part of a vector.

Every vector is cut into equal parts, and each part position has a codebook whose
entries are moved to the middle of their members for a few rounds.  The members
live where their entry is: rows are partitioned by position, entry and a salt that
spreads popular entries.  Each partition sums up its own members, so an update
moves only sums, and a round shuffles only the parts whose entry has changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.common import send_code, shared_lookup
from eddyflow.sources.tables import read_table

send_code(__name__)

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Larger components could overflow the exact integer distances.
LARGEST = 1 << 20
#: An entry's members are salted to groups of at most about this many.
GROUP_ROWS = 1000

_PLACED = "row bigint, position int, entry int, next int, error bigint, part array<bigint>"


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Give ``vec_id``, ``label``, ``whole`` (scaled integer components) and a unique ``row``."""
    fine = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(column) > 0)
    whole = F.transform(column, lambda x: F.floor(x * SCALE).cast("bigint"))
    # Checkpointed, as the row numbers must not change when a task runs again.
    return (
        vectors.where(fine).select("vec_id", "label", whole.alias("whole"))
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )


def nearest(parts: np.ndarray, position: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and its squared distance."""
    entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for p in np.unique(position):
        rows = np.flatnonzero(position == p)
        for at in range(0, len(rows), 4096):
            some = rows[at : at + 4096]
            distance = ((parts[some, None, :] - books[p]) ** 2).sum(axis=2)
            entry[some], error[some] = distance.argmin(axis=1), distance.min(axis=1)
    return entry, error


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.reshape(-1)))


def _assigned(row, position, entry, parts: np.ndarray, books: np.ndarray) -> pa.RecordBatch:
    new, error = nearest(parts, position, books)
    ints = (pa.array(c.astype(np.int32)) for c in (position, new if entry is None else entry, new))
    names = ["row", "position", "entry", "next", "error", "part"]
    return pa.RecordBatch.from_arrays([row, *ints, pa.array(error), _lists(parts)], names=names)


def _first_assignment(books: np.ndarray):
    """Cut vectors into their parts and find the entry of each."""
    n_parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch["whole"], n_parts * width).reshape(-1, width)
            row = batch["row"].take(pa.array(np.repeat(np.arange(batch.num_rows), n_parts)))
            yield _assigned(row, np.tile(np.arange(n_parts), batch.num_rows), None, parts, books)

    return run


def _assignment(books: np.ndarray):
    """Find the entry of each part anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry = batch["position"].to_numpy(), batch["entry"].to_numpy()
            yield _assigned(batch["row"], position, entry, _matrix(batch["part"], books.shape[2]), books)

    return run


def _sums(shape: tuple[int, int, int]):
    """Sum up the members of each entry; one row for each entry with members in the partition."""
    n_parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * entries, width + 1), np.int64)
        for batch in batches:
            key = batch["position"].to_numpy().astype(np.int64) * entries + batch["entry"].to_numpy()
            members = np.column_stack([np.ones(len(key), np.int64), _matrix(batch["part"], width)])
            np.add.at(total, key, members)
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), _lists(total[used])], names=["key", "sums"])

    return run


def updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move each entry to the mean of its members, rounded down; one without members stays.

    The driver gets one row for each entry that has members.
    """
    sums = members.select("position", "entry", "part").mapInArrow(_sums(books.shape), "key bigint, sums array<bigint>")
    each = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2] + 1)]
    new = books.copy()
    for key, count, *total in sums.groupBy("key").agg(*each).collect():
        new[divmod(key, books.shape[1])] = np.array(total) // count
    return new


def first_books(vectors: DataFrame, n_parts: int, entries: int) -> np.ndarray:
    """Codebooks made of the vectors with the smallest ids, as position, entry, component."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").collect()
    return np.array([r.whole for r in first], np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)


def compress_vectors(
    vectors: DataFrame, column: str = "embedding", n_parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode each one.

    ``vectors`` has ``vec_id``, ``label`` and the vector ``column``.  Returns a table of
    ``vec_id``, ``label``, ``codes`` (an entry for each part) and ``error`` (squared
    distance to the entries, in steps of 1/256), and the codebooks by position,
    entry and component.

    Vectors that are null or empty, or hold a null, non-finite or huge (over a million)
    component, are left out, and so are those of another length than the vector
    with the smallest id.  Fewer vectors than ``entries`` give smaller codebooks.
    Repeated rows and ids are encoded each; null ids come last.  An empty table
    gives no rows and no codebooks; other columns are not read.
    """
    kept = usable_vectors(vectors, column)
    size = F.size("whole")
    shape = kept.agg(F.count(F.lit(1)), F.min(F.struct(F.isnull("vec_id"), "vec_id", size.alias("size")))).first()
    if not shape[0]:
        none = kept.select("vec_id", "label", F.array(F.lit(0)).alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return none.limit(0), np.zeros((n_parts, 0, 0), np.int64)
    if shape[1]["size"] % n_parts:
        raise ValueError(f"vectors of {shape[1]['size']} components cannot be cut into {n_parts} equal parts")
    kept = kept.where(size == shape[1]["size"])
    books = first_books(kept, n_parts, entries)

    salt = F.pmod(F.xxhash64("row"), F.lit(shape[0] // GROUP_ROWS + 1))
    members = kept.select("row", "whole").mapInArrow(_first_assignment(books), _PLACED)
    members = members.repartition("position", "entry", salt).checkpoint()
    for n in range(rounds):
        books = updated(members, books)
        assigned = members.mapInArrow(_assignment(books), _PLACED)
        if n + 1 < rounds:
            assigned.persist()
            moving = assigned.where("next <> entry").withColumn("entry", F.col("next"))
            members = assigned.where("next = entry").union(moving.repartition("position", "entry", salt)).checkpoint()
            assigned.unpersist()
        else:
            members = assigned

    found = members.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("position", "next"))).alias("parts"), F.sum("error").alias("error")
    )
    return kept.join(found, "row").select("vec_id", "label", F.col("parts.next").alias("codes"), "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    coded = coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error").checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(shared_lookup(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
