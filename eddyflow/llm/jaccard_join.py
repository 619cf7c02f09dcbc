"""Join near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash finds the candidates.  For each of several hash functions a document
keeps the smallest hash of its n-grams; two documents agree in one with a chance
equal to their similarity.  Several such values form a band, and documents that
agree in a whole band meet.  The number of bands follows from the recall wanted.

Candidates are verified on their full n-gram sets, without writing pairs.
Documents with equal sets stand behind one of them.  Those that met, directly or
through others, form a group, and a group is compared block by block: each block
returns how many documents each one is linked to, and just enough links to tell
which belong together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.common import send_code
from eddyflow.llm.components import components
from eddyflow.llm.word_hashes import WordHasher, mix, windows
from eddyflow.session import work_dir
from eddyflow.sources.tables import read_table

send_code(__name__)

GROUP_BLOCK = 512  # documents of a group that one task compares with as many others


def band_count(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` values that find a pair of this similarity with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def signatures(docs: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """N-gram sets and band hashes: ``doc_id``, ``grams`` (sorted 32-bit hashes), ``set_a``, ``set_b``, ``bands``.

    A text with fewer words than an n-gram has one n-gram, all its words; a text
    without words has none, and no bands.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("grams", pa.list_(pa.int32())), ("set_a", pa.int64()), ("set_b", pa.int64()),
        ("bands", pa.list_(pa.int64())),
    ])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        factors = np.random.default_rng(5).integers(1, 2**31, bands * rows, np.uint64).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, out = batch.slice(at, 1000), []
                for words in hasher.texts(part["text"].to_pylist()):
                    grams = windows(words, min(ngram, len(words))) if len(words) else words
                    grams = np.unique((grams >> np.uint64(32)).astype(np.uint32))
                    wide = mix(grams.astype(np.uint64) + np.uint64(1))
                    low = (wide & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                    lowest = [int((low * f).min()) for f in factors] if len(grams) else []
                    keys = np.zeros(bands if lowest else 0, np.uint64)
                    for r in range(rows if lowest else 0):
                        keys = mix(keys * np.uint64(31) + np.array(lowest[r::rows], np.uint64) + np.uint64(r + 1))
                    out.append((
                        grams.view(np.int32), wide.sum(dtype=np.uint64).view(np.int64),
                        np.bitwise_xor.reduce(wide * np.uint64(0x9E3779B97F4A7C15)).view(np.int64), keys.view(np.int64),
                    ))
                grams, a, b, keys = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, t.type) for c, t in zip((grams, a, b, keys), list(schema)[1:]))],
                    schema=schema,
                )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, grams array<int>, set_a bigint, set_b bigint, bands array<bigint>"
    )


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a graph (a matrix of links), the first node it is connected to."""
    first = np.arange(len(linked))
    for start in range(len(linked)):
        if first[start] < start:
            continue
        reached = front = np.arange(len(linked)) == start
        while front.any():
            front = linked[front].any(axis=0) & ~reached
            reached = reached | front
        first[reached] = start
    return first


def _compare_groups(members: DataFrame, similarity: float) -> DataFrame:
    """Verify all links within each group.

    Returns, for each document and unit of work, ``row``, ``links`` (similar
    documents, copies included) and ``tied``, a document it is connected to.

    ``members`` has ``component``, ``row``, ``copies``, ``grams``.  A large group is
    dealt into blocks, and each pair of blocks is one unit of work, so that no
    task holds more than two blocks.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK).alias("n"))
    block = F.pmod(F.xxhash64("row"), F.col("n"))
    dealt = (
        members.join(sizes, "component").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select(
            "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
            "block", "row", "copies", "grams",
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for at in range(0, b.num_rows, 200) for r in zip(*(
            c.to_pylist() if n < 6 else map(np.array, c.to_pylist()) for n, c in enumerate(b.slice(at, 200).columns)
        )))
        for (_, i, j), group in groupby(rows, key=lambda r: r[:3]):
            _, _, _, blocks, ids, copies, grams = zip(*group)
            sizes = np.array([*map(len, grams)], np.float32)
            found, column, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(ids)), sizes.astype(int))
            order = np.cumsum(seen > 1) - 1  # n-grams of one document only are shared with none
            keep = seen[column] > 1
            owner, column = owner[keep], order[column[keep]]
            shared = np.zeros((len(ids), len(ids)), np.float32)
            for at in range(0, int((seen > 1).sum()), 4096):
                now = (column >= at) & (column < at + 4096)
                part = np.zeros((len(ids), 4096), np.float32)
                part[owner[now], column[now] - at] = 1
                shared += part @ part.T
            linked = shared >= similarity * (sizes[:, None] + sizes - shared)
            np.fill_diagonal(linked, False)
            if i != j:  # pairs within a block are counted where it meets itself
                linked &= np.array(blocks)[:, None] != np.array(blocks)
            ids = np.array(ids, np.int64)
            yield pa.RecordBatch.from_pydict(
                {"row": ids, "links": linked @ np.array(copies, np.int64), "tied": ids[_forest(linked)]}
            )

    unit = ["component", "i", "j"]
    return dealt.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(
        compare, "row bigint, links bigint, tied bigint"
    )


def meeting_links(met: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents that share a band hash.

    ``met`` has ``row``, ``band``, ``hash``.  Each band hash is led by its first document.
    A document is linked only to the first of its leaders, and its other leaders are
    linked to that one too.  Near copies have the same few leaders, so those links are
    mostly equal, and a large group has about one link per document, not one per band.
    """
    leaders = (
        met.groupBy("band", "hash").agg(F.min("row").alias("leader"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("band", "hash", "leader")
    )
    led = met.join(leaders, ["band", "hash"]).groupBy("row").agg(
        F.min("leader").alias("b"), F.collect_set("leader").alias("leaders")
    )
    tied = F.explode(F.array_union("leaders", F.array("row")))
    return led.select(tied.alias("a"), "b").where("a <> b").distinct()


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, ngram: int = 5, rows: int = 5, recall: float = 0.9999
) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``similarity``.

    Returns one row per document: ``doc_id``, ``class_id`` (smallest ``doc_id``
    it is linked to, directly or through others; its own if none), ``n_links``
    (other documents similar to it, copies included).  ``recall`` is the chance
    that a pair exactly at the limit is found; more similar pairs are surer.

    Null and blank texts have no n-grams and no links.  Rows that repeat a
    ``doc_id`` are documents of their own.  An empty table gives no rows; other
    columns are not read.
    """
    spark, bands = docs.sparkSession, band_count(similarity, rows, recall)
    folder = work_dir(spark, "ngram-sets")
    signatures(docs, ngram, bands, rows).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    signed = spark.read.parquet(folder)

    # Documents with equal sets stand behind the first of them.
    key = ["set_a", "set_b"]
    sets = (
        signed.where(F.size("bands") > 0).groupBy(*key)
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    )
    firsts = signed.join(sets.select(F.col("first").alias("row"), "copies"), "row")
    met = firsts.select("row", F.posexplode("bands").alias("band", "hash"))
    met_groups = components(meeting_links(met))

    members = met_groups.withColumnRenamed("node", "row").join(firsts.select("row", "copies", "grams"), "row")
    compared = _compare_groups(members, similarity).where("links > 0").checkpoint()
    groups = components(compared.where("row <> tied").select(F.col("row").alias("a"), F.col("tied").alias("b")))
    counted = compared.groupBy("row").agg(F.sum("links").alias("links"))
    first_rows = (
        sets.join(groups, sets["first"] == groups["node"], "left").join(counted, sets["first"] == counted["row"], "left")
        .select(*key, F.coalesce("component", "first").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    rows_out = signed.select("doc_id", "row", *key, (F.size("bands") > 0).alias("has_words"))
    labelled = (
        rows_out.where("has_words").join(first_rows, key).select("doc_id", "row", "component", "n_links")
        .union(rows_out.where("NOT has_words").select("doc_id", "row", F.col("row"), F.lit(0).cast("bigint")))
        .checkpoint()
    )
    names = labelled.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(names, "component").select("doc_id", "class_id", "n_links", "component", "row")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of similar ones.

    All columns stay.  Documents without words are kept, as they resemble none.
    ``options`` are those of :func:`similar_documents`.  Rows with an equal
    ``doc_id`` are kept or dropped together; rows without one are kept.
    """
    classes = similar_documents(docs, **options)
    extra = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
