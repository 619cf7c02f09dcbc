"""Exact deduplication by naming blocks.

A text, without its white space, is cut into blocks of fixed size.  Equal
blocks at the same place get the same integer name; then names of neighbours
are paired and each distinct pair gets a name, and so on, until every document
has one name.  Two documents have the same name exactly when their texts are
equal: no text is replaced by a digest, so nothing can collide.

A name is the smallest ``doc_id`` that has this content at this place.  It is
an ordinary minimum, so copies collapse before they are shuffled, and a rerun
gives the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.common import SPACES
from eddyflow.sources.tables import read_table

_NAME = ["name", "tag"]


def _named(parts: DataFrame, content: list[str]) -> DataFrame:
    """Give each distinct ``content`` at each ``place`` a name, and each row its name."""
    names = parts.groupBy("place", *content).agg(
        F.min("row_id").alias("name"), F.min("row_tag").alias("tag")
    )
    return parts.join(names, ["place", *content]).drop(*content)


def name_documents(docs: DataFrame, block_chars: int = 2048) -> DataFrame:
    """Return one row per document with its identity.

    Columns: ``doc_id``, ``n_chars`` (code points of the original text),
    ``text_sha256`` (of the text without white space), and ``n_blocks``,
    ``name``, ``tag``, which together are equal for equal texts only.

    Null and blank texts count as empty and are equal to each other.  Rows that
    repeat a ``doc_id`` are told apart by ``tag``, which stems from the text; a
    null ``doc_id`` is allowed.  An empty table gives no rows.  Other columns
    are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(2**63))).alias("row_id"),
        F.xxhash64(text).alias("row_tag"),
        F.char_length(text).alias("n_chars"),
        F.regexp_replace(text, SPACES, "").alias("bare"),
    )
    blocks = F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    cut = bare.select(
        "doc_id", "row_id", "row_tag", "n_chars",
        F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
        F.when(F.col("bare") == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"),
    )
    parts = cut.select(
        "doc_id", "row_id", "row_tag", "n_chars", "text_sha256",
        F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("place", "block"),
    )
    first = _named(parts, ["block"]).checkpoint()

    key = ["row_id", "row_tag", "n_blocks"]
    level = first.select(*key, "place", *_NAME)
    done = [level.where("n_blocks = 1").select(*key, *_NAME)]
    level, width = level.where("n_blocks > 1"), 1
    while not level.isEmpty():
        width *= 2
        left, even = F.floor(F.col("place") / 2), F.col("place") % 2 == 0
        pairs = level.groupBy(*key, left.alias("place")).agg(
            *(
                F.max(F.when(even if side == "left" else ~even, F.col(c))).alias(f"{side}_{c}")
                for side in ("left", "right")
                for c in _NAME
            )
        )
        # An odd last block has no right neighbour; a constant stands for it.
        pairs = pairs.fillna(-1, ["right_name", "right_tag"])
        level = _named(pairs, [f"{s}_{c}" for s in ("left", "right") for c in _NAME]).checkpoint()
        done.append(level.where(F.col("n_blocks") <= width).select(*key, *_NAME))
        level = level.where(F.col("n_blocks") > width)
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    heads = first.where("place = 0").drop("place", *_NAME)
    return heads.join(names.distinct(), key).select(
        "doc_id", "n_chars", "text_sha256", "n_blocks", *_NAME
    )


def deduplicate(docs: DataFrame, block_chars: int = 2048) -> DataFrame:
    """Group documents with equal texts and say which one stays.

    Texts are equal when they are identical without white space.  The longest
    original stays; among equally long ones, the smallest ``doc_id``.  Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` for every
    row.  A row given twice is reported twice with the same verdict.  Null ids,
    null texts and empty tables are handled as in :func:`name_documents`.
    """
    named = name_documents(docs, block_chars).checkpoint()
    ident = ["n_blocks", *_NAME]
    groups = named.groupBy(*ident).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"),
    )
    keep_id = -F.col("best.order")
    return named.join(groups, ident).select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return deduplicate(read_table(spark, data_dir, "documents"))
