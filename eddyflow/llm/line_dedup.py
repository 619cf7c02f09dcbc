"""Drop the boilerplate lines of each site.

Menus, footers and notices stand on many pages of one site, while a sentence
that is merely common across the web stands on few pages of each.  So a line is
judged by its share of its own site's pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm.common import shared_lookup
from eddyflow.sources.tables import read_table


def _line_key(line):
    """96 bits that stand for a line, without white space around it."""
    bare = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"))


def boilerplate_lines(pages: DataFrame, site: str, max_share: float, min_pages: int) -> DataFrame:
    """Lines on more than ``max_share`` of a site's pages and on ``min_pages`` at least.

    Returns one row per site that has any: the site as ``_site`` and the keys of
    the lines as ``_drop``.  Each such line takes ``max_share`` of all pages, so
    a site has at most its mean number of lines per page, divided by
    ``max_share``.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    totals = pages.groupBy(F.col(site).alias("_site")).agg(F.count(F.lit(1)).alias("n_pages"))
    spread = (
        pages.select(F.col(site).alias("_site"), F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("key"))
        .groupBy("_site", "key").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_pages)
    )
    both = spread.join(totals, spread["_site"].eqNullSafe(totals["_site"])).drop(totals["_site"])
    return (
        both.where(F.col("n") > F.col("n_pages") * max_share)
        .groupBy("_site").agg(F.collect_set("key").alias("_drop"))
    )


def drop_boilerplate(pages: DataFrame, site: str = "source", max_share: float = 0.06, min_pages: int = 4) -> DataFrame:
    """Remove each site's boilerplate lines from ``text``.

    A notice often stands on about a tenth of a site's pages, so the limit is
    well below that; the least number of pages only rules out chance repeats.
    All columns and rows stay; ``n_lines`` (lines of the input text) and
    ``n_dropped`` are added or replaced.  Blank lines always stay.  Lines that
    differ only in white space around them are one line.  A null text stays null
    with 0 lines; pages without a site form one site.  A page of which all lines
    go has an empty text.  Repeated pages count as often as they are given.
    """
    pages = pages.drop("n_lines", "n_dropped")
    found = boilerplate_lines(pages, site, max_share, min_pages).checkpoint()
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_drop", _line_key(x)))
    size = F.coalesce(F.size(lines), F.lit(0))
    cleaned = (
        pages.join(shared_lookup(found), pages[site].eqNullSafe(found["_site"]), "left")
        .withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(size))
        .withColumn("n_dropped", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")))
    )
    return cleaned.withColumn(
        "text", F.when(F.col("n_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text"))
    ).select(*pages.columns, "n_lines", "n_dropped")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    cleaned = drop_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")
