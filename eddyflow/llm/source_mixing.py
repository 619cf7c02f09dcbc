"""Mix sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size should give each document 1.4
times.  Copies are whole, so each document gets one copy and a 0.4 chance of
another.  Drawn independently, those chances would miss the target; here they
are settled in pairs.  Two documents meet, and one hands expected words to the
other at random, until one of them is certain to be taken once more or not.
Their expected words stay the same in sum, whatever their sizes.  The one that
remains open meets the next.

Documents meet in blocks of bounded size, first those of nearly equal length, then
from the longest down, so that long ones are settled early.  Each block leaves at
most one open document.  Those form the next level of a reduction tree, until one
per source remains, which is rounded.  Hence a source of any size is settled in
parallel, and misses its target by at most half the words of one document.  That
is little for most sources, but a source of a few documents has no closer choice.
All randomness comes from hashes of ids, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyflow.llm.common import shared_lookup, words
from eddyflow.sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

_UNIT = "doc_id: bigint, row_tag: bigint, size: bigint, copies: int"

#: Settle a sorted array of units one after the other.  ``open`` is the unit that is
#: not yet certain, ``expected`` the words it should still add, ``settled`` all others.
#: Where ``gains`` is true, ``open`` gets expected words of ``next``; otherwise it gives some.
_SETTLE = f"""
aggregate(
  slice(units, 2, greatest(size(units) - 1, 0)),
  named_struct('open', units[0].unit, 'expected', units[0].expected,
               'settled', cast(array() AS array<struct<{_UNIT}>>)),
  (acc, next) -> transform(array(named_struct(
      'sum', acc.expected + next.expected,
      'gains', {{gains}})), d ->
    CASE
      WHEN d.gains AND acc.open.size - acc.expected < next.expected THEN
        named_struct('open', next.unit, 'expected', d.sum - acc.open.size, 'settled', concat(acc.settled, array(
          named_struct('doc_id', acc.open.doc_id, 'row_tag', acc.open.row_tag,
                       'size', acc.open.size, 'copies', acc.open.copies + 1))))
      WHEN d.gains THEN
        named_struct('open', acc.open, 'expected', d.sum, 'settled', concat(acc.settled, array(next.unit)))
      WHEN next.unit.size - next.expected < acc.expected THEN
        named_struct('open', acc.open, 'expected', d.sum - next.unit.size, 'settled', concat(acc.settled, array(
          named_struct('doc_id', next.unit.doc_id, 'row_tag', next.unit.row_tag,
                       'size', next.unit.size, 'copies', next.unit.copies + 1))))
      ELSE
        named_struct('open', next.unit, 'expected', d.sum, 'settled', concat(acc.settled, array(acc.open)))
    END)[0]
)
"""
_DRAW = "(xxhash64({ids}, {{seed}}) & 9007199254740991) / 9007199254740992D"
_PAIR_DRAW = _DRAW.format(ids="acc.open.doc_id, acc.open.row_tag, next.unit.doc_id, next.unit.row_tag")
_OPEN_DRAW = _DRAW.format(ids="acc.open.doc_id, acc.open.row_tag")
_UP, _DOWN = "least(acc.open.size - acc.expected, next.expected)", "least(acc.expected, next.unit.size - next.expected)"
#: Among equally long documents, neither one's chance changes on average.
_FAIR = f"{_PAIR_DRAW} * ({_UP} + {_DOWN}) < {_DOWN}"
#: Among the few left over, of any length, a long one goes one way until it is certain.
_STEADY = f"{_OPEN_DRAW} * acc.open.size < acc.expected"


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Share the sum of all sizes among the sources by weight.

    ``sizes`` has ``source`` and ``size``.  No target exceeds ``max_repeats``
    times its source's size; what is cut off goes to the others by weight.
    Returns one row per source: ``source``, ``source_size``, ``target``.  The
    windows without a partition run over this one row per source only.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    # Sources in the order in which they reach their limit as the level rises.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(all_rows) - full) / (F.sum("weight").over(all_rows) - used)
    filled = ranked.withColumn("level", level).withColumn(
        "limited", F.col("most") <= F.col("level") * F.col("weight")
    )
    # Every source after the first unlimited one has the level of that first one.
    first = F.first(F.when(~F.col("limited"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    target = F.when(F.col("limited"), F.col("most")).otherwise(F.least(first * F.col("weight"), "most"))
    return filled.select("source", "source_size", target.alias("target"))


def _blocks(units: DataFrame, band, block_rows: int) -> DataFrame:
    """Name a block of about ``block_rows`` units of one source and similar size."""
    units = units.withColumn("band", band)
    counts = units.groupBy("source", "band").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    split = F.pmod(F.xxhash64("doc_id", "row_tag"), F.ceil(F.col("n") / block_rows))
    same = units["source"].eqNullSafe(counts["source"]) & (units["band"] == counts["band"])
    return (
        units.join(shared_lookup(counts), same)
        .drop(counts["source"]).drop(counts["band"])
        .withColumn("split", split).drop("n")
    )


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats: int = 3, block_rows: int = 256, seed: int = 17) -> DataFrame:
    """Say how many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are not
    read.  Size is the number of words.  Returns ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats counted), ``source``,
    ``copies`` and ``row_tag`` (tells rows with one id apart) for every row.  A
    null or blank text has size 0 and adds no words whatever its copies.  A null
    source is a source of its own, the last.  Equal rows are drawn separately.
    An empty table gives no rows.
    """
    sized = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("row_tag"),
        F.size(words(F.col("text"))).cast("bigint").alias("size"),
    ).checkpoint()
    targets = source_targets(sized, weights, max_repeats).checkpoint()
    rate = F.least(F.lit(float(max_repeats)), F.col("target") / F.nullif("source_size", F.lit(0)))
    units = (
        sized.join(shared_lookup(targets), sized["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .select(
            "source", "doc_id", "row_tag", "size",
            F.floor("rate").cast("int").alias("copies"), (F.col("rate") % 1 * F.col("size")).alias("expected"),
        )
    )
    open_units, level = units.where("expected > 0"), 0
    settled = [units.where("expected = 0").drop("expected")]
    while True:
        # First documents of nearly equal length meet, then whatever is left of a source.
        band = F.floor(F.log2(F.col("size") + 1) * 8) if level == 0 else F.lit(0)
        settle = _SETTLE.format(gains=(_STEADY if level else _FAIR).format(seed=seed + level))
        unit = F.struct("doc_id", "row_tag", "size", "copies")
        folded = (
            _blocks(open_units, band, block_rows)
            .groupBy("source", "band", "split")
            .agg(F.sort_array(F.collect_list(F.struct("size", unit.alias("unit"), "expected")), asc=False).alias("units"))
            .select("source", F.expr(settle).alias("r"))
            .checkpoint()
        )
        settled.append(folded.select("source", F.inline("r.settled")))
        left = folded.select("source", "r.open.*", "r.expected")
        if folded.count() == folded.select("source").distinct().count():
            break
        open_units, level = left, level + 1
    last = F.col("copies") + (2 * F.col("expected") >= F.col("size")).cast("int")
    rows = left.select("source", "doc_id", "row_tag", "size", last.alias("copies"))
    for part in settled:
        rows = rows.unionByName(part)
    return (
        rows.join(shared_lookup(targets), rows["source"].eqNullSafe(targets["source"]))
        .select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
            rows["source"], "copies", "row_tag",
        )
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """Return the mix itself: each document as often as :func:`mix` takes it.

    All columns stay.  Of rows that are equal in ``doc_id`` and ``text``, each is
    taken as often as they are on average, rounded.
    """
    taken = mix(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("row_tag").alias("_tag")).agg(
        F.round(F.avg("copies")).cast("int").alias("_copies")
    ).where("_copies > 0")
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]) & (F.xxhash64(docs["text"]) == taken["_tag"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into the mix of all sources."""
    return mix(read_table(spark, data_dir, "documents"))
