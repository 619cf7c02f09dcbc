"""Language identification by hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  A trigram's vector binds the
vectors of its letters: they are shifted by their place, so that order counts,
and multiplied.  A text's vector bundles (adds) those of its trigrams, and a
language's prototype those of its texts.  Random vectors of many dimensions are
nearly orthogonal, so the cosine of a text and a prototype tells how much of
their trigrams they share.  A text gets the language of the nearest prototype.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from eddyflow.llm.common import send_code, shared_lookup
from eddyflow.sources.tables import read_table

send_code(__name__)

UNKNOWN = "und"
SYMBOLS = 64  # 0: no letter; 1 to 26: a to z; the rest: other letters by code point
CHUNK = 1 << 18  # characters that are encoded at once
BLOCK = 4096  # trigrams, and a quarter as many texts, that are multiplied at once


class Encoder:
    """Turns texts into vectors of ``dims`` dimensions; built once in each task."""

    def __init__(self, dims: int):
        self.dims = dims
        self.symbols = np.zeros(0x110000, np.uint8)
        for i in range(0x32400):  # no letters lie beyond
            if chr(i).isalpha():
                self.symbols[i] = i - 96 if 97 <= i <= 122 else 27 + i % (SYMBOLS - 27)
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, dims))
        #: Letter vectors for the first, second and third place of a trigram.
        self.places = tuple(np.roll(letters, shift, axis=1) for shift in (2, 1, 0))

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """Unit vectors of texts; zeros for a null text or one without letters."""
        first, second, third = self.places
        out = np.zeros((len(texts), self.dims), np.float32)
        # Long texts are cut with an overlap of two characters, so that no trigram is lost.
        pieces = [
            (n, piece) for n, text in enumerate(texts) if text
            for at in range(0, len(text), CHUNK) if (piece := text[max(0, at - 2) : at + CHUNK])
        ]
        start = 0
        while start < len(pieces):
            end, chars = start, 0
            while end < len(pieces) and (end == start or chars + len(pieces[end][1]) <= CHUNK):
                chars += len(pieces[end][1])
                end += 1
            part, start = pieces[start:end], end
            lowered = [f" {p.lower()} " for _, p in part]
            codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
            owner = np.repeat(np.arange(len(part)), [len(x) for x in lowered])
            symbols = self.symbols[codes].astype(np.int64)
            keep = np.ones(len(symbols), bool)
            # One space for a run of other characters; each text has its own first one.
            keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (owner[1:] != owner[:-1])
            symbols, owner = symbols[keep], owner[keep]
            trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
            inside = (owner[:-2] == owner[2:]) & (symbols[1:-1] > 0)
            found, column = np.unique(trigrams[inside], return_inverse=True)
            if not len(found):
                continue
            owner, bundled = owner[:-2][inside], np.zeros((len(part), self.dims), np.float32)
            for low in range(0, len(found), BLOCK):
                some, now = found[low : low + BLOCK], (column >= low) & (column < low + BLOCK)
                vectors = first[some // SYMBOLS**2] * second[some // SYMBOLS % SYMBOLS] * third[some % SYMBOLS]
                texts_now, cells = owner[now], owner[now] * len(some) + column[now] - low
                for top in range(0, len(part), BLOCK // 4):
                    rows = min(BLOCK // 4, len(part) - top)
                    here = slice(*np.searchsorted(texts_now, (top, top + rows)))
                    counts = np.bincount(cells[here] - top * len(some), minlength=rows * len(some))
                    bundled[top : top + rows] += counts.reshape(rows, -1).astype(np.float32) @ vectors
            np.add.at(out, [n for n, _ in part], bundled)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms > 0, norms, 1)


def fit(labelled: DataFrame, dims: int = 1024, fit_rows: int = 5000) -> tuple[list[str], np.ndarray]:
    """Learn a prototype for each non-null ``lang`` from ``text``.

    About ``fit_rows`` documents of each language are used, chosen by a hash of
    the text; this bounds the work, whatever the size of the corpus.  Returns the
    names in order and a matrix with a unit row for each; both are empty when
    nothing is labelled.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    draw = F.xxhash64("text", F.lit(11)).bitwiseAND(2**53 - 1) / F.lit(float(2**53))
    chosen = labelled.join(shared_lookup(counts), "lang").where(draw * F.col("n") < fit_rows).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(dims)
        for batch in batches:
            langs, vectors = np.array(batch["lang"].to_pylist(), object), encoder.encode(batch["text"].to_pylist())
            for lang in sorted(set(langs)):
                total = vectors[langs == lang].sum(axis=0, dtype=np.float64)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * dims, "dim": pa.array(range(dims), pa.int32()), "value": total,
                })

    sums = (
        chosen.mapInArrow(bundle, "lang string, dim int, value double")
        .groupBy("lang", "dim").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dim", "value"))).alias("v"))
        .select("lang", "v.value").orderBy("lang").collect()
    )
    matrix = np.array([r["value"] for r in sums], np.float32).reshape(len(sums), dims)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return [r["lang"] for r in sums], matrix / np.where(norms > 0, norms, 1)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine, 0 to 1), judged by ``text`` alone.

    A null text, a text without letters and an empty model give ``und`` and 0.
    Equal cosines go to the first name.  All other columns are passed on;
    columns already called ``lang_pred`` or ``score`` are replaced.
    """
    names, prototypes = model
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(prototypes.shape[1])
        for batch in batches:
            vectors = encoder.encode(batch["text"].to_pylist())
            cosines = vectors @ prototypes.T if names else np.zeros((len(vectors), 1), np.float32)
            known = vectors.any(axis=1) & bool(names)
            best = cosines.argmax(axis=1)
            scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64)
            langs = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
