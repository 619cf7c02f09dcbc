"""Encode texts to SentencePiece ids and back, many words at a time.

Byte-pair encoding starts from characters and keeps joining the two neighbours
whose joint piece has the best score, the leftmost first.  Words do not touch each
other, so all new words of a batch are merged together in flat arrays: in every
round each word finds its best pair, joins all places that have it, and the arrays
close up.  A word without a pair left is done.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eddyflow.llm.common import send_code
from eddyflow.sources.tables import read_table

send_code(__name__)

SPACE = "▁"  # stands for a space in pieces
CACHED_WORDS = 200_000
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 1 << 21
NEVER = np.int32(2**31 - 1)

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PairTable:
    """A hash table from pairs of symbols to a number, looked up for whole arrays; absent pairs give -1."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]  # of several keys for one slot, the last stays
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], self._next(slot[~placed])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], -1)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] = self._next(slot[open_])
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


class PieceCoder:
    """Encodes and decodes with one SentencePiece BPE model that falls back to bytes.

    A symbol is a piece's id, or ``n_pieces`` plus the code point of a character
    that is no piece.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        lib, n = self.library, len(self.library)
        names = [lib.id_to_piece(i) for i in range(n)]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(n)]
        self.n_pieces = n
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(map(lib.is_byte, self.byte_ids.tolist())):
            raise ValueError("the model has no byte pieces to fall back to")
        ids = {name: i for i, name in enumerate(names) if not special[i]}

        def symbol(part: str) -> int | None:
            return ids.get(part, n + ord(part) if len(part) == 1 else None)

        # Lower ranks join first; equal scores share a rank.
        scores = np.array([lib.get_score(i) for i in range(n)])
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], NEVER).astype(np.int32)
        splits = {(symbol(p[:k]), symbol(p[k:])): i for p, i in ids.items() for k in range(1, len(p))}
        self.joins = PairTable({pair: i for pair, i in splits.items() if None not in pair})
        self.neighbours = PairTable({(symbol(p[k]), symbol(p[k + 1])): 1 for p in ids for k in range(len(p) - 1)})
        self.symbols = np.arange(0x110000, dtype=np.int32) + np.int32(n)
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i

        # No piece crosses from a word to the spaces after it, unless the model says so.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)
        widest = max((len(p) for p in ids if set(p) == {SPACE}), default=1)
        blocks = f"{SPACE}{{{widest}}}(?={SPACE}{{{widest}}})|"  # a long run of spaces is made of the widest piece
        self.words = re.compile(".+" if crossing else f"{blocks}{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)
        self.known: dict[str, int] = {}
        self._forget()

        texts = [
            b"" if lib.is_control(i) else bytes([int(p[1:-1], 16)]) if lib.is_byte(i)
            else " ⁇ ".encode() if lib.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(names)
        ]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.space_first = np.array([p.startswith(SPACE) for p in names])
        self.adds_space = lib.normalize("a").startswith(SPACE)

    def _forget(self) -> None:
        self.known.clear()
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each word has."""
        out = self.symbols[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        begins = np.cumsum([0, *map(len, words)])[:-1]
        symbols, places = out.copy(), np.arange(len(out))
        first = np.zeros(len(out), bool)
        first[begins] = True
        # Two characters that are neighbours in no piece can never be joined.
        first[1:] |= self.neighbours(symbols[:-1], symbols[1:]) < 0
        joint = np.full(len(out), -1, np.int32)
        inner = np.flatnonzero(~first[1:])
        joint[inner] = self.joins(symbols[inner], symbols[inner + 1])

        while len(symbols):
            rank = self.ranks[joint]  # of the pair that starts at each symbol
            heads = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, heads)
            if (best == NEVER).any():
                sizes = np.diff(heads, append=len(symbols))
                keep = np.repeat(best != NEVER, sizes)
                symbols, places, first, joint, rank = (a[keep] for a in (symbols, places, first, joint, rank))
                if not len(symbols):
                    break
                best = best[best != NEVER]
            part = np.cumsum(first) - 1
            chosen = np.flatnonzero(rank == best[part])
            # Of pairs that overlap, every second one from the left.
            runs = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)
            offset = np.arange(len(chosen)) - np.repeat(runs, np.diff(runs, append=len(chosen)))
            chosen = chosen[offset % 2 == 0]
            chosen = self._settled(chosen, symbols, joint, first, part, best)

            symbols[chosen] = joint[chosen]
            out[places[chosen]] = joint[chosen]
            out[places[chosen + 1]] = -1
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            at = chosen - np.arange(len(chosen))  # where the joint symbols are now
            symbols, places, first, joint = (a[keep] for a in (symbols, places, first, joint))
            joint[at] = -1
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = ~np.append(first, True)[at + 1]
            changed[at - 1] |= ~first[at]
            left = np.flatnonzero(changed[:-1])
            joint[left] = self.joins(symbols[left], symbols[left + 1])

        kept = out >= 0
        sizes = np.add.reduceat(kept, begins, dtype=np.int64) if len(words) else np.zeros(0, np.int64)
        return self._with_bytes(out, kept, begins, sizes)

    def _settled(self, chosen, symbols, joint, first, part, best) -> np.ndarray:
        """Leave only the leftmost pair of a word where joining it makes a pair that comes before the others."""
        word = part[chosen]
        again = np.diff(word, prepend=-1) == 0
        if not again.any():
            return chosen
        several = np.zeros(len(best), bool)
        several[word[again]] = True
        many = several[word]
        at = chosen[many]
        after = np.append(symbols, 0)
        end = np.append(np.append(first, True), True)
        joined = joint[at]
        right = np.where(end[at + 2], NEVER, self.ranks[self.joins(joined, after[np.minimum(at + 2, len(symbols))])])
        before = symbols[at - 1]
        beside = np.diff(at, prepend=-9) == 2  # the symbol before is itself joined by then
        before[beside] = joined[np.flatnonzero(beside) - 1]
        left = np.where(first[at], NEVER, self.ranks[self.joins(before, joined)])
        early = np.zeros(len(best), bool)
        early[word[many][np.minimum(left, right) <= best[word[many]]]] = True
        return chosen[~(again & early[word])]

    def _with_bytes(self, out, kept, begins, sizes) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their bytes."""
        ids = out[kept]
        odd = np.flatnonzero(ids >= self.n_pieces)
        if not len(odd):
            return ids, sizes
        points, which = np.unique(ids[odd] - self.n_pieces, return_inverse=True)
        coded = [chr(c).encode("utf-8", "surrogatepass") for c in points.tolist()]
        n = np.ones(len(ids), np.int64)
        n[odd] = np.array([len(c) for c in coded])[which]
        word = np.repeat(np.arange(len(sizes)), sizes)
        full, starts = np.repeat(ids, n), np.cumsum(n) - n
        for k in range(4):
            has = np.array([len(c) > k for c in coded])[which]
            byte = np.array([c[k] if len(c) > k else 0 for c in coded])[which[has]]
            full[starts[odd[has]] + k] = self.byte_ids[byte]
        return full, np.bincount(word, n, len(sizes)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, between the ids of begin and end."""
        split = [self.words.findall(t) for t in map(self.library.normalize, texts)]
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = [w for w in set().union(*split) if w not in self.known]
        if new:
            ids, sizes = self.merge(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.append(self.starts, np.cumsum(sizes) - sizes + len(self.ids))
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        out = []
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            inner = self.ids[_spans(self.starts[at], self.sizes[at])]
            out.append(np.r_[self.library.bos_id(), inner, self.library.eos_id()].astype("<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that form no character become U+FFFD each."""
        ids = ids[self.text_sizes[ids] > 0]
        data = self.text[_spans(self.text_starts[ids], self.text_sizes[ids])].tobytes()
        strip = self.adds_space and len(ids) and self.space_first[ids[0]]
        return data[1 if strip else 0 :].decode("utf-8", "each-byte")


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the spans that start at ``starts`` and have ``sizes``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shared_model(df: DataFrame, model_file: str):
    """The model file's bytes (under a few MB) on every executor."""
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Document ids and texts, cut where a group of texts has grown long."""
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        start = chars = 0
        for at, text in enumerate(texts, 1):
            chars += len(text)
            if chars > GROUP_CHARS or at == len(texts):
                yield batch["doc_id"].slice(start, at - start), texts[start:at]
                start, chars = at, 0


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``doc_id``, ``text`` with a SentencePiece BPE model; returns ``doc_id``, ``ids``.

    The ids equal those of the sentencepiece library, with begin and end ids.
    Texts are encoded whole, whatever their length.  A null text is empty and has
    these two ids only.  Every row is encoded, repeated ones too.  An empty table
    gives no rows; other columns are not read.
    """
    model = _shared_model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        for doc_ids, texts in _groups(batches):
            ids = coder.encode(texts)
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            values = pa.array(np.concatenate(ids).view(np.int32))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(offsets, values)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def _decoded(model, row, schema: str, encoded: DataFrame) -> DataFrame:
    """Decode each row's ids; ``row`` makes the columns after ``doc_id`` from ids and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                each = [np.asarray([] if ids.values is None else ids.values, np.int32) for ids in part["ids"]]
                columns = zip(*(row(ids, coder.decode(ids)) for ids in each))
                names = [c.split()[0] for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], names=names)

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Turn ``doc_id``, ``ids`` back into ``doc_id``, ``text``; null ids give an empty text."""
    return _decoded(_shared_model(encoded, model_file), lambda ids, text: (text,), "doc_id bigint, text string", encoded)


def encoding_digests(encoded: DataFrame, model_file: str) -> DataFrame:
    """Count and hash the ids of each document, and hash the text that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids)
    and ``decoded_sha256`` (of UTF-8).
    """

    def row(ids: np.ndarray, text: str) -> tuple:
        digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), digest

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _decoded(_shared_model(encoded, model_file), row, schema, encoded)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    model = default_model()
    return encoding_digests(encode_texts(read_table(spark, data_dir, "documents"), model), model)
