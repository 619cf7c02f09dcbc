"""Render conversations to training text with a mask of what to learn."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyflow.llm.chat_template import CHAT_TEMPLATE, compile_template, unescape, unescape_line
from eddyflow.llm.common import send_code

send_code(__name__)

PART_CHARS = 1 << 20
_PARTS = "conv_id bigint, part int, last boolean, text string, learn array<struct<start: int, length: int>>"
_DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in range(0, batch.num_rows, 1000):
            yield from batch.slice(chunk, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, chars: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Collect rows to batches of about ``chars`` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("text") or "")
        if size > chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS, **constants) -> DataFrame:
    """Format each conversation; ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``.

    Returns the formatted text in parts of about ``part_chars`` characters, in
    order: ``conv_id``, ``part`` (from 0), ``last``, ``text``, and ``learn``, the
    spans of this part that the model should learn.  A part ends with a turn, so
    a conversation of any length takes the memory of a part and a turn.

    Turns are ordered by ``turn``, nulls first, then role and text; repeated turns
    all appear.  Null roles and texts are empty; rows with a null ``conv_id`` form
    one conversation.  An empty table gives no rows; other columns are not read.
    """
    constants = {"add_generation_prompt": False} | constants
    render = compile_template(template, **constants)
    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int32()), ("last", pa.bool_()), ("text", pa.string()),
        ("learn", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
    ])

    def parts(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, messages in groupby(rows, key=lambda r: r["conv_id"]):
            pieces: list[str] = []
            learn: list[dict] = []
            size = number = 0
            new_turn = False

            def watched() -> Iterator[dict]:
                nonlocal new_turn
                for m in messages:
                    new_turn = True
                    yield {"role": m["role"] or "", "text": m["text"] or ""}

            def part(last: bool) -> dict:
                return {"conv_id": conv_id, "part": number, "last": last, "text": "".join(pieces), "learn": learn}

            for text, to_learn in render(watched()):
                if new_turn and size >= part_chars:
                    yield part(False)
                    pieces, learn, size, number = [], [], 0, number + 1
                new_turn = False
                if to_learn and text:
                    learn.append({"start": size, "length": len(text)})
                pieces.append(text)
                size += len(text)
            yield part(True)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return ordered.mapInArrow(lambda batches: _batches(parts(_rows(batches)), schema), _PARTS)


def _turns(text: str) -> Iterator[tuple[str, str]]:
    """Read the turns back from text that the standard template wrote."""
    for turn in re.finditer(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.S):
        yield unescape_line(turn[1]), unescape(turn[2])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return digests of what was found.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed for each turn), ``loss_chars`` and ``loss_sha256`` (all text to learn,
    unescaped), ``formatted_chars``.  Odd rows are handled as in
    :func:`format_conversations`.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            said, learnt = hashlib.sha256(), hashlib.sha256()
            n = loss = chars = 0
            for part in parts:
                chars += len(part["text"])
                for role, text in _turns(part["text"]):
                    said.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    n += 1
                for span in part["learn"]:
                    text = unescape(part["text"][span["start"] : span["start"] + span["length"]])
                    learnt.update(text.encode("utf-8", "surrogatepass"))
                    loss += len(text)
            yield {
                "conv_id": conv_id, "n_turns": n, "turns_sha256": said.hexdigest(),
                "loss_chars": loss, "loss_sha256": learnt.hexdigest(), "formatted_chars": chars,
            }

    return format_conversations(turns).mapInArrow(lambda b: _batches(digests(_rows(b)), schema), _DIGESTS)
