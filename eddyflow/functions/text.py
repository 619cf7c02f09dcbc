"""Tokenising and lexicon scoring as native array expressions.

Tokens stay inside the row as arrays (``split``/``filter``/``aggregate``)
wherever a job does not need to group by token, so scoring a post costs no
shuffle at all.  ``explode`` is used only where tokens become group keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII whitespace: space, tab, newline, carriage return, vertical tab, form feed.
WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"


def space_tokens(text: Column) -> Column:
    """Split at every single space (U+0020) only; empty tokens are kept."""
    return F.split(text, " ", -1)


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of whitespace, dropping empty pieces."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda t: t != "")


def hashtags(tokens: Column) -> Column:
    """Tokens whose first character is the ASCII '#', kept exactly."""
    return F.filter(tokens, lambda t: t.startswith("#"))


def lexicon_score(tokens: Column, lexicon: Mapping[str, int]) -> Column:
    """Sum of the valences of tokens found in ``lexicon`` (0 when none match).

    The lexicon is a caller's parameter of bounded size, compiled into a map
    literal, so each row is scored in place without a join or shuffle.
    """
    if not lexicon:
        return F.lit(0).cast("bigint")
    lookup = F.create_map(*[x for k, v in lexicon.items() for x in (F.lit(k), F.lit(int(v)).cast("bigint"))])
    return F.aggregate(
        F.transform(tokens, lambda t: F.coalesce(F.element_at(lookup, t), F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
