"""Vector codes against a plain computation, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from eddyflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, row int, part string"


def plain(rows, n_parts, entries, rounds):
    """Codes and errors of all usable rows by straightforward loops."""
    kept = [(i, [math.floor(x * 256) for x in v], lab) for i, v, lab in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // n_parts
    first = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:entries]
    books = [[v[p * width:(p + 1) * width] for _, v, _ in first] for p in range(n_parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                part = v[p * width:(p + 1) * width]
                members[best(part, book)[1]].append(part)
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    out = []
    for i, v, lab in kept:
        found = [best(v[p * width:(p + 1) * width], books[p]) for p in range(n_parts)]
        out.append((str(i), str(lab), [n for _, n in found], sum(e for e, _ in found)))
    return sorted(out), books


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_codes_equal_a_plain_computation(spark, rounds):
    rng = random.Random(rounds)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], rng.choice([1, 2, None])) for i in range(400)]
    rows += [(1000 + i, rows[7][1], 3) for i in range(300)]  # one vector very often
    rows += [(3, rows[3][1], 1), (None, rows[5][1], 1), (None, rows[5][1], 1)]
    rows += [(-5, None, 1), (-4, [], 1), (-3, [math.nan] * 8, 1), (-2, [None] + [0.5] * 7, 1), (-1, [math.inf] * 8, 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]  # rounded to float
    coded, books = vector_codes.compress_vectors(table, n_parts=4, entries=6, rounds=rounds)
    expected, expected_books = plain(rows, 4, 6, rounds)
    assert books.tolist() == expected_books
    assert sorted((str(r.vec_id), str(r.label), r.codes, r.error) for r in coded.collect()) == expected


def test_small_and_empty_tables(spark):
    row = (1, [0.25, -0.001], None, 1, "x")
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([row, (2, [0.5], 1, 1, "x")], SCHEMA), n_parts=2)
    assert [(r.vec_id, r.codes, r.error) for r in coded.collect()] == [(1, [0, 0], 0)]
    assert books.tolist() == [[[64]], [[-1]]]
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0
