"""Hash the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from eddyflow.llm.common import send_code

send_code(__name__)

BLOCK = 1 << 20  # bytes that are hashed at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


class SpanHasher:
    """64-bit hashes of many spans of one sequence.

    A span's hash is a polynomial in its values, modulo 2^64.  Sums over all values
    so far give every span's polynomial with one subtraction.
    """

    def __init__(self):
        self._grow(BLOCK)

    def _grow(self, n: int) -> None:
        base, inverse = 0x5851F42D4C957F2D, pow(0x5851F42D4C957F2D, -1, 2**64)
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, np.uint64)])

    def __call__(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.up):
            self._grow(2 * len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return mix((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


class WordHasher:
    """Hashes of the words of texts; words are runs of bytes that are no ASCII white space."""

    def __init__(self):
        self.values = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64)
        self.space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self.spans = SpanHasher()

    def block(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and first bytes of the words of one block."""
        codes = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(~self.space[codes], prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        return self.spans(self.values[codes], start, end), start

    def texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The word hashes of each text in turn; short texts share a block, long ones are cut at spaces."""
        held: list[bytes] = []

        def flush() -> Iterator[np.ndarray]:
            if held:
                hashes, start = self.block(b"\n".join(held))
                firsts = np.cumsum([0, *(len(x) + 1 for x in held)])
                cuts = np.searchsorted(start, firsts)
                yield from (hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
                held.clear()

        size = 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            if size + len(data) + len(held) >= BLOCK:
                yield from flush()
                size = 0
            if len(data) < BLOCK:
                held.append(data)
                size += len(data)
                continue
            parts, at = [], 0
            while at < len(data):
                end = at + BLOCK
                while end < len(data) and not self.space[data[end]]:
                    end += 1
                parts.append(self.block(data[at:end])[0])
                at = end
            yield np.concatenate(parts)
        yield from flush()


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(total)
