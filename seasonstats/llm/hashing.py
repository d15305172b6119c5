"""Hashes of words and word sequences of many texts at once, with numpy.

A word's hash is a polynomial over its bytes, computed for all words of a
buffer from running sums, so no Python object per word is made. Arithmetic
wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from seasonstats.llm.tokens import slices

#: Bytes hashed at once: the running sums of a block stay in the processor's cache.
BLOCK = 1 << 18
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP = _powers(int(_ODD), BLOCK)
_DOWN = _powers(pow(int(_ODD), -1, 1 << 64), BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _blocks(data: bytes) -> Iterator[bytes]:
    """Cut data at white space into blocks of at most ``BLOCK`` bytes, or one longer word."""
    start = 0
    while len(data) - start > BLOCK:
        piece = data[start:start + BLOCK]
        cut = max(map(piece.rfind, (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")))
        if cut < 0:
            ends = [e for e in (data.find(s, start) for s in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) if e >= 0]
            cut = min(ends, default=len(data)) - start
        yield data[start:start + cut + 1]
        start += cut + 1
    yield data[start:]


def _block_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a block."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = (_UP, _DOWN) if len(raw) <= BLOCK else (
        _powers(int(_ODD), len(raw)), _powers(pow(int(_ODD), -1, 1 << 64), len(raw)))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[raw] * up[:len(raw)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words begin and the last ones end."""
    counts = np.zeros(len(texts), dtype=np.int64)
    hashes = []
    waiting: list[int] = []
    held = 0

    def flush() -> None:
        nonlocal held
        if waiting:
            starts, found = _block_hashes(b"\n".join([texts[i] for i in waiting]))
            bounds = np.cumsum([0] + [len(texts[i]) + 1 for i in waiting])
            counts[waiting] = np.diff(np.searchsorted(starts, bounds))
            hashes.append(found)
            waiting.clear()
            held = 0

    for i, text in enumerate(texts):
        if held + len(text) + len(waiting) >= BLOCK:
            flush()
        if len(text) >= BLOCK:
            for block in _blocks(text):
                found = _block_hashes(block)[1]
                counts[i] += len(found)
                hashes.append(found)
        else:
            waiting.append(i)
            held += len(text)
    flush()
    return (np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)), np.concatenate([[0], np.cumsum(counts)])


def hashed_documents(batches: Iterator[pd.DataFrame], lower: bool = False) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each row of the batches with the hashes of the words of its ``text``.

    ``lower`` takes the letters A to Z for their small ones.
    """
    for batch in batches:
        texts = batch["text"].tolist()
        rows = [*batch.itertuples(index=False)]
        for a, b in slices(texts):
            raw = [x.encode() for x in texts[a:b]]
            words, bounds = word_hashes([x.translate(_LOWER) for x in raw] if lower else raw)
            for k, row in enumerate(rows[a:b]):
                yield row, words[bounds[k]:bounds[k + 1]]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; doubling steps keep it to a few passes."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    done, width, parts = None, 1, words
    covered = 0
    while True:
        if size & width:
            if done is None:
                done = parts
            else:
                n = len(words) - covered - width + 1
                done = mix(done[:n] * _ODD + parts[covered:covered + n])
            covered += width
        if covered == size:
            return done[:len(words) - size + 1]
        parts = mix(parts[:-width] * _ODD + parts[width:])
        width *= 2


def sliding(fold: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``fold`` (minimum or maximum) of each run of ``size`` values."""
    width, done = 1, values
    while width < size:
        step = min(width, size - width)
        done = fold(done[:-step], done[step:])
        width += step
    return done
