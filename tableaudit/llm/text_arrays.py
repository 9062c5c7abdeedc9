"""Whole texts as flat numpy arrays, so that per-word work runs over many documents at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_NO_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


def blocks(texts: Sequence[str | None], chars: int = 1 << 18, rows: int = 200) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch into runs of at most `rows` texts and about `chars` characters.

    Gives the first row and the texts of each run, null as empty.

    A text longer than that is a run of its own; no text is ever cut.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and (size + len(text) > chars or len(run) == rows):
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text) + 1
    if run:
        yield start, run


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        def row(base: int) -> np.ndarray:
            out = np.full(n, base, dtype=np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)
        _POWERS, _INVERSES = row(_BASE), row(pow(_BASE, -1, 2**64))
    return _POWERS, _INVERSES


def word_hashes(texts: Sequence[str], letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the words per text.

    Words are runs without ASCII white space, or with `letters` runs without any ASCII
    character but letters; A-Z count as a-z.
    """
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b" ".join(coded) + b" ", dtype=np.uint8)
    space = _NO_LETTER[raw] if letters else (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(c) + 1 for c in coded])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    lower = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    power, inverse = _powers(len(raw))
    value = _BYTE[lower]
    value[space] = 0
    return mix(np.add.reduceat(value * power[:len(raw)], starts) * inverse[starts]), counts


def word_beginnings(texts: Sequence[str]) -> np.ndarray:
    """The first eight UTF-8 bytes of every word as one integer, in the words' order.

    Words are runs without any ASCII character but letters, as in `word_hashes` with `letters`.
    """
    raw = np.frombuffer(b" ".join(t.encode("utf-8", "surrogatepass") for t in texts) + b" " * 8, dtype=np.uint8)
    space = _NO_LETTER[raw]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    lower = np.where(space, 0, raw + np.uint8(32) * ((raw >= 65) & (raw <= 90)))
    out, inside = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
    for k in range(8):
        letter = lower[starts + k]
        inside &= letter > 0
        out |= np.where(inside, letter, 0).astype(np.uint64) << np.uint64(8 * k)
    return out


def shingle_sets(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text, sorted, and their number per text.

    A text with fewer words than `width` has its whole word sequence as one shingle;
    a text without words has none.
    """
    words, counts = word_hashes(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    n = max(len(words) - width + 1, 0)
    value = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        value = mix(value * _GOLDEN + words[k:k + n])
    whole = doc[:n] == doc[width - 1:width - 1 + n]
    value, owner = value[whole], doc[:n][whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        part = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            live = counts[short] > k
            part[live] = mix(part[live] * _GOLDEN + words[first[short[live]] + k])
        value = np.concatenate([value, mix(part + counts[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))
