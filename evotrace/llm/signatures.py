"""SuperMinHash signatures of shingle sets, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from evotrace.llm import words

#: Registers of a signature: a prime, so that every element ranks them by a line modulo it.
REGISTERS = 131
BANDS, ROWS = 32, 4
_LOW = np.uint64(2**48 - 1)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: 48-bit hashes, and how many each text has.

    A text of fewer words than size has one shingle, its whole sequence; one without words
    has none. A-Z count as a-z.
    """
    found = words.split(texts, lower=True)
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    at = np.flatnonzero(found.left() >= size)
    hashes, owner = words.runs(found.hash, size)[at], found.text[at]
    if len(short):
        whole = [words.runs(found.hash[a:b], b - a)[0] for a, b in zip(found.first[short], found.first[short + 1])]
        hashes, owner = np.r_[hashes, np.array(whole, np.uint64)], np.r_[owner, short]
    keyed = np.sort(owner.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    keyed = keyed[np.r_[True, keyed[1:] != keyed[:-1]]] if len(keyed) else keyed
    return keyed & _LOW, np.bincount((keyed >> np.uint64(48)).astype(np.int64), minlength=len(texts))


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of REGISTERS values for each set that is not empty.

    Every element deals its values to the registers in an order of its own: the first it
    meets gets a value in [0, 1), the next in [1, 2) and so on, and a register keeps the
    least it is given. The orders make the registers of one set depend on each other, which
    lowers the variance below that of independent minima. A set is done as soon as all its
    registers hold less than the values still to come, for large sets after a few steps.
    """
    sizes = counts[counts > 0]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seed = words.mix(hashes)
    first, step = seed % np.uint64(REGISTERS), words.mix(seed) % np.uint64(REGISTERS - 1) + np.uint64(1)
    least = np.full((len(sizes), REGISTERS), np.uint64(2**64 - 1))
    for j in range(REGISTERS):
        value = np.uint64(j << 56) | words.mix(seed + np.uint64(j)) >> np.uint64(8)
        np.minimum.at(least.reshape(-1), owner * REGISTERS + first.astype(np.int64), value)
        going = (least.max(axis=1) >= np.uint64((j + 1) << 56))[owner]
        if not going.any():
            break
        owner, seed, step = owner[going], seed[going], step[going]
        first = (first[going] + step) % np.uint64(REGISTERS)
    return least


def bands(least: np.ndarray) -> np.ndarray:
    """BANDS hashes for each signature, each of ROWS registers and the band's number."""
    rows = least[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        key = words.mix(key + rows[:, :, k])
    return key
