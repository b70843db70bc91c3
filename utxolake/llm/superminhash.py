"""SuperMinHash signatures (Ertl, 2017) of sets of 64-bit element hashes.

MinHash gives every element an independent random rank in each register.
SuperMinHash instead deals each element the ranks 0..m-1 in the order of one
random permutation of the registers, plus a random fraction.  An element then
never ranks low, or high, in many registers at once, and this negative
correlation lowers the variance of the similarity estimate, most for small
sets.  It also allows early stopping: once every register holds a value below
rank ``j``, no element's later ranks can change anything.

The permutation of an element is ``k -> (a * k + b) mod m`` with ``m`` prime
and ``a``, ``b`` drawn from the element's hash.  Any two registers then get
every ordered pair of distinct ranks equally often, exactly as under random
permutations, which is all that the estimate's mean and variance depend on.
No permutation has to be stored or shuffled.
"""

from __future__ import annotations

import numpy as np

from utxolake.llm.words import mix

#: Bits of the random fraction below the rank in a register value.
FRACTION_BITS = 25


class SuperMinHash:
    """``registers`` is a prime below 128; a signature is an array of that many uint32."""

    def __init__(self, registers: int = 127):
        if not 2 < registers < 128 or any(registers % d == 0 for d in range(2, 12)):
            raise ValueError("registers must be a prime between 13 and 127")
        self.registers = registers

    def __call__(self, elements: np.ndarray) -> np.ndarray:
        m = self.registers
        signature = np.full(m, np.iinfo(np.uint32).max, dtype=np.uint32)
        if not len(elements):
            return signature
        step = (elements >> np.uint64(40)).astype(np.int64) % (m - 1) + 1
        place = (elements & np.uint64(0xFFFFFFFF)).astype(np.int64) % m
        width = min(m, 1 + 4 * m // len(elements))
        for rank in range(0, m, width):
            if signature.max() < rank << FRACTION_BITS:
                break
            ranks = np.arange(rank, min(rank + width, m))
            registers = (place[:, None] + step[:, None] * ranks) % m
            fraction = mix(elements[:, None] + ranks.astype(np.uint64)) >> np.uint64(64 - FRACTION_BITS)
            values = (ranks.astype(np.uint32) << np.uint32(FRACTION_BITS)) | fraction.astype(np.uint32)
            np.minimum.at(signature, registers.ravel(), values.ravel())
        return signature


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band of ``rows`` successive registers, different for each band."""
    values = signature[: bands * rows].reshape(bands, rows).astype(np.uint64)
    out = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for k in range(rows):
        out = mix(out ^ values[:, k])
    return out
