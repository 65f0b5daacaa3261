"""Parity sketches never put two sets further apart than they are."""

from __future__ import annotations

import numpy as np

from jobtide.llm.near_copies import SKETCH, SKETCH_BITS, parities


def _apart(sketches, i, j):
    return sum(int(part[i] ^ part[j]).bit_count() if part[i] ^ part[j] >= 0
               else (int(part[i] ^ part[j]) + (1 << 64)).bit_count() for part in sketches)


def test_sketches_differ_in_no_more_bits_than_their_sets():
    rng = np.random.default_rng(3)
    whole = rng.integers(0, 1 << 63, size=5000, dtype=np.int64).astype(np.uint64)
    sets = [whole[:0], whole[:1], whole[:300], whole[5:310], whole[1000:1300], whole]
    sketches = parities(sets)
    assert len(sketches) == len(SKETCH) and all(len(part) == len(sets) for part in sketches)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert _apart(sketches, i, j) <= min(len(np.setxor1d(a, b)), SKETCH_BITS)
    assert _apart(sketches, 2, 3) > 5  # close sets still differ
    assert _apart(sketches, 2, 4) > 66  # unlike sets are told apart at four fifths in common


def test_no_sets_have_no_sketches():
    assert [len(part) for part in parities([])] == [0] * len(SKETCH)
