"""What the Jaccard join shuffles grows in step with the texts."""

import numpy as np

from wholesail.llm.jaccard import packed_shingles


def shuffled_bytes(packs: int, ranges: int) -> int:
    rng = np.random.default_rng(5)
    total = 0
    for k in range(packs):
        ids = np.arange(1000) + k * 1000
        place = np.repeat(np.arange(1000), 200)
        packed = packed_shingles(ids, place, rng.integers(0, 1 << 64, len(place), np.uint64), ranges)
        total += sum(len(x.as_py() or b"") for name in ("tokens", "places", "ids") for x in packed.column(name))
    return total


def test_packed_bytes_grow_with_the_texts():
    small = shuffled_bytes(2, 100)
    assert shuffled_bytes(4, 200) < 2.3 * small
    # However many ranges there are, a shingle brings one id at most.
    assert shuffled_bytes(2, 20_000) < 2 * 200_000 * (8 + 2 + 8) + 2 * 8_000 + 1
