import numpy as np
import pytest

from medsift.llm.keys import KeyIndex, factorize_keys

MAX_INT64 = (1 << 63) - 1
HASHES = np.random.default_rng(0).integers(MAX_INT64, size=5000).tolist()
CASES = {
    "none": [],
    "one": [7],
    "ends of the range": [MAX_INT64, 0, MAX_INT64 - 1, 1, 0],
    "hashes with repeats": HASHES + HASHES[::3],
    "alike but for the lowest bits": [
        key ^ low_bits for low_bits in (3, 0, 1, 3) for key in HASHES
    ],
    "crowded": [*range(254, -1, -1), 1 << 62],
}


@pytest.mark.parametrize("case", CASES)
def test_factorize_keys_returns_sorted_unique_keys_and_ranks(case):
    unique_keys, ranks = factorize_keys(np.array(CASES[case], np.int64))
    assert unique_keys.tolist() == sorted(set(CASES[case]))
    assert unique_keys[ranks].tolist() == CASES[case]


@pytest.mark.parametrize("case", CASES)
def test_key_index_finds_only_indexed_keys(case):
    position_by_key = {
        key: position for position, key in enumerate(sorted(set(CASES[case])))
    }
    lookup_keys = sum(CASES.values(), [])
    positions = KeyIndex(np.array(list(position_by_key), np.int64)).places(
        np.array(lookup_keys)
    )
    assert positions.tolist() == [position_by_key.get(key, -1) for key in lookup_keys]
