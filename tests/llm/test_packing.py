import numpy as np
import pyarrow as pa
import pytest

from medsift.llm.arrays import lengths_to_offsets
from medsift.llm.packing import pack, pack_sorted, unpack, unpack_sorted

BOUNDARY_VALUES = sorted(
    {(1 << bits) - delta for bits in range(64) for delta in (0, 1)} - {1 << 63}
)


def pack_rows(pack_fn, rows):
    return pack_fn(
        np.array(sum(rows, []), np.int64), lengths_to_offsets(list(map(len, rows)))
    )


@pytest.mark.parametrize(
    "rows",
    [[], [[0, 127], [1]], [BOUNDARY_VALUES, [], [300], BOUNDARY_VALUES[::-1], [0]]],
)
def test_pack_round_trips_all_bit_widths_in_bulk_and_per_row(rows):
    packed = pack_rows(pack, rows)
    assert unpack(packed).tolist() == sum(rows, [])
    assert [unpack(packed[i : i + 1]).tolist() for i in range(len(packed))] == rows


def test_pack_sorted_round_trips_mixed_width_chunks():
    chunks = [
        [],
        *(
            [[0, value], [value], [value, value]]
            for value in BOUNDARY_VALUES + BOUNDARY_VALUES[::-1]
        ),
        [BOUNDARY_VALUES],
    ]
    values, offsets = unpack_sorted(
        pa.chunked_array([pack_rows(pack_sorted, chunk) for chunk in chunks])
    )
    assert [row.tolist() for row in np.split(values, offsets[1:-1])] == sum(chunks, [])
    assert [array.tolist() for array in unpack_sorted(pack_rows(pack_sorted, []))] == [
        [],
        [0],
    ]


def test_pack_sorted_uses_six_bytes_per_key_for_one_million_hashes():
    keys = np.sort(np.random.default_rng(0).integers(1 << 63, size=1_000_000))
    assert len(pack_sorted(keys, lengths_to_offsets([len(keys)]))[0].as_py()) == 6 * (
        len(keys) + 1
    )
