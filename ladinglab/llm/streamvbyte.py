"""Stream VByte integer encoding with separate control bytes (Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. One control byte holds the lengths of four
integers, two bits each, so a 256-entry lookup table gives the byte layout of any group. Each row is
zero-padded to a multiple of four integers so that it can be decoded independently.
"""

import numpy as np

from ladinglab.llm.arrays import Ragged, prefix_sums, concat_ranges

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
# For each control byte, which of the 16 bytes of its four integers are stored, and how many.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(numbers: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row of unsigned 32-bit integers as control bytes and data bytes."""
    lengths = numbers.lengths
    pad_indices = np.repeat(numbers.offsets[1:], -lengths % 4)
    padded = np.insert(numbers.values.astype("<u4", copy=False), pad_indices, 0)
    len_codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (
        len_codes[0::4]
        | len_codes[1::4] << 2
        | len_codes[2::4] << 4
        | len_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(_BYTE_MASKS.take(control, axis=0).ravel())
    return split_rows(lengths, control, data)


def split_rows(
    lengths: np.ndarray, control: np.ndarray, data: np.ndarray
) -> tuple[Ragged, Ragged]:
    """Split the control and data streams into rows that encode `lengths` integers each."""
    offsets = prefix_sums((lengths + 3) // 4)
    return Ragged(control, offsets), Ragged(
        data, prefix_sums(_GROUP_BYTES.take(control))[offsets]
    )


def decode(lengths: np.ndarray, control: Ragged, data: Ragged) -> Ragged:
    """Decode the `control` and `data` streams from `encode` into rows of `lengths` integers."""
    byte_mask = _BYTE_MASKS.take(control.values, axis=0).ravel()
    padded = np.zeros(len(byte_mask), np.uint8)
    padded[np.flatnonzero(byte_mask)] = data.values
    pad_indices = concat_ranges(4 * control.offsets[:-1] + lengths, -lengths % 4)
    return Ragged(np.delete(padded.view("<u4"), pad_indices), prefix_sums(lengths))
