"""Sparing a join the rows that cannot match, with a Bloom filter made of built-in operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns

_BLOCK_INDEX_BITS = 21


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The `rows` whose `key` occurs in `wanted`, and a few others, without shuffling `rows`.

    A key sets two bits in one of 2^21 cells of 64 bits. That bounds the broadcast however many
    keys there are; beyond some twenty million, the filter merely lets more rows pass.
    """
    hashed = f"xxhash64({key})"
    cell = f"shiftrightunsigned({hashed}, {64 - _BLOCK_INDEX_BITS})"
    bits = f"(shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(shiftright({hashed}, 6) & 63)))"
    cells = wanted.groupBy(*named_columns(bloom_cell=cell)).agg(
        *named_columns(bloom_bits=f"bit_or({bits})")
    )
    is_set = F.expr(f"bloom_cell = {cell} AND bloom_bits & {bits} = {bits}")
    return rows.join(F.broadcast(cells), is_set, "left_semi")
