"""A size-bounded Bloom filter that lets tasks discard non-matching hashes before a join."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 2**21
_BLOCKS_PER_HASH = 4
# Offsets of the three 6-bit hash fields that select which bits to set in a 64-bit block.
_BIT_OFFSETS = (40, 46, 52)


def build_bloom_filter(
    df: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build and broadcast a Bloom filter over a `long` column.

    Returns a function that tasks can call to get the indices of hashes that may be in the column.
    There are no false negatives. The filter uses at most 16 MB; exceeding its capacity only raises
    the false positive rate.
    """
    num_blocks = min(MAX_BLOCKS, 1 << (_BLOCKS_PER_HASH * df.count()).bit_length())
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({column}, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    block_masks = (
        df.groupBy(F.pmod(column, F.lit(num_blocks)))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_blocks = df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))

    def probe(hashes: np.ndarray) -> np.ndarray:
        probed_blocks = broadcast_blocks.value[hashes.view(np.int64) & (num_blocks - 1)]
        indices = np.flatnonzero(probed_blocks)
        for offset in _BIT_OFFSETS:
            indices = indices[
                (probed_blocks[indices] >> (hashes[indices] >> offset & 63)) & 1 == 1
            ]
        return indices

    return probe
