"""Bloom filter pruning of a large table before a selective join.

When the join keys are too large to broadcast, Spark shuffles the whole table. A Bloom filter of the keys
has a bounded size, so it can always be broadcast, and it drops most unmatched rows at the scan.
It has no false negatives, so it affects only the shuffle size and never the join result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from touchcredit.operators.skew import estimated_bytes, get_max_task_rows

# Size in 64-bit words. The false positive rate is about 5% at ten million keys and rises with more.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4
# A high estimate of the size of a Parquet row.
ROW_BYTES_ON_DISK = 64


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` with a Bloom filter of `keys`. False positives remain, so an exact join must follow.

    Return `df` unchanged if it fits in a few tasks, or if the key types differ and would hash differently.
    """
    if (
        not set(keys.dtypes) <= set(df.dtypes)
        or estimated_bytes(df) <= get_max_task_rows(df) * ROW_BYTES_ON_DISK
    ):
        return df
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    bloom_filter = keys.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )
