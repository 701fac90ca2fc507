"""A Bloom filter made of built-in functions: a table of 64-bit words, of bounded size, that is broadcast and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, shiftright

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_WORDS = 1 << 22
# With more keys than this, even the largest filter passes over half of all other rows.
SATURATION_KEY_COUNT = 32 * MAX_WORDS


def flag_bloom_candidates(
    rows: DataFrame, keys: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Add ``is_suspect``: true for every row whose ``key``, a 64-bit hash, is one of the ``n_keys`` in ``keys``.

    It is also true for about one in 200 of the others, and for more once the filter has reached its largest size.
    """
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word = pmod(shiftright(key, 6 * BITS_PER_KEY), n_words).alias("word")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int({key} >> {6 * n} & 63))" for n in range(BITS_PER_KEY)
        )
    )
    bloom = keys.groupBy(word).agg(bit_or(bits).alias("bits"))
    probed = rows.select("*", word).join(broadcast(bloom), "word", "left")
    return probed.withColumn(
        "is_suspect", col("bits").bitwiseAND(bits).eqNullSafe(bits)
    ).drop("word", "bits")
