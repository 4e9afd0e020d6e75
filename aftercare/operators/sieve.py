"""A Bloom filter for pre-filtering a large table by key without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21
_MIN_WORDS = 1 << 10
_KEYS_PER_WORD = 8
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


class BloomFilter:
    """A Bloom filter stored as a table of 64-bit words that is small enough to broadcast.

    There are no false negatives, but the false positive rate is up to about 3%, so candidates need
    an exact check afterwards. Beyond ``8 * max_words`` keys, the filter stops growing and the
    false positive rate rises. Null keys match each other.

    Args:
        keys_df: The keys, which may contain duplicates. Scanned several times, so it should be a plain or filtered table.
        max_words: Maximum size of the filter, in 64-bit words.
    """

    def __init__(self, keys_df: DataFrame, max_words: int = MAX_WORDS):
        # Hashes depend on the data type, so cast the keys of probed tables to the types in keys_df.
        self._hash = F.xxhash64(
            *[F.col(field.name).try_cast(field.dataType) for field in keys_df.schema]
        )
        self._size = min(max(keys_df.count() // _KEYS_PER_WORD, _MIN_WORDS), max_words)
        self._words = (
            self._placed(keys_df)
            .groupBy("_word")
            .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
        )

    def candidates(self, df: DataFrame, also: Column | None = None) -> DataFrame:
        """Return the rows whose key may be in the filter, plus those that satisfy ``also``."""
        return self._where(
            df, self._passes() if also is None else self._passes() | also
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not :meth:`candidates`. Their keys are definitely not in the filter."""
        return self._where(df, ~self._passes())

    @staticmethod
    def _passes() -> Column:
        return F.expr(f"(({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", self._hash).withColumn(
            "_word", F.pmod("_hash", F.lit(self._size))
        )

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        return (
            self._placed(df)
            .join(F.broadcast(self._words), "_word", "left")
            .filter(condition)
            .select(*df.columns)
        )
