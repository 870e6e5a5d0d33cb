"""Selects large rows by their ids without shuffling the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map of ids that every executor gets: at most 2 MB, in 262,144 words.
BITS = 1 << 24


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``ids``, a table of that column alone; repeated ids do no harm.

    There may be too many ids to send to every executor. A map of their hashes
    has a fixed size; rows that it rules out are dropped where they are read,
    and only the rest is shuffled to be compared with the ids themselves.
    """
    place = f"pmod(xxhash64(`{column}`), {BITS})"
    word, bit = F.expr(f"{place} div 64"), F.expr(f"shiftleft(1L, cast({place} % 64 AS int))")
    bits = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    likely = rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    # An inner join stays behind the sieve, where the optimizer would move a semi join before it.
    return likely.join(ids.distinct(), column).select(*rows.columns)
