"""Mix documents of several sources to target weights.

Every source gets a budget of words. As many complete passes over its
documents as fit come first; the rest of the budget goes to a weighted sample
without replacement, the documents with the smallest exponential keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from delaywatch.llm.fill_in_middle import unit_ends
from delaywatch.llm.scratch import Scratch

#: Priorities are whole numbers below 2**60, read in digits of these sizes from the top.
_SHIFTS = (48, 36, 0)


def word_count(text: Column) -> Column:
    """Words of a text, separated by white space; a null text has none."""
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.char_length(F.regexp_replace(trimmed, r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", "x")).cast("long")


def prose_quality(text: Column) -> Column:
    """1 for texts whose words have 3 to 12 characters on average with the space after them, as prose has; a quarter for tables, lists of signs and junk."""
    mean = F.char_length(text) / F.nullif(word_count(text), F.lit(0))
    return F.when(mean.between(3, 12), 1.0).otherwise(0.25)


def source_targets(sizes: DataFrame, limit: int = 3) -> DataFrame:
    """Share the words of all sources by weight.

    ``sizes`` has one row a source: ``source``, ``source_size`` and
    ``weight``. Adds ``target``: no source gets more than ``limit`` times its
    size, and what it cannot take is shared by weight among the others until
    none is above its limit. If every source with a weight is at its limit,
    the targets add up to less than the sizes.
    """
    # Sources reach their limits in the order of limit / weight, so one pass in that order finds those at their limits.
    cap, weight = F.col("source_size") * limit, F.when(F.col("weight") > 0, F.col("weight")).otherwise(0).cast("double")
    full_at = F.when(weight > 0, cap / weight).otherwise(float("inf"))
    every, before = Window.partitionBy(), Window.orderBy("_full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumns({"_cap": cap, "_weight": weight, "_full_at": full_at})
    left_words = F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    left_weight = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_full", (F.col("_weight") > 0) & (left_words >= F.col("_full_at") * left_weight))
    spare = F.sum("source_size").over(every) - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_cap"))).over(every), F.lit(0))
    sharing = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(every)
    share = F.when(F.col("_weight") > 0, F.least(F.col("_cap").cast("double"), spare * F.col("_weight") / sharing)).otherwise(0.0)
    return rows.withColumn("target", F.when(F.col("_full"), F.col("_cap").cast("double")).otherwise(share)).drop(
        "_cap", "_weight", "_full_at", "_full")


def mix_sources(docs: DataFrame, weights: DataFrame | list[float], quality: Column | None = None, doc_id: str = "doc_id",
                source: str = "source", text: str = "text", limit: int = 3, seed: int = 42) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    ``weights`` holds ``source`` and ``weight``, or is a list of weights that
    the sources take in turn, ordered by name with the null source last;
    sources without a weight are left out of the mix. Documents of higher
    ``quality`` are likelier to be in the sampled part; a missing or
    non-positive quality puts a document last.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (words
    wanted from the source, see :func:`source_targets`) and ``taken`` (words
    that the mix takes, repeats counted); columns of ``docs`` with these names
    are replaced. A source's taken words are its rounded target: the last
    document sampled is cut. Null and empty texts have no words. Rows alike in
    id and quality share evenly what is left for them, which may lose a word a
    row. A rerun gives the same mix.

    No source is sorted as a whole. The key at which its budget ends is found
    digit by digit, from words summed per digit.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    # An exponential variable of rate ``quality``, mapped to whole numbers that fall as it rises.
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rate = F.when(quality > 0, quality) if quality is not None else F.lit(1.0)
    key = F.coalesce((float(1 << 60) / (1 - F.ln(uniform) / F.nanvl(rate.cast("double"), F.lit(None)))).cast("long"), F.lit(0))
    sized = docs.withColumns({"size": word_count(F.col(text)), "_key": F.least(key, F.lit((1 << 60) - 1))})

    narrow = scratch.write(sized.select(F.col(source).alias("source"), "size", "_key"), "keys")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, list):
        turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1))
    else:
        given = weights.groupBy(F.col("source").alias("_of")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plan = scratch.write(source_targets(sizes, limit).select(
        F.col("source").alias("_source"), "source_size", "target", epochs.alias("_epochs"),
        (budget - epochs * F.col("source_size")).alias("_left"), F.lit(0).cast("long").alias("_end"), F.lit(0).cast("long").alias("_tied")), "plan")

    same, above = F.col("source").eqNullSafe(F.col("_source")), 60
    for shift in _SHIFTS:
        # Among the rows that agree with the end found so far, the digit at which the words run out.
        digit = F.shiftright("_key", shift)
        fits = F.shiftright("_key", above) == (F.col("_end") if above < 60 else F.lit(0))
        words = narrow.join(plan.select("_source", "_end"), same & fits).groupBy("_source", digit.alias("_digit")).agg(F.sum("size").alias("_words"))
        order = Window.partitionBy("_source").orderBy(F.desc("_digit"))
        sums = words.withColumn("_sum", F.sum("_words").over(order))
        ends = sums.join(plan.select(F.col("_source").alias("_of"), F.col("_left").alias("_budget")), F.col("_source").eqNullSafe(F.col("_of")))
        ends = ends.where((F.col("_sum") > F.col("_budget")) & (F.col("_sum") - F.col("_words") <= F.col("_budget")) & (F.col("_words") > 0))
        ends = ends.select("_of", F.col("_digit").alias("_end"), (F.col("_budget") - F.col("_sum") + F.col("_words")).alias("_left"), F.col("_words").alias("_tied"))
        plan = scratch.write(plan.drop("_end", "_left", "_tied").join(ends, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"), f"plan-{shift}")
        above = shift

    part = F.when(F.col("_key") > F.col("_end"), F.col("size")).when(
        F.col("_key") == F.col("_end"), F.when(F.col("size") == F.col("_tied"), F.col("_left")).otherwise(
            F.floor(F.col("_left") / F.col("_tied") * F.col("size")).cast("long"))).otherwise(0)
    taken = F.coalesce(F.col("_epochs") * F.col("size"), F.lit(0)) + F.coalesce(part, F.lit(0))
    own = plan.withColumnRenamed("source_size", "_size").withColumnRenamed("target", "_target")
    return sized.join(own, F.col(source).eqNullSafe(F.col("_source")), "left").withColumns(
        {"source_size": F.col("_size"), "target": F.col("_target"), "taken": taken}).drop(
            "_key", "_source", "_size", "_target", "_epochs", "_left", "_end", "_tied")


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix, each row of :func:`mix_sources` as often as it is taken.

    The last copy of a document taken in part is cut after the words taken; a
    document of which nothing is taken is left out. Adds ``copy``, from 0.
    """
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
    left = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))
    return copies.withColumn(text, F.when(left == F.col("size"), F.col(text)).otherwise(_first_words(text, left)))


@F.arrow_udf(StringType())
def _first_words(texts: pa.Array, words: pa.Array) -> pa.Array:
    """Each text up to the end of its ``words``-th word."""
    def cut() -> Iterator[str]:
        for text, n, ends in zip(texts, np.asarray(words), unit_ends(texts)):
            yield (text.as_py() or "")[: ends[min(n, len(ends) - 1)]]
    return pa.array(cut(), pa.string())
