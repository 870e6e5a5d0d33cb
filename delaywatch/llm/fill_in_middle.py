"""Texts rearranged so that a model learns to fill in a middle part.

A text is cut at two word boundaries into prefix, middle and suffix. The
prefix-suffix-middle form (``psm``) is ``<P>prefix<S>suffix<M>middle``, the
suffix-prefix-middle form (``spm``) ``<S>suffix<P>prefix<M>middle``; ``plain``
texts stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from delaywatch.llm.rank_index import RankIndex
from delaywatch.llm.words import is_space, slices, text_buffers

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def unit_ends(texts: pa.Array):
    """Yields the ends of the units of each text in turn, in code points, after a first 0.

    A unit is a word with the white space before it; white space at the end
    of a text is a unit of its own.
    """
    data, offsets = text_buffers(texts)
    for i, j in slices(offsets):
        part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        inside = ~is_space(part)
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[at[1:][np.diff(at) > 0] - 1] = True
        ends = np.flatnonzero(closes) + 1
        points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        of = np.searchsorted(ends, at, "right")
        for k in range(j - i):
            yield np.concatenate([[0], points[ends[of[k] : of[k + 1]]] - points[at[k]]])


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("units", "first", "second")]))
def _cuts(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    """The number of units of each text and the offsets of two cuts, drawn from all its boundaries by ``a`` and ``b``."""
    found = np.zeros((len(texts), 3), np.int64)
    draws = np.stack([a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)], axis=1)
    for row, draw, ends in zip(found, draws, unit_ends(texts)):
        row[0] = len(ends) - 1
        row[1:] = RankIndex.fit(ends).offsets(np.sort(draw % len(ends)))
    return pa.StructArray.from_arrays([pa.array(x) for x in found.T], ["units", "first", "second"])


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
                   spm_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``spm_percent`` of these in the suffix-prefix-middle form.

    Adds ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points, null if plain) and ``output``; columns of
    ``docs`` with these names are replaced, all others kept. Cuts and form
    depend on ``seed`` and the id alone, so repeated rows come out alike and a
    rerun gives the same. Both cuts may fall on one boundary, or on the start
    or end of the text.

    A null text counts as empty. Empty texts and those that hold a marker
    already stay plain. A null id counts as an id of no characters.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    plain = (whole == "") | whole.rlike(_MARKER) | (draw[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < spm_percent, "spm").otherwise("psm")
    cut = docs.withColumn("_cuts", _cuts(whole, draw[0], draw[1])).withColumns({
        "n": F.col("_cuts.units"), "form": form,
        "prefix_chars": F.when(~plain, F.col("_cuts.first")),
        "middle_chars": F.when(~plain, F.col("_cuts.second") - F.col("_cuts.first"))})
    a, b = F.col("_cuts.first").cast("int"), F.col("_cuts.second").cast("int")
    prefix, middle = F.substring(whole, F.lit(1), a), F.substring(whole, a + 1, b - a)
    suffix = F.substring(whole, b + 1, F.char_length(whole))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    return cut.withColumn("output", F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(whole)).drop("_cuts")


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`fill_in_middle`; a null text comes back empty.

    Rearranged texts hold no marker of their own, so the three markers in the
    output are those that were put in.
    """
    parts = F.split(output, _MARKER)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
