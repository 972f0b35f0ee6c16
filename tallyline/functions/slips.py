"""Finding texts that differ by one typing slip.

Two texts are one slip apart (a character added, left out or replaced, or two neighbours
swapped) only if leaving out at most one character of each makes them equal.  So texts
meet in an equi-join on these shortened forms instead of being compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortened_forms(text: Column) -> Column:
    """Array of ``form``, ``at`` and ``left_out``: the text itself (``at`` 0) and the text
    without its character number ``at``."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.struct(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))).alias("form"),
        i.alias("at"), F.substring(text, i, F.lit(1)).alias("left_out")))
    return F.concat(F.array(F.struct(text.alias("form"), F.lit(0).alias("at"), F.lit("").alias("left_out"))), shorter)


def is_one_slip(form: Column, one: Column, other: Column) -> Column:
    """Whether two texts that share the shortened ``form`` are one slip apart at these places."""
    added = (one["at"] == 0) != (other["at"] == 0)
    replaced = (one["at"] == other["at"]) & (one["left_out"] != other["left_out"])
    # The same character left out at neighbouring places: it changed places with a different one.
    between = F.substring(form, F.least(one["at"], other["at"]), F.lit(1))
    swapped = (F.abs(one["at"] - other["at"]) == 1) & (one["left_out"] == other["left_out"]) & (between != one["left_out"])
    return added | ((one["at"] > 0) & (other["at"] > 0) & (replaced | swapped))
