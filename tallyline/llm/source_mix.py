"""Mixing sources to target numbers of words by entropy balancing.

Documents get rates as close as possible to their prior weights, in relative
entropy per word, such that each source's expected words equal its target.  The
solution tilts the weights exponentially: rate = weight x exp(source's
multiplier), at most ``MAX_RATE``.  The multipliers solve a convex dual problem
by Newton steps, each an aggregation over the cluster.  Rates are then rounded
to whole copies by a hash of the document's id, and evenly among rows that share an
id or have none; the few large documents of each
source come last and in turn, each making up for the error that the others left.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.shipping import ship_package
from tallyline.llm.texts import word_count
from tallyline.operators.joins import checked_broadcast
from tallyline.operators.ordinal import row_ordinal
from tallyline.session import working_dir
from tallyline.sources.tables import read_table

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
MAX_RATE = 3
#: A document larger than this share of its source is rounded with regard to the
#: others, so a source has at most 1 / LARGE_SHARE of them.
LARGE_SHARE = 1 / 2000
_TOLERANCE = 1e-9
_MOST_STEPS = 60
_LAST = 12
_GOLDEN = (5 ** 0.5 - 1) / 2


def source_targets(sized: DataFrame, weights: tuple = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in order of code point (NULL last) weigh ``weights``, repeating, and
    share the size of all rows.  No target exceeds ``MAX_RATE`` times its
    source's size; what is over goes to the other sources by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = row_ordinal(totals, [F.col("source").asc_nulls_last()], "at")
    sources = numbered.select("source", "source_size",
                              cycle[(F.col("at") % len(weights)).cast("int")].alias("weight")).checkpoint()
    most, level = F.col("source_size") * float(MAX_RATE), 0.0
    while True:
        full = F.col("weight") * level > most
        whole, held, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        new = ((whole or 0) - (held or 0.0)) / open_weight if open_weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.select("source", "source_size", F.least(F.col("weight") * level, most).alias("target"))


def balanced_rates(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """The multiplier of each source, found by Newton steps on the dual problem.

    ``cells`` has the words of each ``source`` and prior ``weight``, which is all
    that the dual depends on.
    """
    state = targets.select(F.col("source").alias("of"), "target", F.lit(0.0).alias("multiplier"))
    for _ in range(_MOST_STEPS):
        tilted = F.col("weight") * F.exp("multiplier")
        words = F.col("size") * F.least(F.lit(float(MAX_RATE)), tilted)
        gathered = (cells.join(state, F.col("source").eqNullSafe(F.col("of")))
                    .groupBy("of", "target", "multiplier")
                    .agg(F.sum(words).alias("words"),
                         F.sum(F.when(tilted < MAX_RATE, words).otherwise(0.0)).alias("slope")))
        # Newton on the logarithm of the words, which is nearly linear in the multiplier.
        gap = F.when((F.col("words") > 0) & (F.col("target") > 0), F.ln(F.col("target") / F.col("words"))).otherwise(0.0)
        step = F.when(F.col("slope") > 0, gap * F.col("words") / F.col("slope")).when(gap < 0, gap).otherwise(0.0)
        state = gathered.select("of", "target", (F.col("multiplier") + step).alias("multiplier"),
                                F.abs(step).alias("step")).checkpoint()
        if (state.agg(F.max("step")).first()[0] or 0.0) < _TOLERANCE:
            break
    return state.select("of", "multiplier")


def _round_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Copies of one source's large documents, largest first; ``left`` words are
    still to be taken by them."""
    rows = rows.sort_values(["size", "pick", "id"], ascending=[False, True, True])
    left, size_left = float(rows["left"].iat[0]), float(rows["size"].sum())
    copies = []
    for size, pick, after in zip(rows["size"].tolist(), rows["pick"].tolist(), range(len(rows) - 1, -1, -1)):
        # The smallest are rounded to the nearest, so that they end on the target.
        rate = min(max(left / size_left, 0), MAX_RATE)
        copies.append(min(int(rate + (pick if after >= _LAST else 0.5)), MAX_RATE))
        left, size_left = left - copies[-1] * size, size_left - size
    return rows.assign(copies=copies)[["id", "source", "size", "source_size", "target", "copies"]]


def numbered_within_id(sized: DataFrame) -> DataFrame:
    """Rows with ``nth``, their number from 0 among those of the same ``id``.

    Only rows whose id is missing or repeated are put in order.
    """
    unclear = sized.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.col("id").alias("of"))
    unclear = checked_broadcast(unclear)
    same = F.col("id").eqNullSafe(F.col("of"))
    # A hash stands for the id, as groups need a value.
    several = sized.join(unclear, same, "left_semi").withColumn("hash", F.xxhash64("id"))
    several = row_ordinal(several, ["source", "size", "weight"], "nth", group_by=("hash",)).drop("hash")
    return sized.join(unclear, same, "left_anti").withColumn("nth", F.lit(0).cast("bigint")).unionByName(several)


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, id_col: str = "doc_id", source: str = "source",
                text: str = "text", prior: str | None = None) -> DataFrame:
    """Every document's ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``prior`` names a column of positive weights (NULL: 1), higher for documents
    to be preferred.  NULL texts have size 0, and documents of size 0 are taken
    once.  The result depends on the rows alone, not on their order, so reruns
    agree; repeated rows come back as often as they came.
    """
    spark = docs.sparkSession
    working_dir(spark), ship_package(spark)
    weight = F.coalesce(docs[prior].cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    sized = docs.select(docs[id_col].alias("id"), docs[source].cast("string").alias("source"),
                        word_count(docs[text]).alias("size"), weight.alias("weight")).checkpoint()
    targets = source_targets(sized, weights).checkpoint()
    cells = sized.groupBy("source", "weight").agg(F.sum("size").alias("size"))
    plan = targets.join(balanced_rates(cells, targets), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", "multiplier")
    # Joins leave the rows of a large source where they are while the sources are few.
    plan = checked_broadcast(plan)
    # Rows of one id are rounded evenly: each picks a golden section further on.
    pick = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30) + F.col("nth") * _GOLDEN
    pick = pick - F.floor(pick)
    rated = numbered_within_id(sized).join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", pick.alias("pick"),
        F.when(F.col("target") > 0, F.least(F.lit(float(MAX_RATE)), F.col("weight") * F.exp("multiplier")))
        .otherwise(1.0).alias("rate"),
        (F.col("size") > F.col("source_size") * LARGE_SHARE).alias("large"))
    small = rated.where("not large").withColumn(
        "copies", F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("rate") + F.col("pick"))).cast("int"))
    taken = small.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    large = (rated.where("large").join(checked_broadcast(taken), F.col("source").eqNullSafe(F.col("of")), "left")
             .withColumn("left", F.col("target") - F.coalesce("taken", F.lit(0))))
    columns = ["id", "source", "size", "source_size", "target", "copies"]
    schema = small.select(*columns).schema
    rounded = large.select("id", "source", "size", "source_size", "target", "pick", "left").groupBy(
        "source").applyInPandas(_round_large, schema)
    return small.select(*columns).union(rounded).withColumnRenamed("id", id_col)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the default mix takes of every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")
