"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one kind of text.  Here every measure of a text is compared
with the spread of that measure among texts of the same language and source.
The spread comes from quantile sketches that are plain counts of logarithmic
buckets: a quantile is right within ``ACCURACY``, sketches merge by adding
counts, and the result does not depend on the order of rows.  The limits of a source
with few texts in a language are drawn towards those of the whole language.  The limits of a
language with few texts are wider, as its quartiles are less certain; other
languages say nothing about them, since words differ in length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tallyline.llm.texts import SPACES, TokenIndex, per_text
from tallyline.session import working_dir
from tallyline.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Relative error of the sketches' quantiles.
ACCURACY = 0.01
#: Interquartile ranges that a value may lie beyond the quartiles; more in a
#: group of under GROUP_TEXTS texts.
REACH = 3.0
#: Texts from which on a source's limits within a language are wholly its own.
GROUP_TEXTS = 200

#: Measure: its value, the least interquartile range assumed, and whether low
#: values are suspicious too.
MEASURES = {
    "word_length": ("word_chars / n_words", 1.0, True),
    "symbol_share": ("n_symbols / word_chars", 0.02, False),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1, False),
    "repeat_share": ("n_repeat_words / n_words", 0.08, False),
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list) -> int:
    """Words covered by windows of eight words that occur twice or more.

    Windows are compared exactly: equal pairs of words get equal numbers, then
    equal pairs of pairs, then equal pairs of those.
    """
    n = len(words)
    if n <= WINDOW_WORDS:
        return 0
    numbers, width = TokenIndex().numbers(words), 1
    while width < WINDOW_WORDS:
        pairs = numbers[:-width] * (numbers.max() + 1) + numbers[width:]
        distinct, numbers = np.unique(pairs, return_inverse=True)
        width *= 2
        if len(distinct) == len(numbers):
            return 0
    starts = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The counts of ``_COUNTS`` for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _bucket(value: Column) -> Column:
    width = math.log((1 + ACCURACY) / (1 - ACCURACY))
    return F.when(value > 0, F.ceil(F.ln(value) / width)).cast("int")


def _bucket_value(bucket: Column) -> Column:
    growth = (1 + ACCURACY) / (1 - ACCURACY)
    return F.coalesce(2 * F.pow(F.lit(growth), bucket) / (growth + 1), F.lit(0.0))


def _limits(sketch: DataFrame, by: list[str]) -> DataFrame:
    """Lowest and highest usual value per group of ``by`` and measure."""
    merged = sketch.groupBy(*by, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "measure")
    ranked = merged.select(
        "*", F.sum("n").over(group).alias("total"),
        F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first())
                        .rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("up_to") >= F.col("total") * q, _bucket_value(F.col("bucket"))))

    spread = F.create_map(*[F.lit(x) for m, (_, least, _) in MEASURES.items() for x in (m, least)])
    lows = [m for m, (_, _, low) in MEASURES.items() if low]
    out = ranked.groupBy(*by, "measure").agg(
        F.first("total").alias("texts"), quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
    wider = F.greatest(F.lit(1.0), F.sqrt(GROUP_TEXTS / F.col("texts")))
    reach = REACH * wider * F.greatest(F.col("q3") - F.col("q1"), spread[F.col("measure")])
    return out.select(*by, "measure", "texts", (F.col("q3") + reach).alias("high"),
                      F.when(F.col("measure").isin(lows), F.col("q1") - reach).alias("low"))


def group_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source with a map from measure to its limits."""
    values = F.explode(F.map_from_arrays(
        F.array(*map(F.lit, MEASURES)), F.array(*map(F.col, MEASURES)))).alias("measure", "value")
    sketch = (measured.where("not base_failed").select("_lang", "_source", values)
              .groupBy("_lang", "_source", "measure", _bucket(F.col("value")).alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")))
    own, language = _limits(sketch, ["_lang", "_source"]), _limits(sketch, ["_lang"])

    def limits(df: DataFrame, name: str, by: list[str]) -> DataFrame:
        return df.select(*by, "measure", F.struct("low", "high").alias(name),
                         F.col("texts").alias(f"{name}_texts"))

    chosen = (limits(own, "own", ["_lang", "_source"])
              .join(limits(language, "language", ["_lang"]), ["_lang", "measure"]))
    # A source's own limits count the more, the more texts it has.
    share = F.least(F.lit(1.0), F.col("own_texts") / GROUP_TEXTS)
    limit = F.struct(*[(share * F.col("own")[end] + (1 - share) * F.col("language")[end]).alias(end)
                       for end in ("low", "high")])
    return chosen.groupBy("_lang", "_source").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", limit))).alias("_limits"))


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang",
                        source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with each text's counts, ``base_failed``, ``broken`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated
    passages.  Other texts are kept if every measure lies within the limits of
    their language and source; ``broken`` lists those that do not.  NULL
    languages and sources form groups of their own; a NULL text has no words.
    Every row gives one row, repeated rows too; columns named like a new one
    are replaced.  The measured rows (with the columns of ``keep``) are
    checkpointed, so that limits and verdicts rest on the same values.
    """
    working_dir(docs.sparkSession)
    kept = [c for c in (keep or docs.columns) if c not in {*_COUNTS, "base_failed", "broken", "kept"}]
    # The caller's columns travel as one, so that no name can clash.
    grouped = docs.select(F.struct(F.lit(0).alias("_"), *[docs[c] for c in kept]).alias("_row"), docs[text].alias("_measured"),
                          F.coalesce(F.concat(F.lit("="), docs[lang].cast("string")), F.lit("")).alias("_lang"),
                          F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit("")).alias("_source"))
    measured = per_text(grouped, lambda texts: list(zip(*map(measure, texts))) or [[]] * len(_COUNTS),
                        [StructField(c, LongType()) for c in _COUNTS], "_measured",
                        ["_row", "_lang", "_source"])
    measured = measured.select(
        "*", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words").alias("base_failed"),
        *[F.expr(f"if(n_words > 0, {value}, 0D)").alias(name)
          for name, (value, _, _) in MEASURES.items()]).checkpoint()
    joined = measured.join(group_limits(measured), ["_lang", "_source"], "left")
    broken = F.filter(F.array(*[
        F.when((F.col(m) > F.col("_limits")[m]["high"]) | (F.col(m) < F.col("_limits")[m]["low"]), m)
        for m in MEASURES]), lambda m: m.isNotNull())
    return (joined.withColumn("broken", broken)
            .select(*[F.col("_row")[c].alias(c) for c in kept], *_COUNTS, "base_failed", "broken",
                    (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "broken")
