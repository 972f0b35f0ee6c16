"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over characters, learned
from its labelled texts.  Probabilities lie in sorted arrays of packed n-grams,
one array per order for all languages together.  A text takes the language of
the lowest cross-entropy per character.  How high that entropy usually is among
labelled texts of the language says when the answer should be doubted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyline.llm.shipping import ship_package
from tallyline.llm.texts import TokenIndex, per_text, spread
from tallyline.session import working_dir
from tallyline.sources.tables import read_table

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
#: n-grams rarer than this share of their language's are left to lower orders,
#: so that a model has at most 1 / MIN_SHARE n-grams per order and language.
MIN_SHARE = 2e-6
#: Characters beyond which a text's evidence does not grow.
EVIDENCE_CHARS = 40
#: Share of a language's labelled texts whose cross-entropy is accepted.
ACCEPTED = 0.995
_BITS = 16  # of a character in an n-gram; rare planes share codes with the first
_EDGE = ord(" ")


def _letters():
    import regex

    return regex.compile(r"\p{L}+").findall


def packed_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of each word and at the word's
    end, packed into 64 bits, and the number of n-grams of each word."""
    frame = " " * (ORDER - 1)
    codes = np.frombuffer("".join([f"{frame}{w} " for w in words])
                          .encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.int64) & ((1 << _BITS) - 1)
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    framed = lengths + ORDER - 1
    ends = spread(np.cumsum(framed) - framed + ORDER - 1, lengths)
    grams = np.zeros(len(ends), np.int64)
    for back in range(ORDER - 1, -1, -1):
        grams = grams << _BITS | codes[ends - back]
    return grams, lengths


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and its number ``n`` over all rows of ``lang``, ``text``."""
    def run(batches):
        find = _letters()
        for batch in batches:
            words: dict[str, TokenIndex] = {}
            uses: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                index = words.setdefault(lang, TokenIndex())
                uses.setdefault(lang, []).append(index.numbers(find((text or "").lower())))
            for lang, index in words.items():
                times = np.bincount(np.concatenate(uses[lang]), minlength=len(index))
                grams, lengths = packed_grams(list(index))
                distinct, at = np.unique(grams, return_inverse=True)
                n = np.bincount(at, np.repeat(times, lengths), minlength=len(distinct))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct),
                     pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    ship_package(labelled.sparkSession)
    schema = StructType([StructField("lang", StringType()), StructField("gram", LongType()),
                         StructField("n", LongType())])
    return (labelled.select("lang", "text").mapInArrow(run, schema)
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _mask(order: int) -> int:
    return -1 if order * _BITS >= 64 else (1 << order * _BITS) - 1


class LanguageModels:
    """Kneser-Ney models of several languages over shared arrays of n-grams."""

    def __init__(self, counts: list):
        """``counts``: for each order from 1 a data frame of lang, gram and n."""
        self.languages = sorted(set(counts[0]["lang"]))
        number = {lang: i for i, lang in enumerate(self.languages)}
        self.keys, self.log_p, self.log_back = [], [], []
        shape = len(self.languages)
        for order, table in enumerate(counts, 1):
            grams = table["gram"].to_numpy(np.int64)
            higher = grams[:0] if order == len(counts) else counts[order]["gram"].to_numpy(np.int64)
            keys = np.unique(np.concatenate([grams, higher >> _BITS & _mask(order)]))
            p = np.full((len(keys), shape), np.nan)
            lang = table["lang"].map(number).to_numpy(np.int64)
            n = table["n"].to_numpy(float)
            if order == 1:
                total, kinds = np.bincount(lang, n, shape), np.bincount(lang, minlength=shape)
                rest = DISCOUNT * kinds / total / (len(keys) + 1)
                p[:] = rest
                p[np.searchsorted(keys, grams), lang] += (n - DISCOUNT) / total[lang]
                self.unseen = np.log(rest)
            else:
                context = np.searchsorted(self.keys[-1], grams >> _BITS & _mask(order - 1))
                cells = context * shape + lang
                size = len(self.keys[-1]) * shape
                total, kinds = np.bincount(cells, n, size), np.bincount(cells, minlength=size)
                back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                self.log_back.append(np.log(back).reshape(-1, shape))
                lower = np.exp(self._log_p(grams & _mask(order - 1), order - 1)[np.arange(len(lang)), lang])
                p[np.searchsorted(keys, grams), lang] = (
                    np.maximum(n - DISCOUNT, 0) / total[cells] + back[cells] * lower)
            self.keys.append(keys)
            self.log_p.append(np.log(p))

    def _find(self, grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return at, keys[at] == grams

    def _log_p(self, grams: np.ndarray, upto: int) -> np.ndarray:
        """Log probability of each n-gram's last character, a column per language."""
        at, found = self._find(grams & _mask(1), 1)
        out = np.where(found[:, None], self.log_p[0][at], self.unseen)
        for order in range(2, upto + 1):
            at, found = self._find(grams >> _BITS & _mask(order - 1), order - 1)
            out = out + np.where(found[:, None], self.log_back[order - 2][at], 0)
            at, found = self._find(grams & _mask(order), order)
            own = np.where(found[:, None], self.log_p[order - 1][at], np.nan)
            out = np.where(np.isnan(own), out, own)
        return out

    def cross_entropies(self, texts: list[list[str]]) -> list[tuple[int, np.ndarray]]:
        """For each text's words: characters, and cross-entropy per character by language."""
        index = TokenIndex()
        numbered = [index.numbers(words) for words in texts]
        if not index:
            return [(0, np.zeros(len(self.languages)))] * len(texts)
        grams, lengths = packed_grams(list(index))
        distinct, at = np.unique(grams, return_inverse=True)
        log_p = self._log_p(distinct, ORDER)
        word = np.repeat(np.arange(len(lengths)), lengths)
        costs = np.stack([-np.bincount(word, log_p[at, i]) for i in range(len(self.languages))], 1)
        sizes = [int(lengths[n].sum()) for n in numbered]
        return [(size, costs[n].sum(0) / max(size, 1)) for size, n in zip(sizes, numbered)]


def train_language_models(labelled: DataFrame, min_share: float = MIN_SHARE) -> LanguageModels | None:
    """Models of the languages in column ``lang`` from all texts of ``labelled``.

    Rows without a language or a letter teach nothing; without any other row
    there is no model (None).  The driver receives at most 1 / ``min_share``
    n-grams per order and language.
    """
    working_dir(labelled.sparkSession)
    grams = count_grams(labelled.where("lang is not null")).checkpoint()
    counts = []
    for order in range(ORDER, 0, -1):
        totals = grams.groupBy("lang").agg((F.sum("n") * min_share).alias("least"))
        counts.append(grams.join(totals, "lang").where("n >= least")
                      .select("lang", "gram", "n").toPandas().sort_values(["gram", "lang"]))
        # Below the highest order an n-gram counts once for each character seen before it.
        grams = grams.groupBy("lang", F.col("gram").bitwiseAND(_mask(order - 1)).alias("gram")).agg(
            F.count(F.lit(1)).alias("n"))
    return LanguageModels(counts[::-1]) if len(counts[-1]) else None


def score_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``cross_entropy`` (of that language, per
    character) and ``posterior`` of every whole text.

    NULL texts and texts without a letter get ``und``, NULL and 0.  Of equally
    good languages the first by code point wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute(texts: list) -> list:
        find, known = _letters(), shared.value
        words = [find((t or "").lower()) for t in texts]
        langs, entropies, posteriors = [], [], []
        for size, entropy in known.cross_entropies(words) if known else [(0, None)] * len(words):
            if not size:
                langs.append(UNKNOWN), entropies.append(None), posteriors.append(0.0)
                continue
            best = int(np.argmin(entropy))
            odds = np.exp((entropy[best] - entropy) * min(size, EVIDENCE_CHARS))
            langs.append(known.languages[best])
            entropies.append(float(entropy[best]))
            posteriors.append(float(1 / odds.sum()))
        return [langs, entropies, posteriors]

    return per_text(docs, compute, [StructField("lang_pred", StringType()),
                                    StructField("cross_entropy", DoubleType()),
                                    StructField("posterior", DoubleType())], text, keep)


def identify_languages(docs: DataFrame, training: Column, keep: list[str]) -> DataFrame:
    """Predict the language of every row's ``text``, learning from the rows
    where ``training`` holds and ``lang`` is not NULL.

    Returns ``keep``, ``lang_pred``, ``cross_entropy``, ``score`` and
    ``accepted``.  A text whose cross-entropy exceeds that of almost all
    training texts of its language (``ACCEPTED``) is not accepted, and its
    score sinks with the excess.  Every row gives one row, repeated rows too; columns
    named like a new one are replaced.  An empty table gives an empty one.
    """
    keep = [c for c in keep if c not in ("lang_pred", "cross_entropy", "score", "accepted")]
    # The caller's columns travel as one, so that no name can clash.
    marked = docs.select(F.struct(F.lit(0).alias("_"), *[docs[c] for c in keep]).alias("_row"), docs["text"].alias("_said"),
                         F.when(training, docs["lang"]).alias("_lang"))
    models = train_language_models(marked.select(F.col("_lang").alias("lang"), F.col("_said").alias("text")))
    scored = score_languages(marked, models, "_said", ["_row", "_lang"]).checkpoint()
    usual = (scored.where("_lang = lang_pred").groupBy("lang_pred")
             .agg(F.percentile_approx("cross_entropy", ACCEPTED, 1000).alias("_usual")))
    excess = F.greatest(F.lit(0.0), F.coalesce(F.col("cross_entropy") - F.col("_usual"), F.lit(0.0)))
    # One row per learned language, as many as the driver holds already.
    return scored.join(F.broadcast(usual), "lang_pred", "left").select(
        *[F.col("_row")[c].alias(c) for c in keep], "lang_pred", "cross_entropy", (F.col("posterior") * F.exp(-excess)).alias("score"),
        ((excess == 0) & (F.col("lang_pred") != UNKNOWN)).alias("accepted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs, ~F.col("held_out"), ["doc_id", "lang", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")
