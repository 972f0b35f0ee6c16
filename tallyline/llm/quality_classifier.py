"""Text quality by the votes of similar labelled texts.

Labelled texts span a latent semantic space: the leading singular directions of
their weighted terms.  Every text is projected into it, compared with all
labelled vectors by exact cosine products, one block of texts at a time, and
takes the labels of the nearest, weighted by similarity.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, StructField)

from tallyline.llm.texts import TokenIndex, per_text
from tallyline.sources.tables import read_table

#: Labelled texts of each class that the model learns from, at most.
LABELLED_PER_CLASS = 1000
#: Hashed terms, and dimensions of the latent space.
TERMS = 1 << 14
DIMENSIONS = 48
NEIGHBOURS = 15
#: Power of the cosine in a neighbour's vote.
SHARPNESS = 4
THRESHOLD = 0.3
_BLOCK = 1024
_TERM_BLOCK = 1024
#: Times that the search for leading directions applies the matrix.
_TURNS = 40


def _tokens():
    import regex

    return regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\n").findall


def _shape(token: str) -> str:
    """Case and kind of a token; marks and symbols stand for themselves."""
    if not token[0].isalpha():
        return "9" if token[0].isnumeric() else token[:8]
    return "AA" if len(token) > 1 and token.isupper() else "Aa" if token[0].isupper() else "a"


def term_weights(texts: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms and their damped counts for each text.

    Terms are words, the shapes of tokens, pairs of shapes, direct repetitions
    and the text's length class, so that a text without words has a term too.
    """
    find, index = _tokens(), TokenIndex()
    numbered = [index.numbers(find(t or "")) for t in texts]
    words = np.array([crc32(t.lower().encode("utf-8", "surrogatepass")) for t in index], np.int64)
    shapes = np.array([crc32(_shape(t).encode("utf-8", "surrogatepass"), 1) for t in index], np.int64)
    out = []
    for n in numbered:
        shape = shapes[n] if len(n) else np.empty(0, np.int64)
        terms = np.concatenate([
            words[n] if len(n) else shape, shape, shape[:-1] * 31 + shape[1:],
            np.full(np.count_nonzero(n[1:] == n[:-1]), crc32(b"repeated")),
            [crc32(b"length %d" % len(n).bit_length())]])
        found, times = np.unique(terms % TERMS, return_counts=True)
        out.append((found, np.log1p(times).astype(np.float32)))
    return out


def leading_directions(products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues of a symmetric matrix, and their vectors.

    A few more directions than asked for are turned by the matrix again and again,
    which needs no second matrix of its size.
    """
    n = len(products)
    basis = np.random.default_rng(0).standard_normal((n, min(n, 2 * most))).astype(np.float32)
    for _ in range(_TURNS):
        basis = np.linalg.qr(products @ basis)[0]
    values, within = np.linalg.eigh((basis.T @ (products @ basis)).astype(np.float64))
    lead = np.argsort(-values)[:most]
    lead = lead[values[lead] > 1e-5]
    return values[lead].astype(np.float32), basis @ within[:, lead].astype(np.float32)


class NeighbourVotes:
    """Labelled vectors of a latent space and the votes they cast."""

    def __init__(self, terms: list, weights: list, labels: np.ndarray, shares: np.ndarray):
        """``shares``: of labels 0 and 1 among all labelled texts."""
        terms, weights = list(terms), list(weights)
        of = np.repeat(np.arange(len(labels)), [len(t) for t in terms])
        terms, weights = np.concatenate(terms).astype(np.int64), np.concatenate(weights).astype(np.float32)
        self.idf = np.log((1 + len(labels)) / (1 + np.bincount(terms, minlength=TERMS))).astype(np.float32) + 1
        weights = weights * self.idf[terms]
        weights /= np.sqrt(np.bincount(of, weights ** 2))[of].astype(np.float32)
        order = np.argsort(terms, kind="stable")
        of, terms, weights = of[order], terms[order], weights[order]

        def blocks():
            """All labelled texts over some terms at a time, so that no full matrix is made."""
            for begin in range(0, TERMS, _TERM_BLOCK):
                at = slice(*np.searchsorted(terms, [begin, begin + _TERM_BLOCK]))
                rows = np.zeros((len(labels), _TERM_BLOCK), np.float32)
                rows[of[at], terms[at] - begin] = weights[at]
                yield rows

        products = np.zeros((len(labels), len(labels)), np.float32)
        for rows in blocks():
            products += rows @ rows.T
        values, vectors = leading_directions(products, DIMENSIONS)
        scaled = vectors / np.sqrt(values)
        # Right singular vectors, and the labelled texts along them.
        self.axes = np.concatenate([rows.T @ scaled for rows in blocks()])
        self.labels = labels
        self.vectors = self._unit(products @ scaled)
        # Classes are sampled evenly; votes count as if they had been drawn from all.
        self.votes = (shares / np.maximum(np.bincount(labels, minlength=2), 1))[labels]

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list) -> np.ndarray:
        """Share of similarity-weighted votes for label 1."""
        latent = np.zeros((len(texts), self.axes.shape[1]), np.float32)
        for row, (terms, weights) in zip(latent, term_weights(texts)):
            row[:] = (weights * self.idf[terms]) @ self.axes[terms]
        latent, out = self._unit(latent), np.empty(len(texts))
        k = min(NEIGHBOURS, len(self.labels))
        for begin in range(0, len(texts), _BLOCK):
            cosines = latent[begin:begin + _BLOCK] @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3) ** SHARPNESS * self.votes[near]
            out[begin:begin + _BLOCK] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def train_quality_classifier(docs: DataFrame, labels: DataFrame,
                             per_class: int = LABELLED_PER_CLASS) -> NeighbourVotes | None:
    """Learn from ``text`` of ``docs`` and ``quality`` (0 or 1) of ``labels``.

    At most ``per_class`` labelled documents of each class are used, chosen by
    a hash of ``doc_id``; a document labelled twice counts with the lower
    label.  Without a labelled document there is no model (None).
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    mix = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if not mix:
        return None
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for q in sorted(mix)]
    sample = chosen[0] if len(chosen) == 1 else chosen[0].union(chosen[1])
    # At most two classes of ``per_class`` rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def compute(values: list) -> list:
        found = term_weights(values)
        return [[t.astype(np.int32) for t, _ in found], [w for _, w in found]]

    rows = per_text(texts, compute, [StructField("terms", ArrayType(IntegerType())),
                                     StructField("weights", ArrayType(FloatType()))],
                    keep=["doc_id", "quality"]).toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    shares = np.array([mix.get(0, 0), mix.get(1, 0)], float) / sum(mix.values())
    return NeighbourVotes(rows["terms"].tolist(), rows["weights"].tolist(),
                          rows["quality"].to_numpy(np.int64), shares)


def score_quality(docs: DataFrame, model: NeighbourVotes | None, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for texts likelier to be good.

    NULL and empty texts are scored like very short ones; without a model every
    score is 0.5.  Every row gives one row, repeated rows too; a column already
    named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list) -> list:
        return [shared.value.score(texts) if shared.value else np.full(len(texts), 0.5)]

    return per_text(docs, compute, [StructField("score", DoubleType())], text, keep)


def in_test_fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_test_fold(F.col("doc_id")))
    scored = score_quality(docs, train_quality_classifier(docs, labels), keep=["doc_id"])
    return scored.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
