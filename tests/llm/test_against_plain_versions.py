"""Language models, votes of similar texts and maximal conversations against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from tallyline.llm.chat_format import format_conversations
from tallyline.llm.language_id import DISCOUNT, ORDER, train_language_models
from tallyline.llm.quality_classifier import (DIMENSIONS, NEIGHBOURS, SHARPNESS, TERMS, score_quality, term_weights,
                                              train_quality_classifier)


def made_up_text(rnd: random.Random, letters: str, n: int = 12) -> str:
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(1, 6))) for _ in range(n))


def grams_of(word: str) -> list[str]:
    framed = " " * (ORDER - 1) + word + " "
    return [framed[i:i + ORDER] for i in range(len(word) + 1)]


class PlainModel:
    """Interpolated Kneser-Ney probabilities of one language, from dictionaries."""

    def __init__(self, words: list[str], characters: int):
        counts = Counter(g for w in words for g in grams_of(w))
        self.counts = {ORDER: counts}
        for order in range(ORDER - 1, 0, -1):
            counts = Counter(g[1:] for g in counts)
            self.counts[order] = counts
        self.followers = defaultdict(list)
        for order, found in self.counts.items():
            for gram, n in found.items():
                self.followers[order, gram[:-1]].append(n)
        self.characters = characters

    def probability(self, gram: str) -> float:
        order = len(gram)
        lower = self.probability(gram[1:]) if order > 1 else 1 / (self.characters + 1)
        seen = self.followers.get((order, gram[:-1]))
        if not seen:
            return lower
        own = max(self.counts[order][gram] - DISCOUNT, 0) if gram in self.counts[order] else 0
        return (own + DISCOUNT * len(seen) * lower) / sum(seen)

    def cross_entropy(self, words: list[str]) -> float:
        grams = [g for w in words for g in grams_of(w)]
        return -sum(math.log(self.probability(g)) for g in grams) / len(grams)


def test_cross_entropies_equal_those_of_plain_models(documents):
    rnd = random.Random(7)
    letters = {"aa": "abcde", "bb": "cdefgé"}
    rows = [(i, made_up_text(rnd, letters[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    models = train_language_models(documents(rows), min_share=0)
    characters = len({*" ".join(text for _, text, _ in rows)})
    plain = [PlainModel([w for _, text, of in rows if of == lang for w in text.split()], characters) for lang in letters]
    texts = [made_up_text(rnd, "abcdefgéz", n).split() for n in (1, 5, 40)]
    for words, (size, found) in zip(texts, models.cross_entropies(texts)):
        assert size == sum(len(w) + 1 for w in words)
        assert np.allclose(found, [m.cross_entropy(words) for m in plain])


def test_votes_equal_those_in_the_full_latent_space(spark, documents):
    rnd = random.Random(8)
    texts = [made_up_text(rnd, "abc" if i % 3 else "bcd!", 30) for i in range(60)]
    known = DIMENSIONS - 8
    quality = np.array([int(i % 3 > 0) for i in range(known)])
    docs = documents(list(enumerate(texts)))
    labels = spark.createDataFrame([(i, int(q)) for i, q in enumerate(quality)], "doc_id bigint, quality int")
    found = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality_classifier(docs, labels)).collect()}

    matrix = np.zeros((len(texts), TERMS))
    for row, (terms, weights) in zip(matrix, term_weights(texts)):
        row[terms] = weights
    matrix *= np.log((1 + known) / (1 + np.count_nonzero(matrix[:known], axis=0))) + 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    latent = matrix @ np.linalg.svd(matrix[:known], full_matrices=False)[2].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    for i, cosines in enumerate(latent @ latent[:known].T):
        near = np.argsort(-cosines)[:NEIGHBOURS]
        votes = np.maximum(cosines[near], 1e-3) ** SHARPNESS
        assert abs(found[i] - (votes * quality[near]).sum() / votes.sum()) < 1e-3


def test_conversations_equal_a_search_for_longer_ones(spark):
    rnd = random.Random(9)
    # Chat turns made up for the test.
    talks = {c: [(rnd.choice(["user", None]), rnd.choice(["a", "", None])) for _ in range(rnd.randint(1, 6))]
             for c in range(150)}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rnd.shuffle(rows)
    expected = {(c, len(a)) for c, a in talks.items()
                if not any(b[:len(a)] == a and (len(b) > len(a) or d < c) for d, b in talks.items())}
    out = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {(r["conv_id"], r["n_turns"]) for r in out.collect()} == expected
