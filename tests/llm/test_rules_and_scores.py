"""Quality rules, quality classifier and language identification."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm.language_id import identify_languages
from tallyline.llm.quality_classifier import leading_directions, score_quality, train_quality_classifier
from tallyline.llm.quality_rules import apply_quality_rules, measure, repeated_words

WORDS = {"en": "the of and to in is that for it was on are with as his they at be this from".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()}


def prose(rnd: random.Random, lang: str = "en", n: int = 60) -> str:
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", "en", "ing"]) for _ in range(n))


def brute_repeated(words: list) -> int:
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_repeated_words_against_brute_force():
    rnd = random.Random(1)
    for n in (0, 1, 7, 8, 9, 40, 200):
        for kinds in (1, 2, 3, 50):
            words = [rnd.randrange(kinds) for _ in range(n)]
            words += words[: n // 3]
            assert repeated_words(words) == brute_repeated(words)


def test_measures():
    assert measure(None) == measure("") == (0, 0, 0, 0, 0, 0)
    assert measure("a b\n \na b\n a b\n#x") == (7, 8, 1, 4, 1, 0)
    assert measure("a b\x1cc d")[:2] == (2, 6)  # only ASCII white space parts words


def test_limits_follow_the_texts(documents, odd_rows):
    rnd = random.Random(2)
    rows = [(i, prose(rnd), "en", "web") for i in range(100, 400)]
    rows += [(i, " ".join(w + "###" for w in prose(rnd).split()), "en", "web") for i in range(400, 410)]
    out = {r["doc_id"]: r for r in apply_quality_rules(documents(rows + odd_rows)).collect()}
    assert all(out[i]["kept"] for i in range(100, 400))
    assert all("symbol_share" in out[i]["broken"] and not out[i]["kept"] for i in range(400, 410))
    assert out[1]["base_failed"] and out[4]["base_failed"]
    assert apply_quality_rules(documents(odd_rows)).count() == len(odd_rows)
    assert apply_quality_rules(documents([])).count() == 0


def test_rare_languages_keep_their_long_words(documents):
    rnd = random.Random(5)
    # Made-up texts of a language that seldom parts words by spaces.
    rare = [" ".join("".join(rnd.choice("กขคงจฉชซ") for _ in range(rnd.randint(15, 45))) for _ in range(40))
            for _ in range(21)]
    rows = [(i, prose(rnd), "en", "web") for i in range(100, 400)]
    rows += [(i, text, "th", "web" if i % 2 else "news") for i, text in enumerate(rare[:20])]
    rows += [(20, rare[20].replace(" ", "#" * 30 + " "), "th", "web"), (21, rare[0], "lo", "web")]
    out = {r["doc_id"]: r for r in apply_quality_rules(documents(rows)).collect()}
    assert [i for i, r in out.items() if not r["kept"]] == [20]
    assert "symbol_share" in out[20]["broken"]


def test_languages_are_told_apart(documents, odd_rows):
    rnd = random.Random(3)
    rows = [(i, prose(rnd, "de" if i % 2 else "en"), "de" if i % 2 else "en") for i in range(100, 300)]
    docs = documents(rows + odd_rows)
    out = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") < 200, ["doc_id", "text"]).collect()}
    assert all(out[i]["lang_pred"] == ("de" if i % 2 else "en") for i in range(200, 300))
    assert out[1]["lang_pred"] == out[3]["lang_pred"] == "und" and out[1]["score"] == 0
    assert out[7]["lang_pred"] != "und" and not out[7]["accepted"]
    nothing = identify_languages(documents(odd_rows), F.lit(True), ["doc_id"]).collect()
    assert len(nothing) == len(odd_rows) and {r["lang_pred"] for r in nothing} == {"und"}


def test_similar_texts_vote(spark, documents, odd_rows):
    rnd = random.Random(4)
    texts = {i: prose(rnd) if i % 3 else prose(rnd).upper().replace(" ", "!! ") for i in range(100, 400)}
    docs = documents([*texts.items(), *odd_rows])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100, 250)] + [(9999, 1), (1, None)],
                                   "doc_id bigint, quality int")
    model = train_quality_classifier(docs, labels)
    out = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert all((out[i] >= 0.3) == (i % 3 > 0) for i in range(250, 400))
    assert all(0 <= score <= 1 for score in out.values())
    assert train_quality_classifier(docs, labels.limit(0)) is None
    assert {r["score"] for r in score_quality(docs, None).collect()} == {0.5}


def test_leading_directions_span_what_all_directions_do():
    rnd = np.random.default_rng(6)
    rows = rnd.standard_normal((200, 30)).astype(np.float32) * np.linspace(3, 0.1, 30, dtype=np.float32)
    values, vectors = leading_directions(rows @ rows.T, 8)
    expected = np.linalg.eigvalsh((rows @ rows.T).astype(np.float64))[::-1][:8]
    assert np.allclose(values, expected, rtol=1e-3)
    assert np.allclose(rows @ (rows.T @ vectors), vectors * values, atol=0.05 * expected[-1])
    assert len(leading_directions(np.zeros((3, 3), np.float32), 8)[0]) == 0


def test_columns_of_any_name_are_kept(documents):
    from tallyline.llm.personal_data import find_personal_data

    names = ["doc_id", "text", "lang", "source", "_text", "_digest", "_lang"]
    docs = documents([(1, "write to a@b.cd", "en", "web")]).toDF(*names)
    (found,) = find_personal_data(docs).collect()
    assert tuple(found)[4:7] == (15, "theirs", "theirs") and len(found["spans"]) == 1
    docs = docs.toDF("doc_id", "text", "lang", "source", "word_length", "symbol_share", "_source")
    (judged,) = apply_quality_rules(docs).collect()
    assert judged["word_length"] == 15 and judged["_source"] == "theirs" and judged["base_failed"]
    named = docs.withColumnRenamed("word_length", "score")
    assert identify_languages(named, F.lit(True), ["doc_id", "score", "_source"]).columns == [
        "doc_id", "_source", "lang_pred", "cross_entropy", "score", "accepted"]


def test_one_more_text_does_not_change_limits_at_once(documents):
    rnd = random.Random(7)
    # A source of marked-up texts beside a plain one of the same language.
    rows = [(i, prose(rnd), "en", "web") for i in range(1000, 1600)]
    rows += [(i, prose(rnd).replace(" ", " * "), "en", "notes") for i in range(201)]
    kept = [sum(r["kept"] for r in apply_quality_rules(documents(rows[:600 + n])).where("source = 'notes'").collect())
            for n in (199, 200, 201)]
    assert max(kept) - min(kept) <= 3
