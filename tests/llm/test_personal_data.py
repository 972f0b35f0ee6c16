"""Personal data: fixed forms against a plain search, and revealing contexts."""

from __future__ import annotations

import random
import re

from tallyline.llm.personal_data import KINDS, find_personal_data, mask_spans, spans_text, trusted_patterns

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 14 <= len(digits) <= 19 and (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> str:
    found = [(m.start(), KINDS.index(k), m.end(), k) for k, p in PLAIN.items()
             for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_fixed_forms_equal_a_plain_search(documents, odd_rows):
    rnd = random.Random(1)
    # Random pieces that look like personal data, made up for the test.
    pieces = ["a.b@c.de", "@", "x_y@z-1.org.", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112",
              "+1 (017) 555-7713", "+12", ".", " ", "-", "7", "é👍", "_", "\n", "(", "007.0.0.255"]
    rows = [(i, "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 30)))) for i in range(100, 900)]
    rows += [(99, "1.2.3.4 " * 2000), (98, "a" * 20_000 + "@b" + ".c" * 20_000), *odd_rows]
    out = find_personal_data(documents(rows))
    out = out.withColumn("found", spans_text(out["form_spans"])).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r["found"] == plain_spans(r["text"]), r["text"][:200]


def test_contexts_reveal_other_forms(documents):
    # Invented numbers after a recurring phrase.
    rows = [(i, f"Dear all, please call me at +1 (0{10 + i}) 555-77{10 + i} today") for i in range(30)]
    rows += [(100, "please call me at 555-7713, thanks"), (101, "there were 5557713 of them")]
    docs = documents(rows)
    assert [tuple(r) for r in trusted_patterns(docs).collect()] == [("me at", "phone")]
    out = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert [(s["start"], s["end"], s["kind"]) for s in out[100]["spans"]] == [(18, 26, "phone")]
    assert out[100]["form_spans"] == [] and out[101]["spans"] == []


def test_numbers_of_several_groups_are_revealed_whole(documents):
    # Invented numbers after a recurring phrase.
    rows = [(i, f"please call me at +1 (0{10 + i}) 555-77{10 + i} today") for i in range(30)]
    numbers = ["(017) 555-7713", "020 7946 0123", "0207 946 0123", "(020)7946 0123", "030/555 77 13", "017.555.7713",
               "555-7713"]
    rows += [(100 + i, f"call me at {n}{end}") for i, n in enumerate(numbers) for end in ("", ", thanks", " 4pm", " 1.2.3.4")]
    out = find_personal_data(documents(rows)).where("doc_id >= 100").collect()
    assert len(out) == 4 * len(numbers)
    for r in out:
        found = [r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "phone"]
        assert found == [numbers[r["doc_id"] - 100]], r["text"]


def test_contexts_reach_over_earlier_identifiers(documents):
    # Invented contact lists.
    rows = [(i, f"call me at +1 (0{10 + i}) 555-77{10 + i} or +1 (0{10 + i}) 555-88{10 + i}, mobile: +1 (0{10 + i}) 555-99{10 + i}")
            for i in range(30)]
    rows += [(100, "call me at 555-7713 or 555-8899, mobile: 0791234567"), (101, "a 12 b"), (102, "1x 2x 3x 4x")]
    docs = documents(rows)
    assert {r["context"] for r in trusted_patterns(docs).collect()} == {"me at", "0 or", "0, mobile:"}
    out = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert out[100] == ["555-7713", "555-8899", "0791234567"] and out[101] == out[102] == []


def test_contexts_hold_long_words(documents):
    # Invented numbers after a word and spaces of any length.
    word, gap = "desk/" * 400, " " * 300
    rows = [(i, f"{word} at{gap}+1 (0{10 + i}) 555-77{10 + i} today") for i in range(30)]
    rows += [(100, f"{word} at 555-7713, thanks"), (101, f"{word}x at 555-7713"), (102, f"{word} at ( \"555-7713")]
    docs = documents(rows)
    assert [tuple(r) for r in trusted_patterns(docs).collect()] == [(f"{word} at", "phone")]
    out = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert out[100] == out[102] == ["555-7713"] and out[101] == []


def test_rare_contexts_reveal_too(spark, documents):
    # Invented numbers: one phrase before thousands of them, another before six.
    rows = [(i, f"please call me at +1 (017) 555-{i} today") for i in range(1000, 5000)]
    rows += [(i, f"the night desk: +1 (018) 555-{1000 + i} only") for i in range(6)]
    rows += [(10, "the night desk: 555-7713, thanks"), (10, "the night desk: 555-7713, thanks")]
    expected = [(10, "phone:16:24")] * 2
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for value in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", value)
            out = find_personal_data(documents(rows)).where("doc_id = 10")
            assert [tuple(r) for r in out.select("doc_id", spans_text(out["spans"])).collect()] == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_masking(documents):
    # Invented personal data.
    out = find_personal_data(documents([(1, "é a@b.org, 1.2.3.4"), (2, "none"), (3, None)]))
    masked = {r["doc_id"]: r["m"] for r in out.withColumn("m", mask_spans(out["text"], out["spans"])).collect()}
    assert masked == {1: "é <EMAIL>, <IP>", 2: "none", 3: None}
    assert find_personal_data(documents([])).count() == 0
