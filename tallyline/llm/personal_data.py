"""Finding personal data by fixed forms and by the words before them.

Emails, IP addresses, card numbers and phone numbers have forms that a pattern
can state.  What those patterns find are the seeds of a bootstrap: the two
words before a seed are a lexical pattern, and pattern and identifier are linked
in a graph.  A pattern is trusted as far as the identifiers that follow it are,
an identifier as far as the patterns before it; a few rounds spread trust from
the seeds.  Patterns that are trusted in the end reveal identifiers of other
forms, such as phone numbers without a country code.

All of it is DataFrame expressions.  The patterns use possessive quantifiers, so
that they need neither backtracking nor deep recursion on long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import broadcast_limit, checked_broadcast
from tallyline.session import working_dir
from tallyline.sources.tables import read_table

_LOCAL = "[A-Za-z0-9._%+-]"
_RUN = "[0-9](?:[ -]?[0-9])"
#: Java patterns by kind.  A look-behind or the end of the previous match (\G)
#: starts a match where a search from the left would.
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": rf"(?<![0-9])(?<![0-9][ -]){_RUN}{{13,18}}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|)"
_CLOSERS = "[.,;:!?\"')>\\]|]"
_WORD_END = rf"(?={_CLOSERS}*+(?:\s|$))"
_ADDRESS = FORMS["ip"] + _WORD_END
_GROUP = r"(?:\([0-9]++\)|[0-9]++)"
_GROUPS = rf"(?!{_ADDRESS}){_GROUP}(?:[./-]?+{_GROUP})*+{_WORD_END}"
#: Digit groups joined by single spaces, dots, hyphens, slashes or brackets, such
#: as (020) 7946-0123.
_NUMBER = rf"(?<![^\s\"'(<\[:=]){_GROUPS}(?:\x20{_GROUPS})*+"
#: Such numbers, and words with a digit or an at sign, from there on.
_CANDIDATE = (rf"(?=[0-9@+(])(?:{FORMS['phone']}|{FORMS['card']}|{_ADDRESS}|{_NUMBER}"
              r"|[0-9@][^\x20\x09-\x0D]*+)")
_CLOSING = f"{_CLOSERS}++$"
#: What comes before a candidate is read backwards, so that a search need not start
#: at each character of a long text: the part of its word before the digit or at sign,
#: without opening marks, then the two words before and the spaces before those.
_BACK_HEAD = r"^([^\s\"'(<\[]*+)"
_BACK_MARKS = r"\s*+(?:[\"'(<\[]++\s++)*+"
_BACK_BEFORE = rf"{_BACK_HEAD}({_BACK_MARKS}(?:\S++\s*+){{0,2}}+)"
_BACK_CONTEXT = rf"^{_BACK_MARKS}(\S++\s++\S++)"
#: No other word of a context has a digit.
_STAND_IN = "0"

#: Rounds in which trust spreads between patterns and identifiers.
ROUNDS = 3
#: Trust and number of trusted identifiers that a pattern needs.
TRUSTED = 0.8
LEAST_SEEDS = 5
#: Bytes assumed for a text's digest and for one span when sizing a broadcast.
_DIGEST_WIDTH, _SPAN_WIDTH = 96, 64
_BLOCK = 256
_SPANS = "array<struct<start:bigint,order:int,end:bigint,kind:string>>"


def _running_sums(numbers: Column) -> Column:
    """Sums of an array's first 1, 2, ... numbers.

    Sums are built in blocks, so that long arrays are not copied for each number.
    """
    zero = F.array(F.lit(0).cast("bigint"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
        lambda b: F.aggregate(F.slice(numbers, b * _BLOCK + 1, _BLOCK), zero,
                              lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n)))
    sums = F.aggregate(blocks, zero, lambda done, block: F.concat(done, F.transform(
        F.slice(block, 2, _BLOCK), lambda s: s + F.element_at(done, -1))))
    return F.slice(sums, 2, F.size(numbers))


def _matches(docs: DataFrame, text: str, pattern: str, name: str, possible: Column) -> DataFrame:
    """Add ``name``: an array of the ``start``, ``value`` and preceding text
    (``gap``, since the last match) of each match, in code points.

    Texts for which ``possible`` does not hold are not searched.
    """
    found, gaps = f"_{name}_found", f"_{name}_gaps"
    docs = docs.withColumn(f"_{name}_any", possible & F.col(text).rlike(pattern))
    docs = docs.withColumns({
        found: F.when(F.col(f"_{name}_any"), F.regexp_extract_all(text, F.lit(pattern), 0)),
        gaps: F.when(F.col(f"_{name}_any"), F.split(text, pattern, -1))})
    lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: (
        F.char_length(g) + F.char_length(m)).cast("bigint"))
    docs = docs.withColumn(f"_{name}_ends", F.when(F.col(f"_{name}_any"), _running_sums(lengths)))
    values = F.transform(F.arrays_zip(F.col(found).alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"),
                                      F.col(f"_{name}_ends").alias("end")),
                         lambda m: F.struct((m["end"] - F.char_length(m["value"])).alias("start"),
                                            m["value"].alias("value"), m["gap"].alias("gap")))
    return docs.withColumn(name, values).drop(f"_{name}_any", found, gaps, f"_{name}_ends")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _span(kind: Column, order: Column, start: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), order.alias("order"), (start + F.char_length(value)).alias("end"),
                    kind.alias("kind"))


def _valid_spans(kind: str, matches: str) -> Column:
    valid = F.filter(matches, lambda m: _is_valid(kind, m["value"]))
    spans = F.transform(valid, lambda m: _span(F.lit(kind), F.lit(KINDS.index(kind)), m["start"], m["value"]))
    return F.coalesce(spans, F.array().cast(_SPANS))


def with_fixed_forms(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the spans whose form alone shows personal data, by start."""
    docs = docs.withColumn("_digits", F.col(text).rlike("[0-9]"))
    for kind in KINDS:
        possible = F.contains(F.col(text), F.lit("@")) if kind == "email" else F.col("_digits")
        docs = _matches(docs, text, FORMS[kind], f"_{kind}", possible)
        docs = docs.withColumn(f"_{kind}", _valid_spans(kind, f"_{kind}"))
    spans = F.array_sort(F.concat(*[F.col(f"_{k}") for k in KINDS]))
    return docs.withColumn(name, spans).drop("_digits", *[f"_{k}" for k in KINDS])


def _with_candidates(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_candidates``: start, value and context of identifier-like words and numbers.

    The context is the two words before, in which ``_STAND_IN`` stands for every
    earlier candidate.
    """
    def split_head(m: Column) -> Column:
        back = F.reverse(m["gap"])
        head = F.reverse(F.regexp_extract(back, _BACK_HEAD, 1))
        return F.struct((m["start"] - F.char_length(head)).alias("start"), F.concat(head, m["value"]).alias("word"),
                        F.reverse(F.regexp_extract(back, _BACK_BEFORE, 2)).alias("before"))

    def stand_in(m: Column) -> Column:
        return F.concat(m["before"], F.lit(_STAND_IN), F.regexp_extract(m["word"], _CLOSING, 0))

    def described(m: Column, i: Column) -> Column:
        earlier = [F.coalesce(F.get("_earlier", i - k), F.lit("")) for k in (2, 1)]
        context = F.reverse(F.regexp_extract(F.reverse(F.concat(*earlier, m["before"])), _BACK_CONTEXT, 1))
        return F.struct(m["start"].alias("start"), F.regexp_replace(m["word"], _CLOSING, "").alias("value"),
                        F.regexp_replace(F.lower(context), r"\s+", " ").alias("context"))

    docs = _matches(docs, text, _CANDIDATE, "_found", F.lit(True))
    docs = docs.withColumn("_found", F.transform("_found", split_head))
    docs = docs.withColumn("_earlier", F.transform("_found", stand_in))
    return docs.withColumn("_candidates", F.filter(F.transform("_found", described), lambda c: c["context"] != "")).drop(
        "_found", "_earlier")


def _kind_of(value: Column) -> Column:
    """Kind of a candidate that has one of the fixed forms as a whole."""
    out = F.lit(None).cast("string")
    for kind in reversed(KINDS):
        out = F.when(value.rlike(f"^(?:{FORMS[kind]})$") & _is_valid(kind, value), kind).otherwise(out)
    return out


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _stored_candidates(docs: DataFrame, text: str) -> DataFrame:
    """Digest, start, value and context of the candidates of every distinct text."""
    working_dir(docs.sparkSession)
    texts = _with_candidates(docs.select(docs[text].alias("text")), "text")
    # Before the aggregation, the filter would be pushed down and search every text again.
    stored = (texts.select(_digest(F.col("text")).alias("digest"), "_candidates")
              .groupBy("digest").agg(F.first("_candidates").alias("candidates"))
              .where(F.size("candidates") > 0).checkpoint())
    return stored.select("digest", F.inline("candidates"))


def _trusted_contexts(candidates: DataFrame) -> DataFrame:
    links = (candidates.select("context", F.xxhash64("value").alias("identifier"),
                               _kind_of(F.col("value")).alias("seed")).distinct().checkpoint())
    seeds = links.where("seed is not null").select("identifier", F.col("seed").alias("kind"),
                                                   F.lit(1.0).alias("trust")).distinct()
    sizes = links.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    trust, patterns = seeds, None
    for _ in range(ROUNDS):
        patterns = (links.join(trust, "identifier").groupBy("context", "kind")
                    .agg(F.sum("trust").alias("sum"), F.sum(F.when(F.col("trust") >= TRUSTED, 1).otherwise(0)).alias("seeds"))
                    .where(F.col("seeds") >= LEAST_SEEDS).join(sizes, "context")
                    .select("context", "kind", (F.col("sum") / F.col("n")).alias("score")).checkpoint())
        doubt = F.sum(F.log1p(-F.least(F.col("score"), F.lit(0.999))))
        spread = links.where("seed is null").join(patterns, "context").groupBy("identifier", "kind").agg(
            (1 - F.exp(doubt)).alias("trust"))
        trust = seeds.union(spread)
    return patterns.where(F.col("score") >= TRUSTED).groupBy("context").agg(
        F.min_by("kind", F.struct(-F.col("score"), "kind")).alias("kind"))


def trusted_patterns(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every ``context`` that reveals personal data, with the ``kind`` it reveals."""
    return _trusted_contexts(_stored_candidates(docs, text))


def _revealed_spans(docs: DataFrame, text: str) -> DataFrame:
    """Digests of the texts in which trusted contexts reveal something, with those
    spans; marked for broadcast if their counted size allows."""
    candidates = _stored_candidates(docs, text)
    kind_order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    revealed = (candidates.where(F.length(_digits(F.col("value"))) + F.instr("value", "@") >= 4)
                .join(checked_broadcast(_trusted_contexts(candidates)), "context")
                .select("digest", _span(F.col("kind"), kind_order.cast("int"), F.col("start"), F.col("value")).alias("span"))
                .groupBy("digest").agg(F.collect_list("span").alias("_revealed")).checkpoint())
    size = revealed.agg(F.sum(_DIGEST_WIDTH + _SPAN_WIDTH * F.size("_revealed"))).first()[0] or 0
    return F.broadcast(revealed) if size <= broadcast_limit(docs.sparkSession) else revealed


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``form_spans`` and ``spans``, arrays of start, order, end and kind.

    ``form_spans`` have one of the fixed forms; ``spans`` also has what trusted
    contexts reveal beside them.  Positions count code points from 0, ends are
    exclusive, and spans are sorted by start, then kind.  A NULL text has no
    spans.  Every row gives one row, repeated rows too; columns already named
    like a new one are replaced.
    """
    revealed = _revealed_spans(docs, text).withColumnRenamed("digest", "_digest")
    # The caller's columns travel as one, so that no name can clash.
    kept = [c for c in docs.columns if c not in ("form_spans", "spans")]
    docs = docs.select(F.struct(F.lit(0).alias("_"), *[docs[c] for c in kept]).alias("_row"),
                       F.coalesce(docs[text], F.lit("")).alias("_text"))
    docs = with_fixed_forms(docs, "_text", "form_spans")
    docs = docs.withColumn("_digest", _digest(F.col("_text"))).drop("_text").join(revealed, "_digest", "left")
    apart = F.filter("_revealed", lambda a: ~F.exists("form_spans", lambda s: (s["start"] < a["end"]) & (a["start"] < s["end"])))
    spans = F.array_sort(F.concat("form_spans", F.coalesce(apart, F.array().cast(_SPANS))))
    return docs.select(*[F.col("_row")[c].alias(c) for c in kept], "form_spans", spans.alias("spans"))


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, such as ``<EMAIL>``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["end"] <= done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(
                before, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))).alias("parts"))

    def finish(done: Column) -> Column:
        rest = F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))
        return F.concat(F.array_join(done["parts"], ""), rest)

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, finish)).otherwise(text)


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[count_kind("form_spans", k).alias(f"n_{k}") for k in KINDS], F.sha2(spans_text(F.col("form_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
