"""Personal data by weak supervision, in built-in functions only.

Four base rules find e-mail addresses, IP addresses, card and phone numbers. Other secrets
(keys, passwords, account numbers) have no exact rule. Candidates are long identifiers, and
whatever follows a word that introduces such data. For these, labelers vote:
one by the shape of the string, one by a gazetteer of words that introduce such data, one by
the punctuation before it, one by its looking like a word or plain number.
Expectation-maximisation estimates how reliable each labeler is from how they agree, and
its soft labels train the final span classifier, which also sees the string's length and
make-up. Both work on counts of equal votes and features, a table of bounded size. Short
introduced values are judged apart from long identifiers, as their make-up tells other things.

Positions are code points, ends exclusive. Null text counts as empty.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from castlight.llm.corpus import bound, stored

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where a run of its first characters does, or where the last match
# ended; possessive repeats never give back. Both keep long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Words that introduce keys, passwords and account numbers.
GAZETTEER = ("token", "key", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential",
             "account", "iban", "ssn", "passport", "konto", "passwort", "compte", "clave",
             "contraseña")

#: Those that name a value of one person, and seldom stand in other prose.
PERSONAL = ("password", "passwd", "pwd", "passwort", "contraseña", "iban", "ssn", "passport")

# What may stand between such a word and its value, as in "passport number is: ".
_LINK = (r"(?:[ _-](?:number|code|no|nr|id)\b\.?)?[\"']?(?:[ \t]{0,2}[:=#]{1,2}|[ \t](?:is|was|ist|est|es)\b:?)?"
         r"[ \t]{0,2}[\"']?")
# A value is in groups that hold digits or, after an IBAN's first four, capitals; or it is one
# string, without the punctuation that ends it.
_VALUE = (r"(?:[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{1,4}(?![A-Za-z0-9])){2,8}+"
          r"|(?:[A-Z]{1,3} )?[0-9]++(?:[ -][0-9]++)++(?![A-Za-z0-9])"
          r"|[^\s\"'<>]*[^\s\"'<>.,;:)\]}?])")
INTRODUCED = (rf"(?<=[\s:=#\"'])(?<=(?i:{'|'.join(GAZETTEER)}){_LINK})(?![\s:=#\"'])"
              rf"(?!(?:is|was|ist|est|es|number|code|no|nr|id)\b){_VALUE}")

# Values that each vote or feature of a candidate can take.
_FEATURES = {"shape": 3, "listed": 2, "marked": 2, "plain": 2, "length": 6, "digits": 5}
_VOTES = ("shape", "listed", "marked", "plain")


def _valid(kind: str, found: Column) -> Column:
    digits = F.translate(found, "+ ().-", "")
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _located(text: Column, pattern: str, hint: Column) -> Column:
    """Matches as ``start, end, found, before``; ``before`` is the end of the text ahead of it."""
    empty = "array<struct<start:int,end:int,found:string,before:string>>"

    def placed(found: Column, gaps: Column) -> Column:
        def step(done: Column, pair: Column) -> Column:
            start = done["at"] + F.length(pair["gap"])
            end = start + F.length(pair["found"])
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(
                start.alias("start"), end.alias("end"), pair["found"].alias("found"),
                F.right(pair["gap"], F.lit(24)).alias("before")))).alias("spans"))

        pairs = F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap"))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"),
                                           F.array().cast(empty).alias("spans")),
                           step, lambda done: done["spans"])

    found = F.when(hint, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return bound(found, lambda found: F.when(
        F.size(F.coalesce(found, F.array().cast("array<string>"))) > 0,
        placed(found, F.split(text, pattern, -1))).otherwise(F.array().cast(empty)))


def _features(span: Column) -> Column:
    """Votes and features of a candidate, each a small number."""
    word, before = span["found"], F.lower(span["before"])
    digits = F.length(word) - F.length(F.translate(word, "0123456789", ""))
    short = ~word.rlike(f"^{SECRET}$")
    return F.struct(
        short.cast("int").alias("short"),
        F.when(short, F.when(word.rlike("^(?=.*[0-9]).{6,}$"), 2)
               .when(word.rlike(r"[a-z][A-Z]|[^\p{L}0-9.,'’-]"), 1).otherwise(0))
        .when(word.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), 2)
        .when(word.rlike("[a-z]") & word.rlike("[A-Z]"), 1).otherwise(0).alias("shape"),
        F.when(short, before.rlike(rf"(?:{'|'.join(PERSONAL)}){_LINK}$"))
        .otherwise(before.rlike(rf"(?:{'|'.join(GAZETTEER)})\W*$")).cast("int").alias("listed"),
        before.rlike("[=:][ \"']*$").cast("int").alias("marked"),
        (~short & word.rlike("^[0-9-]+$|^[A-Za-z]+-?[0-9]{1,4}$")).cast("int").alias("plain"),
        F.least(F.lit(5), F.floor(F.length(word) / 10)).cast("int").alias("length"),
        # The shape of a short value already tells of its digits.
        F.when(short, 0).otherwise(F.least(F.lit(4), F.floor(digits * 5 / F.length(word))))
        .cast("int").alias("digits"))


def _span(at: Column, rank: int, kind: str) -> Column:
    """A span that sorts by its start, then in the order of the kinds."""
    return F.struct(at["start"].alias("start"), F.lit(rank).alias("rank"),
                    at["end"].alias("end"), F.lit(kind).alias("kind"))


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base`` spans and other ``candidates``, both arrays in text order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike(r"[0-9][ -]?[0-9]"), "phone": text.contains("+")}

    def of_kind(kind: str) -> Column:
        valid = F.filter(_located(text, PATTERNS[kind], hints[kind]),
                         lambda s: _valid(kind, s["found"]))
        return F.transform(valid, lambda s: _span(s, KINDS.index(kind), kind))

    named = text.rlike(f"(?i:{'|'.join(GAZETTEER)})")
    strings = F.when(named, _located(text, f"{INTRODUCED}|{SECRET}", named)).otherwise(
        _located(text, SECRET, text.rlike("[0-9]")))
    candidates = F.transform(strings, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _features(s).alias("seen")))
    return docs.withColumns({"base": F.array_sort(F.concat(*map(of_kind, KINDS))), "candidates": candidates})


def estimate_labels(groups: list[Row], rounds: int = 100) -> list[float]:
    """Probability that each group of equal votes is personal data.

    Expectation-maximisation for independent labelers. It starts from the gazetteer, for short
    values from two labelers that agree, and every share is held off 0 and 1 by one imagined
    candidate.
    """
    belief = [0.9 if (g["listed"] + g["marked"] + (g["shape"] > 0) > 1 if g["short"]
                      else g["listed"]) else 0.1 for g in groups]
    for _ in range(rounds):
        odds = _log_odds(groups, belief, _VOTES)
        new = [_probability(odds, g) for g in groups]
        if max((abs(a - b) for a, b in zip(new, belief)), default=0) < 1e-6:
            break
        belief = new
    return belief


def _log_odds(groups: list[Row], belief: list[float],
              names: tuple[str, ...]) -> dict[str, list[float]]:
    """Log-odds of personal data, overall and for each value of each feature."""
    yes = sum(p * g["n"] for p, g in zip(belief, groups)) + 1
    no = sum((1 - p) * g["n"] for p, g in zip(belief, groups)) + 1
    odds = {"": [math.log(yes / no)]}
    for name in names:
        size = _FEATURES[name]
        for_yes, for_no = [1 / size] * size, [1 / size] * size
        for p, g in zip(belief, groups):
            for_yes[g[name]] += p * g["n"]
            for_no[g[name]] += (1 - p) * g["n"]
        odds[name] = [math.log(a / yes * no / b) for a, b in zip(for_yes, for_no)]
    return odds


def _probability(odds: dict[str, list[float]], group: Row) -> float:
    total = odds[""][0] + sum(values[group[name]] for name, values in odds.items() if name)
    return 1 / (1 + math.exp(-max(min(total, 50), -50)))


def train(found: DataFrame) -> list[dict[str, list[float]]]:
    """The span classifier: log-odds for each value of each feature, from soft labels.

    One for long identifiers, one for short values.
    """
    seen = found.select(F.explode("candidates.seen").alias("seen")).select("seen.*")
    # One row for each combination of feature values, so at most their product.
    groups = seen.groupBy("short", *_FEATURES).agg(F.count(F.lit(1)).alias("n")).collect()
    kinds = [[g for g in groups if g["short"] == short] for short in (0, 1)]
    return [_log_odds(kind, estimate_labels(kind), tuple(_FEATURES)) for kind in kinds]


def add_secrets(found: DataFrame, odds: list[dict[str, list[float]]], least: float = 0.5) -> DataFrame:
    """``found`` with ``spans``: the base ones and the candidates the classifier accepts."""
    def total(span: Column, odds: dict[str, list[float]]) -> Column:
        weights = [F.element_at(F.array(*map(F.lit, values)), span["seen"][name] + 1)
                   for name, values in odds.items() if name]
        return reduce(Column.__add__, weights, F.lit(odds[""][0]))

    def accepted(span: Column) -> Column:
        long, short = (total(span, kind) for kind in odds)
        return F.when(span["seen"]["short"] == 1, short).otherwise(long) >= math.log(least / (1 - least))

    secrets = F.transform(F.filter("candidates", accepted),
                          lambda s: _span(s, len(KINDS), "secret"))
    return found.withColumn("spans", F.array_sort(F.concat("base", secrets)))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``<email>``; overlaps become one."""
    def step(done: Column, span: Column) -> Column:
        start = F.greatest(span["start"], done["at"])
        gap = F.substring(text, done["at"] + 1, start - done["at"])
        mark = F.when(span["start"] >= done["at"],
                      F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"),
                        F.concat(done["out"], gap, mark).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(
                             text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, spans`` of every row; spans are ``start, rank, end, kind``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(find_spans(rows).drop("text"), "private-data")
    return add_secrets(found, train(found)).select("doc_id", "base", "spans")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` replaced by its kind."""
    names = [c for c in docs.columns]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                         F.col(f"`{text_col}`").alias("text"))
    found = stored(find_spans(packed).drop("text"), "private-data")
    spans = add_secrets(found, train(found))
    text = F.col("row").getField(text_col)
    return spans.select(*[
        (redacted(text, F.col("spans")) if c == text_col else F.col("row").getField(c)).alias(c)
        for c in names])
