"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Spans in standard notation that pass their check (octets, check digit, number of
digits) are always reported. Other notations are only candidates: an address
with ``(at)`` for its sign, a phone number without country code, a card number
with dots. Three labelers vote on every candidate of either kind: the notation
itself, lists of known endings, prefixes and reserved ranges, and the words before
it. No labelled spans are needed: expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is, and the resulting
probabilities train a span classifier on the votes and the shape of the span, which
accepts or refuses the candidates in other notations.

Everything is DataFrame expressions. Patterns never backtrack over long runs,
so time grows with the text. Null and empty texts have no spans; repeated rows
are treated alike. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "place", "context")
ROUNDS = 12

_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Standard notation. A match starts where its run of characters starts, or right after the match before it.
STANDARD = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Other notations, searched outside the standard matches.
OTHER = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}+(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9.])[0-9]{4}(?:\.[0-9]{4}){3}(?![0-9.])",
    "phone": r"(?<![0-9A-Za-z+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
}
#: A cheap test that a text may hold the kind at all: standard, other notation.
HINTS = {"email": ("@", r"[(\[]at[)\]]"), "ip": (r"[0-9]\.[0-9]", r"[0-9A-Fa-f]:[0-9A-Fa-f]"),
         "card": (r"[0-9][ -]?[0-9]", r"[0-9]{4}\.[0-9]{4}\."), "phone": (r"\+[0-9]", r"[0-9]{3}\)? ?[ .-]?[0-9]{3}[ .-][0-9]{4}")}
#: Known endings, prefixes and ranges: patterns that speak for and against a span.
KNOWN = {
    "email": (r"(?i)[.)\] ](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at)$", r"(?i)\.(?:png|jpe?g|gif|js|css|py)$"),
    "ip": (r"^(?:10|172|192|[1-9]|[1-9][0-9]|1[0-9]{2}|2[0-2][0-9])\.|:", r"^(?:0|127|22[4-9]|2[3-5][0-9])\."),
    "card": (r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", r"^(?:0|19|20[0-9]{2}[01])"),
    "phone": (r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|^\(", r"^(?:000|\+0)"),
}
#: Words shortly before a span that speak for and against it.
CONTEXT = {
    "email": (r"(?i)\b(?:e-?mail|mail|contact|write|address|correo|courriel)\b", r"(?i)\b(?:package|import|decorator)\b"),
    "ip": (r"(?i)\b(?:ip|host|server|address|from|gateway)\b", r"(?i)\b(?:version|release|section|chapter|v)\b"),
    "card": (r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b", r"(?i)\b(?:isbn|order|invoice|serial|id|tracking)\b"),
    "phone": (r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", r"(?i)\b(?:isbn|order|invoice|serial|id|part)\b"),
}


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _check_digit_ok(digits: Column) -> Column:
    """The Luhn sum of a digit string ends in zero."""
    from_right = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(from_right, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    if kind == "ip":
        return span.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(span)).between(12, 19) & _check_digit_ok(_digits(span))
    if kind == "phone":
        return F.length(_digits(span)).between(9, 15)
    return F.lit(True)


def _vote(value: Column, patterns: tuple[str, str]) -> Column:
    return F.when(value.rlike(patterns[1]), -1).when(value.rlike(patterns[0]), 1).otherwise(0)


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at the matches: each gap with the match that ends it (null for the last gap)."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"))


def _spans(kind: str, pieces: Column, standard: bool) -> Column:
    """Located matches with the votes of the labelers."""
    empty = "array<struct<kind:string,start:long,end:long,standard:boolean,form:int,place:int,context:int,shape:int>>"

    def located(state: Column, piece: Column) -> Column:
        span, start = piece["span"], state["at"] + F.length(piece["gap"])
        end = start + F.length(span)
        ok = _valid(kind, span)
        form = F.when(ok, 1).otherwise(-1) if standard else F.when(ok, 0).otherwise(-1) if kind == "card" else F.lit(0)
        entry = F.struct(F.lit(kind).alias("kind"), start.cast("long").alias("start"), end.cast("long").alias("end"),
                         (ok if standard else F.lit(False)).alias("standard"), form.cast("int").alias("form"),
                         _vote(span, KNOWN[kind]).alias("place"),
                         _vote(F.right(piece["gap"], F.lit(24)), CONTEXT[kind]).alias("context"),
                         F.least(F.length(span) / 6, F.lit(5)).cast("int").alias("shape"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["out"], F.array(entry)).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(empty).alias("out"))
    return F.aggregate(F.filter(pieces, lambda p: p["span"].isNotNull()), start, located, lambda state: state["out"])


def _without_standard(text: Column, kind: str) -> Column:
    """The text with standard matches that pass their check blanked out, at unchanged length.

    Others stay, as they may be part of another notation: each group of a card number with dots is one.
    """
    return F.array_join(F.transform(_pieces(text, STANDARD[kind]), lambda p: F.concat(
        p["gap"], F.coalesce(F.when(_valid(kind, p["span"]), F.repeat(F.lit("\u0001"), F.length(p["span"])))
                             .otherwise(p["span"]), F.lit("")))), "")


def candidate_spans(text: Column) -> Column:
    """All candidate spans of a text with their votes, as one array."""
    found = []
    for kind in KINDS:
        hint, other = HINTS[kind]
        none = F.array().cast("array<struct<kind:string,start:long,end:long,standard:boolean,form:int,place:int,"
                              "context:int,shape:int>>")
        found += [F.when(text.rlike(hint), _spans(kind, _pieces(text, STANDARD[kind]), True)).otherwise(none),
                  F.when(text.rlike(other), _spans(kind, _pieces(_without_standard(text, kind), OTHER[kind]), False))
                  .otherwise(none)]
    return F.concat(*found)


@dataclass
class SpanModel:
    """Labeler reliabilities and classifier log odds, by kind."""

    reliability: dict[str, dict[tuple[str, int], float]]
    log_odds: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Whether the classifier takes a candidate for personal data."""
        if not self.log_odds:
            return F.lit(False)
        table = F.create_map(*(F.lit(x) for item in self.log_odds.items() for x in item))
        terms = [F.coalesce(table[F.concat_ws("|", span["kind"], F.lit(name), span[name].cast("string"))], F.lit(0.0))
                 for name in (*LABELERS, "shape")]
        return sum(terms, F.coalesce(table[span["kind"]], F.lit(-1.0))) > 0


def fit_spans(candidates: DataFrame) -> SpanModel:
    """Estimate the labelers' reliabilities from candidate rows with votes, then train the classifier.

    The rows are counted by kind, votes and shape first, so each round reads a few hundred counts at most.
    """
    counts = staged(candidates.groupBy("kind", *LABELERS, "shape").agg(F.count("*").alias("n")).coalesce(1), "votes")
    # labelers start as mostly right; a vote for a span is 4 times as likely on a true one
    weight = {(kind, name, vote): vote * math.log(4) for kind in KINDS for name in LABELERS for vote in (-1, 0, 1)}
    prior = {kind: 0.0 for kind in KINDS}
    reliability: dict[str, dict[tuple[str, int], float]] = {}
    for _ in range(ROUNDS):
        table = F.create_map(*(F.lit(x) for (k, n, v), w in weight.items() for x in (f"{k}|{n}|{v}", w)))
        first = F.create_map(*(F.lit(x) for item in prior.items() for x in item))
        odds = sum((table[F.concat_ws("|", "kind", F.lit(n), F.col(n).cast("string"))] for n in LABELERS),
                   first[F.col("kind")])
        likely = counts.withColumn("p", 1 / (1 + F.exp(-odds)))
        sums = [F.sum(F.when(F.col(n) == v, share * F.col("n")).otherwise(0.0)).alias(f"{n}|{v}|{side}")
                for n in LABELERS for v in (-1, 0, 1) for side, share in (("yes", F.col("p")), ("no", 1 - F.col("p")))]
        for row in likely.groupBy("kind").agg(F.sum(F.col("p") * F.col("n")).alias("yes"), F.sum("n").alias("all"),
                                              *sums).collect():
            yes, no = row["yes"], row["all"] - row["yes"]
            prior[row["kind"]] = math.log((yes + 1) / (no + 1))
            reliability[row["kind"]] = {}
            for n in LABELERS:
                for v in (-1, 0, 1):
                    # pseudo-counts keep a labeler from turning into its opposite on few rows
                    given_yes = (row[f"{n}|{v}|yes"] + 2 + 2 * v) / (yes + 6)
                    given_no = (row[f"{n}|{v}|no"] + 2 - 2 * v) / (no + 6)
                    weight[row["kind"], n, v] = math.log(max(given_yes, 1e-6) / max(given_no, 1e-6))
                    reliability[row["kind"]][n, v] = given_yes
    log_odds = {}
    features = F.explode(F.array(F.col("kind"), *(F.concat_ws("|", "kind", F.lit(n), F.col(n).cast("string"))
                                                  for n in (*LABELERS, "shape"))))
    if not reliability:
        return SpanModel({}, {})
    trained = likely.select(features.alias("feature"), "p", "n").groupBy("feature").agg(
        F.sum(F.col("p") * F.col("n")).alias("yes"), F.sum((1 - F.col("p")) * F.col("n")).alias("no")).collect()
    totals = {r.feature: (r.yes, r.no) for r in trained}
    for feature, (yes, no) in totals.items():
        all_yes, all_no = totals[feature.split("|")[0]]
        log_odds[feature] = (math.log((yes + 1) / (no + 1)) if "|" not in feature
                             else math.log((yes + 1) / (all_yes + 3)) - math.log((no + 1) / (all_no + 3)))
    return SpanModel(reliability, log_odds)


def _accepted(found: Column, model: SpanModel) -> Column:
    """The candidates that are personal data, by start, then kind as in ``KINDS``."""
    kept = F.filter(found, lambda s: s["standard"] | ((s["form"] >= 0) & model.accepts(s)))
    order = F.array(*(F.lit(k) for k in KINDS))
    ranked = F.array_sort(F.transform(kept, lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"], s["standard"])))
    return F.transform(ranked, lambda s: F.struct(s["kind"], s["start"], s["end"], s["standard"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row: an array of ``kind, start, end, standard`` by start, then kind as in ``KINDS``."""
    found = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.coalesce(candidate_spans(F.col("text")), F.array()).alias("found")), "candidates")
    model = fit_spans(found.select(F.explode("found").alias("s")).select("s.*"))
    return found.select("doc_id", _accepted(F.col("found"), model).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets; other columns stay."""
    text = F.col("text")
    candidates = staged(docs.select(F.explode(candidate_spans(text)).alias("s")).select("s.*"), "candidates")
    model = fit_spans(candidates)

    def write(state: Column, span: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        piece = F.concat(before, F.lit("["), span["kind"], F.lit("]"))
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], F.array(piece))).alias("out"))

    def masked(spans: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(spans, start, write, lambda state: F.concat(
            F.array_join(state["out"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))

    # the one-element array evaluates the spans once for both uses
    spans = F.array(_accepted(candidate_spans(text), model))
    return docs.withColumn("text", F.transform(spans, lambda s: F.when(F.size(s) > 0, masked(s)).otherwise(text))[0])
