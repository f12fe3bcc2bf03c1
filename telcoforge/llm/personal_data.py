"""Personal data in texts: fixed patterns, and a span classifier that labelling rules train.

Four kinds are found by pattern and check alone. Further candidates (local phone numbers,
social security numbers, IBANs, titled names, street addresses) go to labelers that look at
the format, at lists of names and streets, at the words around and at signs of plain numbers.
They may abstain. Expectation-maximisation finds from their agreement how reliable each is,
and its probabilities train a classifier of span features. All of it is DataFrame
expressions; only tables of at most a few hundred counts come to the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.tables import written

_LOCAL = "A-Za-z0-9._%+-"
#: Patterns match as their plain forms do, leftmost first, without trying a run of characters again from its middle.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Candidates for the classifier, each with the check that its format passes.
CANDIDATES = {
    "local_phone": (r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", r"^\(?[2-9][0-9]{2}\)?[ .-][2-9][0-9]{2}[ .-][0-9]{4}$"),
    "ssn": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)[0-9]{2}[A-Z0-9 ]+$"),
    "name": (r"\b(?:Mr|Mrs|Ms|Dr|Prof)\. [A-Z][a-z]++(?: [A-Z][a-z]++)?", r" [A-Z][a-z]+ [A-Z][a-z]+$"),
    "address": (r"(?<![0-9.,])[0-9]{1,5} (?:[A-Z][a-z]++ ){1,3}(?:Street|Avenue|Road|Lane|Drive|Boulevard|Square)\b", r"^[1-9]"),
}
#: Common first names and street names.
GAZETTEER = (
    "Alice Anna Anthony Barbara Carlos Charles Christopher Daniel David Elizabeth Emily Emma Hans James Jennifer John Jose "
    "Joseph Karl Linda Maria Marie Mark Mary Matthew Michael Patricia Paul Peter Pierre Richard Robert Sarah Susan Thomas William "
    "Church Elm High Main Maple Oak Park Station Washington"
).split()
_CUES = r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|contact|ssn|social security|iban|account|bank|name is|dear|signed|address|lives at|born|passport)\b[^a-z]*(?:[a-z]+[^a-z]+){0,3}$"
_NUMBER_SIGNS = r"(?i)(?:[$€£#=/]|\b(?:isbn|version|order|invoice|item|part|page|table|figure|model|serial|no)\b[ .:#]*)$"

SPAN = "struct<begin: int, end: int, value: string, before: string, after: string>"
LABELERS = ("format", "gazetteer", "context", "number")
#: A candidate counts as personal data from this probability on.
LEAST_PROBABILITY = 0.95


def spans(text: Column, pattern: str, trigger: str | None = None) -> Column:
    """All matches from left to right with their places in code points, and up to 60 characters before and 20 behind.

    Texts without ``trigger``, which every match holds, are not searched.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    gathered = F.aggregate(
        F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("gap"), F.slice(between, 2, F.size(values)).alias("next")),
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("found")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
            F.concat(
                done["found"],
                F.array(
                    F.struct(
                        (done["at"] + F.length(x["gap"])).alias("begin"),
                        (done["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"),
                        F.substring(x["gap"], -60, 60).alias("before"),
                        F.substring(x["next"], 1, 20).alias("after"),
                    )
                ),
            ).alias("found"),
        ),
        lambda done: done["found"],
    )
    has = F.contains(text, F.lit(trigger)) if trigger else F.rlike(text, F.lit(pattern))
    return F.when(has, gathered).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right is doubled."""
    turned = F.reverse(_digits(value))
    doubled = F.transform(F.split(turned, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


#: What a match must pass, without another try at its place.
CHECKS = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: F.rlike(s["value"], F.lit(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$")),
    "card": lambda s: F.length(_digits(s["value"])).between(13, 19) & _luhn(s["value"]),
    "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
}


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, the checked spans of each kind of PATTERNS, and all candidates in ``others``, for every row of docs.

    A null text has none. Candidates that overlap a checked span are left out.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id", *[spans(text, pattern, {"email": "@", "phone": "+"}.get(kind)).alias(kind) for kind, pattern in PATTERNS.items()],
        spans(text, "|".join(p for p, _ in CANDIDATES.values())).alias("others"),
    )
    found = found.select("doc_id", *[F.filter(kind, check).alias(kind) for kind, check in CHECKS.items()], "others")
    taken = F.concat(*PATTERNS)
    return found.withColumn("others", F.filter("others", lambda o: ~F.exists(taken, lambda s: (s["begin"] < o["end"]) & (o["begin"] < s["end"]))))


def _kind(value: Column) -> Column:
    return F.coalesce(*[F.when(F.rlike(value, F.lit(pattern)), F.lit(kind)) for kind, (pattern, _) in CANDIDATES.items()], F.lit("other"))


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a span: 1 personal data, -1 not, 0 nothing."""
    value, before = span["value"], span["before"]
    strict = reduce(lambda a, b: a | b, [F.rlike(value, F.lit(p)) & F.rlike(value, F.lit(c)) for p, c in CANDIDATES.values()])
    named = F.rlike(value, F.lit(rf"\b(?:{'|'.join(GAZETTEER)})\b"))
    numeric = F.rlike(before, F.lit(_NUMBER_SIGNS)) | F.rlike(value, F.lit(r"([0-9])(?:[^0-9]*\1){6}"))
    return {
        "format": F.when(strict, 1).otherwise(-1),
        "gazetteer": F.when(named, 1).otherwise(0),
        "context": F.when(F.rlike(before, F.lit(_CUES)), 1).otherwise(0),
        "number": F.when(numeric, -1).otherwise(0),
    }


def features(span: Column) -> dict[str, Column]:
    """What the classifier sees of a span; each has a few values."""
    said = votes(span)
    return {
        "kind": _kind(span["value"]),
        "format": said["format"].cast("string"),
        "cue": (said["context"] + said["number"]).cast("string"),
        "listed": said["gazetteer"].cast("string"),
        "next": F.when(F.rlike(span["after"], F.lit(r"^(?:[\s,;.)]|$)")), "end").otherwise("more"),
    }


def fit_reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Share of true spans and each labeler's reliability, from counts of vote patterns, by expectation-maximisation.

    A labeler that speaks is right with its reliability, which starts at 0.8 and
    counts as if seen in ten votes more. Without patterns the start values stay.
    """
    share, right = 0.5, [0.8] * len(LABELERS)
    for _ in range(rounds):
        true, total, agreed, spoken = 1.0, 2.0, [8.0] * len(right), [10.0] * len(right)
        for said, n in patterns:
            p = probability(said, share, right)
            true, total = true + n * p, total + n
            for i, vote in enumerate(said):
                if vote:
                    spoken[i] += n
                    agreed[i] += n * (p if vote > 0 else 1 - p)
        share, right = true / total, [min(0.99, max(0.5, a / s)) for a, s in zip(agreed, spoken)]
    return share, right


def probability(said: tuple[int, ...], share: float, right: list[float]) -> float:
    """Probability that a span with these votes is personal data."""
    odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(said, right))
    return 1 / (1 + math.exp(-odds))


def train_classifier(found: DataFrame) -> dict[str, float]:
    """Log odds of every feature value, and of a span at all ("prior"), from the labelers' votes on all candidates."""
    candidates = found.select(F.explode("others").alias("span"))
    names = list(features(F.col("span")))
    said, seen = votes(F.col("span")), features(F.col("span"))
    # At most 2 * 2 * 2 * 2 vote patterns times as many feature values.
    counted = candidates.select(*[v.alias(f"vote_{k}") for k, v in said.items()], *[v.alias(f"seen_{k}") for k, v in seen.items()])
    rows = counted.groupBy(*counted.columns).count().collect()
    patterns = [(tuple(r[f"vote_{k}"] for k in LABELERS), r["count"]) for r in rows]
    share, right = fit_reliabilities(patterns)
    sums: dict[str, list[float]] = {"prior": [1.0, 1.0]}
    for row, (pattern, n) in zip(rows, patterns):
        p = probability(pattern, share, right)
        for key in ("prior", *[f"{k}={row[f'seen_{k}']}" for k in names]):
            yes_no = sums.setdefault(key, [1.0, 1.0])
            yes_no[0] += n * p
            yes_no[1] += n * (1 - p)
    yes, no = sums["prior"]
    prior = math.log(yes / no)
    return {k: prior if k == "prior" else math.log(a / b) - prior for k, (a, b) in sums.items()}


def classified(spans_of_row: Column, weights: dict[str, float]) -> Column:
    """The candidates that the classifier takes for personal data."""
    table = F.create_map(*map(F.lit, chain.from_iterable(weights.items())))

    def odds(span: Column) -> Column:
        parts = [F.coalesce(table[F.concat(F.lit(f"{k}="), v)], F.lit(0.0)) for k, v in features(span).items()]
        return sum(parts, F.lit(weights["prior"]))

    return F.filter(spans_of_row, lambda s: odds(s) >= math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY)))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of docs (doc_id, text): one array of spans for each kind of PATTERNS, and ``others``.

    Spans have begin, end (code points, end exclusive) and value; those in others
    also have their kind. Repeated rows stay; a null or empty text has no spans.
    """
    found = written(find_spans(docs), "personal_data")
    others = F.transform(classified(F.col("others"), train_classifier(found)), lambda s: F.struct(_kind(s["value"]).alias("kind"), s["begin"], s["end"], s["value"]))
    return found.select("doc_id", *PATTERNS, others.alias("others"))


def _listed(kind: Column, spans_of_row: Column) -> Column:
    return F.transform(spans_of_row, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["begin"], s["end"]))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of personal data in every document, with all places as text."""
    found = personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.concat(*[_listed(F.lit(kind), F.col(kind)) for kind in PATTERNS])
    return found.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, _listed(None, F.array_sort("others"))), ",").alias("spans"),
    )
