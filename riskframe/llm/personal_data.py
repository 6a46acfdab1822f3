"""Spans of personal data in texts, and their redaction.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by
their form alone. Access secrets have no fixed form. Candidates are long mixed strings, and
strings of any length that have a well-known key prefix or follow a word like "password". Three
labelers vote on each: one on its shape (regex), one on key prefixes (gazetteer), one on the
words before it (context). Expectation-maximisation estimates how reliable each labeler
is from how they agree, without labelled data. The resulting probabilities train a naive
Bayes classifier of the strings' own features, which makes the final decision, so a secret
without a telling context can still be found.

Everything runs as built-in column functions. Patterns use possessive quantifiers and
lookbehinds, which keeps them linear on very long texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYWORD = r"(?i:token|secret|password|passwd|api.?key|access.?key|credential|bearer)"
_PREFIX = r"(?:AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk-|pk_live|sk_live|xox[abp]-|eyJ|AIza)"
_SECRETS = (
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
    rf"(?<![A-Za-z0-9_+/-]){_PREFIX}[A-Za-z0-9_+/.-]*[A-Za-z0-9_+/-]",
    rf"(?<=[\s\"'=:])(?<={_KEYWORD}[\s\"'=:]{{1,6}})[^\s\"'=:<>(),;][^\s\"'<>(),;]*(?<![.:])",
)
#: In output order. ``\\G`` lets an address start right after the one before it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": "|".join(_SECRETS),
}
_CONTEXT = rf"{_KEYWORD}[^A-Za-z0-9]*$"
_ASSIGNED = rf"{_KEYWORD}[\"']?\s*[=:]+\s*[\"']?$"
_GAZETTEER = f"^{_PREFIX}"
_SHAPE = r"^([0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9])[A-Za-z0-9_+/-]{24,})$"
#: No labeler votes for a larger share of the strings that are no secrets.
FALSE_VOTES = 0.02
#: Matches gathered at a time.
BLOCK = 256
_SPANS = "array<struct<kind: string, start: int, end: int, value: string, before: string>>"


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _blocks(items: Column) -> Column:
    """The array ``items`` cut to blocks. A fold copies what it has gathered at every step;
    gathering within blocks first keeps that short in texts with very many matches."""
    def cut(a: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(a) - 1) / BLOCK).cast("int")))
        return F.transform(numbers, lambda i: F.slice(a, i * BLOCK + 1, F.lit(BLOCK)))

    return F.transform(F.array(items), cut)[0]  # the outer lambda has ``items`` evaluated once


def _placed(kind: str) -> Column:
    """Matches of a kind with their places, counted up over matches and the text between."""
    steps = F.zip_with(f"_{kind}", F.slice(F.split("_text", PATTERNS[kind], -1), F.lit(1), F.size(f"_{kind}")), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    none = F.array().cast(_SPANS)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["m"])
        before = F.right(F.concat(state["tail"], x["gap"]), F.lit(24))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["m"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.right(x["m"], F.lit(24)).alias("tail"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        def finish(s: Column) -> Column:
            passed = F.filter(s["spans"], lambda x: _passes(kind, x["value"]))
            return F.struct(s["at"].alias("at"), s["tail"].alias("tail"), F.concat(state["found"], F.array(passed)).alias("found"))

        return F.aggregate(block, F.struct(state["at"].alias("at"), state["tail"].alias("tail"), none.alias("spans")), add, finish)

    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{_SPANS}>").alias("found"))
    found = F.aggregate(_blocks(steps), empty, add_block, lambda state: F.flatten(state["found"]))
    return F.when(F.size(f"_{kind}") > 0, found).otherwise(none)


def _votes(s: Column) -> list[Column]:
    # "token economy" is no sign of a secret; "token = economy" and "token x7" are.
    context = s["before"].rlike(_ASSIGNED) | (s["before"].rlike(_CONTEXT) & s["value"].rlike("[0-9]"))
    return [s["value"].rlike(_SHAPE), s["value"].rlike(_GAZETTEER), context]


def _traits(s: Column) -> list[Column]:
    """Features of a candidate that the final classifier reads, each with few values."""
    value = s["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    return [
        F.least(F.floor(F.length(value) / 8), F.lit(8)).cast("int"),
        F.floor(digits * 5).cast("int"),
        value.rlike("^[0-9a-fA-F]+$").cast("int"),
        (value.rlike("[a-z]") & value.rlike("[A-Z]")).cast("int"),
        s["before"].rlike("[\"'=:]\\s*$").cast("int"),
        s["value"].rlike("[_/+-]").cast("int"),
    ]


def _reliabilities(counts: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """Probability that a candidate is a secret, by its votes, from expectation-maximisation."""
    n = sum(counts.values())
    prior, hit, miss = 0.5, [0.7] * 3, [FALSE_VOTES] * 3

    def chance(votes: tuple[bool, ...]) -> float:
        yes = prior * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
        no = (1 - prior) * math.prod(m if v else 1 - m for v, m in zip(votes, miss))
        return yes / (yes + no)

    for _ in range(50):
        soft = {v: chance(v) for v in counts}
        yes = sum(soft[v] * c for v, c in counts.items())
        # Pseudo-counts keep a labeler from being trusted, or written off, without evidence.
        hit = [(7 + sum(soft[v] * c for v, c in counts.items() if v[i])) / (10 + yes) for i in range(3)]
        miss = [min(FALSE_VOTES, (1 + sum((1 - soft[v]) * c for v, c in counts.items() if v[i])) / (10 + n - yes)) for i in range(3)]
        prior = (1 + yes) / (2 + n)
    return {v: chance(v) for v in counts}


def _secret_classifier(found: DataFrame):
    """A function from a candidate span to whether it is a secret.

    The driver reads one row for each combination of votes and of feature values, whose
    number is fixed by the features."""
    span = F.col("s")
    rows = found.select(F.explode("_secrets").alias("s")).select(F.array(*_votes(span)).alias("votes"), F.array(*_traits(span)).alias("traits"))
    rows = [(tuple(r.votes), tuple(r.traits), r["count"]) for r in rows.groupBy("votes", "traits").count().collect()]
    by_votes: dict[tuple[bool, ...], int] = {}
    for votes, _, n in rows:
        by_votes[votes] = by_votes.get(votes, 0) + n
    soft = _reliabilities(by_votes) if rows else {}
    yes, no = {}, {}
    for votes, traits, n in rows:
        for key in [None, *enumerate(traits)]:
            yes[key] = yes.get(key, 0) + soft[votes] * n
            no[key] = no.get(key, 0) + (1 - soft[votes]) * n
    if not rows:
        return lambda s: F.lit(False)
    base = math.log((yes[None] + 1) / (no[None] + 1))
    odds = {k: math.log((yes[k] + 1) / (yes[None] + 2) * (no[None] + 2) / (no[k] + 1)) for k in yes if k}

    def decide(s: Column) -> Column:
        total = F.lit(base)
        for i, trait in enumerate(_traits(s)):
            table = F.lit(0.0)
            for (j, value), weight in sorted(odds.items()):
                if i == j:
                    table = F.when(trait == value, weight).otherwise(table)
            total = total + table
        return total > 0

    return decide


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end, value, before), by kind in the
    order of ``PATTERNS`` and then by start. Places are in characters, the end excluded. Spans
    of different kinds may overlap. A null text has none. An existing ``spans`` is replaced."""
    found = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    found = found.withColumns({f"_{k}": F.regexp_extract_all("_text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    decide = _secret_classifier(found.where(F.size("_secret") > 0).select(_placed("secret").alias("_secrets")))
    found = found.withColumns({f"_{k}s": _placed(k) for k in PATTERNS})
    secrets = F.when(F.size("_secrets") > 0, F.filter("_secrets", decide)).otherwise(F.array().cast(_SPANS))
    found = found.withColumn("spans", F.concat(*(f"_{k}s" for k in PATTERNS if k != "secret"), secrets))
    return found.drop("_text", *(f"_{k}{s}" for k in PATTERNS for s in ("", "s")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind, as in ``[EMAIL]``. Of
    overlapping spans, the one that starts first gives the name. Other texts stay as they are."""
    found = find_personal_data(docs)
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add_block(state: Column, block: Column) -> Column:
        first = state["at"]
        # Places are looked up in the block's own part of the text, not from the text's start.
        part = F.substr("text", first + 1, F.greatest(first, F.array_max(F.transform(block, lambda s: s["end"]))) - first)

        def fold(part: Column) -> Column:
            def add(inner: Column, s: Column) -> Column:
                text = F.concat(inner["out"], F.substr(part, inner["at"] - first + 1, s["start"] - inner["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
                return F.struct(F.greatest(inner["at"], s["end"]).alias("at"), F.when(s["start"] >= inner["at"], text).otherwise(inner["out"]).alias("out"))

            return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("out")), add)

        done = F.transform(F.array(part), fold)
        return F.transform(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["parts"], F.array(d["out"])).alias("parts")))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(_blocks(ordered), start, add_block, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr("text", s["at"] + 1)))
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("spans")
