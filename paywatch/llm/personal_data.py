"""Finding personal data in texts, with DataFrame functions only.

Emails, IP addresses, card and phone numbers follow fixed patterns.  Looser
candidates, such as access keys and plain numbers of accounts or phones, are
judged by labelers that look at shape, nearby words and punctuation.
Expectation-maximisation weighs how far each labeler can be trusted, and the
resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.session import materialize

# Kinds in the order in which spans with the same start are listed. The patterns
# match what they would without possessive quantifiers and look-behinds, which only
# keep long runs of letters or digits from being searched again and again.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE_PATTERNS = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
    "number": r"(?<![0-9A-Za-z+.@-])[0-9](?:[\x20.-]?[0-9]){6,18}+(?![0-9A-Za-z@])",
}
KINDS = [*BASE_PATTERNS, *CANDIDATE_PATTERNS]
CONTEXT_CHARS = 24
# Words that announce personal data, for either kind of candidate.
GAZETTEER = {
    "secret": "token secret password passwd api key bearer auth credential",
    "number": "phone tel telephone call fax mobile cell account iban card ssn passport id",
}
SPAN = "struct<start:bigint,kind:int,end:bigint,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _small_parts(value: Column) -> Column:
    def small(part: Column) -> Column:
        plain = F.regexp_replace(part, "^0+", "")
        return (F.length(plain) <= 3) & (F.coalesce(plain.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(value, r"\."), small)


# What a match must pass to be a span.
CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": _small_parts,
    "card": lambda value: F.when(F.length(_digits(value)).between(12, 19), _passes_luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
    "secret": lambda value: F.lit(True),
    "number": lambda value: F.lit(True),
}


def find_spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind with their place in code points and the text around them."""
    pattern = (BASE_PATTERNS | CANDIDATE_PATTERNS)[kind]
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.zip_with(
        F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), F.slice(gaps, 2, F.size(values)).alias("next")), values,
        lambda gap, value: F.struct(gap["gap"].alias("gap"), gap["next"].alias("next"), value.alias("value")),
    )

    def place(state: Column, step: Column) -> Column:
        start = state["end"] + F.length(step["gap"])
        end = start + F.length(step["value"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), step["value"].alias("value"),
            F.right(step["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(step["next"], F.lit(CONTEXT_CHARS)).alias("after"),
        )
        return F.struct(end.alias("end"), F.array_append(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    found = F.filter(F.aggregate(steps, start, place, lambda state: state["spans"]), lambda span: CHECKS[kind](span["value"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def labeler_votes(kind: Column, value: Column, before: Column, after: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for personal data, -1 against, 0 for no opinion."""
    secret = kind == KINDS.index("secret")
    near = lambda name: F.lower(before).rlike(r"\b(" + "|".join(GAZETTEER[name].split()) + r")\b")
    shape = F.when(secret, F.when(value.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,}|[A-Z0-9]{20})$"), 1).when(value.rlike("[_-]{2}|^[a-z-]+[0-9]{1,4}$"), -1).otherwise(0)).otherwise(
        F.when(value.rlike(r"^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), 1).when(value.rlike(r"^(19|20)[0-9]{2}[ .-]"), -1).otherwise(0)
    )
    words = F.when((secret & near("secret")) | (~secret & near("number")), 1).otherwise(0)
    context = F.when(before.rlike("[=:#][ \"']*$"), 1).when(before.rlike(r"[0-9.,][ ]?$") | after.rlike("^ ?[%0-9]"), -1).otherwise(0)
    kinds_of_char = F.size(F.array_distinct(F.split(value, "")))
    variety = F.when(secret, F.when(kinds_of_char >= 12, 1).otherwise(-1)).otherwise(F.when(kinds_of_char <= 3, -1).otherwise(0))
    return {"shape": shape, "words": words, "context": context, "variety": variety}


def candidate_features(kind: Column, value: Column, before: Column) -> dict[str, Column]:
    """What the classifier looks at; few values each, so that all combinations make a small table."""
    return {
        "kind": kind.cast("string"),
        "length": F.least(F.length(value) / 8, F.lit(5)).cast("int").cast("string"),
        "letters": F.least(F.length(F.regexp_replace(value, "[^A-Za-z]", "")) * 4 / F.length(value), F.lit(3)).cast("int").cast("string"),
        "previous": F.when(before.rlike("[=:#][ \"']*$"), "mark").when(before.rlike("[A-Za-z] $"), "word").otherwise("other"),
        "quoted": before.rlike("[\"']$").cast("string"),
        "announced": F.lower(before).rlike(r"\b(" + "|".join(" ".join(GAZETTEER.values()).split()) + r")\b").cast("string"),
    }


def weigh_labelers(counts: dict[tuple[int, ...], int], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability of personal data per combination of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth.  A majority vote starts
    the rounds, and each labeler keeps a chance of every vote.
    """
    if not counts:
        return {}
    labelers = range(len(next(iter(counts))))
    chance = {votes: 0.9 if sum(votes) > 0 else 0.1 for votes in counts}
    for _ in range(rounds):
        total = [1.0, 1.0]
        given = [[{-1: 1.0, 0: 1.0, 1: 1.0} for _ in labelers] for _ in range(2)]
        for votes, n in counts.items():
            for truth, share in ((1, chance[votes]), (0, 1 - chance[votes])):
                total[truth] += n * share
                for k in labelers:
                    given[truth][k][votes[k]] += n * share
        for votes in counts:
            odds = math.log(total[1] / total[0])
            for k in labelers:
                odds += math.log(given[1][k][votes[k]] / sum(given[1][k].values())) - math.log(given[0][k][votes[k]] / sum(given[0][k].values()))
            chance[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def train_classifier(rows: list[tuple[tuple[str, ...], float, int]], rounds: int = 200, rate: float = 1.0) -> dict[tuple[int, str], float]:
    """Logistic regression on (feature values, probability, count); weight per feature and value, the constant under (-1, "")."""
    weights = {(-1, ""): 0.0} | {(k, value): 0.0 for values, _, _ in rows for k, value in enumerate(values)}
    total = sum(n for _, _, n in rows) or 1
    for _ in range(rounds):
        slope = dict.fromkeys(weights, 0.0)
        for values, probability, n in rows:
            keys = [(-1, ""), *enumerate(values)]
            score = sum(weights[k] for k in keys)
            error = n * (probability - 1 / (1 + math.exp(-score)))
            for k in keys:
                slope[k] += error
        for k in weights:
            weights[k] += rate * (slope[k] / total - 1e-3 * weights[k])
    return weights


def _accepts(weights: dict[tuple[int, str], float], features: list[Column]) -> Column:
    score = F.lit(weights[-1, ""])
    for k, feature in enumerate(features):
        own = {value: w for (i, value), w in weights.items() if i == k}
        chosen = F.lit(0.0)
        for value, w in own.items():
            chosen = F.when(feature == value, w).otherwise(chosen)
        score += chosen
    return score > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per document: ``doc_id`` and ``spans``.

    A span has ``start``, ``end`` (exclusive, in code points), ``kind`` (its place in
    ``KINDS``) and ``value``; spans are ordered by start, then kind.  Those of the
    fixed patterns always stay; candidates are added if the classifier accepts
    them and they overlap none of those.  A null or empty text has no spans.
    Every row gives a row, whatever its ``doc_id``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = materialize(
        docs.select(
            "doc_id", F.concat(*[find_spans(text, k) for k in BASE_PATTERNS]).alias("base"),
            F.concat(*[find_spans(text, k) for k in CANDIDATE_PATTERNS]).alias("candidates"),
        ),
        "spans",
    )
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (c["start"] < b["end"]) & (b["start"] < c["end"])))
    one = found.select(F.explode(free).alias("c")).select("c.*")
    votes = labeler_votes(*(F.col(c) for c in ("kind", "value", "before", "after")))
    features = candidate_features(*(F.col(c) for c in ("kind", "value", "before")))
    named = [v.alias(f"vote_{k}") for k, v in votes.items()] + [v.alias(f"is_{k}") for k, v in features.items()]
    # At most 3 ** 4 votes times some hundred feature combinations.
    table = one.select(*named).groupBy(*[f"vote_{k}" for k in votes], *[f"is_{k}" for k in features]).count().collect()
    patterns: dict[tuple[int, ...], int] = {}
    for row in table:
        patterns[tuple(row[: len(votes)])] = patterns.get(tuple(row[: len(votes)]), 0) + row["count"]
    chance = weigh_labelers(patterns)
    weights = train_classifier([(tuple(row[len(votes) : -1]), chance[tuple(row[: len(votes)])], row["count"]) for row in sorted(table)])

    accepted = F.filter(free, lambda c: _accepts(weights, list(candidate_features(c["kind"], c["value"], c["before"]).values())))
    slim = F.transform(F.concat("base", accepted), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select("doc_id", F.array_sort(slim).alias("spans"))


def _count_of(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [_count_of(k).alias(f"n_{name}") for k, name in enumerate(BASE_PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
