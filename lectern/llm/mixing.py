"""Mixing documents of uncertain domain so that token totals match target weights.

A classifier fitted on labelled documents gives each document a soft membership
in every domain. A nonnegative rate per document (how often it should occur in
the mix) is then fitted by projected-gradient least squares: the expected tokens
per domain, summed over all documents at their rates, must match the targets.

The gradient of a document's rate depends only on its memberships, so the state
of the whole fit is one multiplier per domain: rates are ``max(0, 1 - m . p)``
for memberships ``p``, each step is one aggregate over the corpus, and any later
pass can recompute a document's rate from its text. The fit starts at rate 1 and
stays as close to it as the targets allow.

Memberships come from letter shares (naive Bayes on how often each tracked
letter occurs), whose evidence is capped so that long texts keep soft values.
A text's tokens are its words, counted as its blanks and line ends plus one.

Defined results: NULL and empty texts have no tokens and the prior memberships;
a label outside the targets or of no document is ignored; a target domain without
labelled rows has membership 0 everywhere and cannot be met; an empty table gives an empty
result; columns other than the text are passed through.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.storage import stored
from lectern.sources.tables import read_table

log = logging.getLogger("lectern")

LETTERS = "etaoinsrhdlu" + "éñóü"

# A text counts as at most this many letters of evidence.
EVIDENCE = 60.0


@dataclass(frozen=True)
class DomainModel:
    """Log prior and log letter shares of each domain (one entry per target)."""

    domains: tuple[str, ...]
    log_prior: tuple[float, ...]
    log_share: tuple[tuple[float, ...], ...]


def _with_value(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def letter_counts(text: str = "text") -> Column:
    """Array of how many bytes each tracked letter takes in the text, then the text's size."""
    value = F.coalesce(F.col(text), F.lit(""))
    letters = [_occurrences(value, c) for c in LETTERS]
    return F.array(*[c.cast("double") for c in [*letters, F.octet_length(value)]])


def _occurrences(text: Column, part: str) -> Column:
    """Bytes that ``part`` takes in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))


def word_count(text: str = "text") -> Column:
    value = F.coalesce(F.col(text), F.lit(""))
    return F.when(value == "", F.lit(0)).otherwise(_occurrences(value, " ") + _occurrences(value, "\n") + 1)


def profiles(docs: DataFrame) -> DataFrame:
    """Add what the mix needs of a text: ``__letters``, ``__tokens`` and ``__chance``.

    ``__chance`` is a number in [0, 1) hashed from the document; it settles the
    fraction of its rate, so reruns agree.
    """
    return docs.withColumns({
        "__letters": letter_counts(), "__tokens": word_count(),
        "__chance": F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / F.lit(1_000_000.0)})


def fit_domains(profiled: DataFrame, labels: DataFrame, domains) -> DomainModel:
    """Fit the classifier on every profiled document with a label (``doc_id, domain``)."""
    width = len(LETTERS)
    counted = (profiled.join(labels.filter(F.col("domain").isin(list(domains))), "doc_id")
               .select("domain", F.posexplode_outer("__letters").alias("letter", "bytes")))
    sums: dict = {}
    for r in counted.groupBy("domain", "letter").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes")).collect():
        sums.setdefault(r["domain"], {"rows": r["rows"]})[r["letter"]] = r["bytes"]
    rows = sum(r["rows"] for r in sums.values()) or 1
    prior, shares = [], []
    for domain in domains:
        found = sums.get(domain)
        prior.append(math.log(found["rows"] / rows) if found else -1e9)
        letters = [found[i] if found else 0.0 for i in range(width)]
        other = (found[width] if found else 0.0) - sum(letters)
        total = sum(letters) + other + width + 1
        shares.append(tuple(math.log((c + 1) / total) for c in [*letters, max(other, 0.0)]))
    return DomainModel(tuple(domains), tuple(prior), tuple(shares))


def memberships(model: DomainModel) -> Column:
    """Array with a profiled document's membership in each domain, summing to 1."""
    def scores(counts):
        size = F.get(counts, F.lit(len(LETTERS)))
        weight = F.lit(EVIDENCE) / F.greatest(size, F.lit(EVIDENCE))
        return F.array(*[F.lit(prior) + weight * evidence(counts, size, shares)
                         for prior, shares in zip(model.log_prior, model.log_share, strict=True)])

    def evidence(counts, size, shares):
        # Bytes of other characters are the size less the tracked letters.
        total = size * F.lit(shares[-1])
        for i, share in enumerate(shares[:-1]):
            total = total + F.get(counts, F.lit(i)) * F.lit(share - shares[-1])
        return total

    def normalised(raised):
        total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
        return _with_value(total, lambda t: F.transform(raised, lambda x: x / t))

    raised = _with_value(_with_value(F.col("__letters"), scores), lambda s: _with_value(
        F.array_max(s), lambda top: F.transform(s, lambda x: F.exp(x - top))))
    return _with_value(raised, normalised)


def rate(multipliers, least: float = 0.0) -> Column:
    """A document's rate, at least ``least``, from its memberships and the fitted multipliers."""
    step = F.lit(0.0)
    for i, m in enumerate(multipliers):
        step = step + F.get("__p", F.lit(i)) * F.lit(float(m))
    return F.greatest(F.lit(float(least)), F.lit(1.0) - step)


@dataclass(frozen=True)
class FittedRates:
    """One multiplier per domain, and by which share of all tokens each domain misses its target."""

    multipliers: list[float]
    gaps: list[float]


def fit_rates(members: DataFrame, targets: dict[str, float], total_tokens: float | None = None,
              least: float = 0.0, tolerance: float = 1e-5, patience: int = 10) -> FittedRates:
    """Fit the domain multipliers so expected tokens match ``targets`` (weights) of the total.

    Each step moves against the residual of each domain, relative to the
    domain's natural size, as far as the last step's effect suggests. The fit
    ends when every domain is within ``tolerance`` of its target, in shares of all
    tokens. Targets that cannot be met end it too, after ``patience`` steps that bring the
    mix no tenth closer; the closest rates found are returned, and a warning names the gaps.
    """
    k = len(targets)

    def expected(multipliers):
        weighted = F.col("__tokens") * rate(multipliers, least)
        row = members.agg(*[F.sum(weighted * F.get("__p", F.lit(i))).alias(f"d{i}")
                            for i in range(k)]).first()
        return [x or 0.0 for x in row]

    natural = expected([0.0] * k)
    total = total_tokens or sum(natural)
    if not total:
        return FittedRates([0.0] * k, [0.0] * k)
    goal = [total * w / sum(targets.values()) for w in targets.values()]
    # No rate changes a domain without members, so only the others steer the fit.
    open_domains = [i for i in range(k) if natural[i]]
    at, reached, move, before = [0.0] * k, natural, None, None
    closest, mark, idle = None, math.inf, 0
    while True:
        gaps = [(r - g) / total for r, g in zip(reached, goal, strict=True)]
        away = max((abs(gaps[i]) for i in open_domains), default=0.0)
        if closest is None or away < closest[0]:
            closest = away, FittedRates(at, gaps)
        mark, idle = (away, 0) if away < 0.9 * mark else (mark, idle + 1)
        if away <= tolerance or idle >= patience:
            break
        length = 1.0
        if move:
            # Barzilai-Borwein: the step length that would have fitted the last step's effect.
            effect = sum(m * (b - g) for m, b, g in zip(move, before, gaps, strict=True))
            size = sum(m * m * n / total for m, n in zip(move, natural, strict=True))
            length = min(max(size / effect, 1.0), 100.0) if effect > 0 else 1.0
        move = [length * gaps[i] * total / natural[i] if natural[i] else 0.0 for i in range(k)]
        before, at = gaps, [a + m for a, m in zip(at, move, strict=True)]
        reached = expected(at)
    found = closest[1]
    if max(map(abs, found.gaps)) > tolerance:
        log.warning("The mix misses its targets by these shares of all tokens: %s",
                    {d: round(g, 6) for d, g in zip(targets, found.gaps, strict=True)})
    return found


def fit_mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
            keep_all: bool = False) -> tuple[DomainModel, DataFrame, FittedRates]:
    """Fit the classifier and the rates; also returns every document's stored memberships.

    With ``keep_all`` the mix is as large as the most over-represented domain
    needs, so that documents are repeated rather than dropped.
    """
    profiled = stored(profiles(docs.select("doc_id", "text")).drop("text"), "letter-profiles")
    model = fit_domains(profiled, labels, tuple(targets))
    members = stored(profiled.withColumn("__p", memberships(model)).drop("__letters"), "memberships")
    total = None
    if keep_all:
        weight = sum(targets.values())
        held = members.agg(*[F.sum(F.col("__tokens") * F.get("__p", F.lit(i))).alias(f"d{i}")
                             for i in range(len(targets))]).first()
        total = max((h or 0.0) * weight / w for h, w in zip(held, targets.values(), strict=True) if w)
    return model, members, fit_rates(members, targets, total, float(keep_all))


def copies(multipliers, least: float = 0.0) -> Column:
    """How often a document occurs in the mix: a whole number that equals its rate on average."""
    exact = rate(multipliers, least)
    whole = F.floor(exact)
    return (whole + (F.col("__chance") < exact - whole).cast("int")).cast("int")


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                  keep_all: bool = True) -> DataFrame:
    """The mixed corpus: every document as often as its rate says, all columns kept."""
    model, _, fitted = fit_mix(docs, labels, targets, keep_all)
    repeated = F.explode_outer(F.array_repeat(F.lit(1), copies(fitted.multipliers, float(keep_all)))).alias("__copy")
    return (profiles(docs).withColumn("__p", memberships(model)).select(*[F.col(f"`{c}`") for c in docs.columns], repeated)
            .filter(F.col("__copy").isNotNull()).drop("__copy"))


# Language shares of the mix: English leads, the others are lifted above their natural shares.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "es": 0.14, "fr": 0.18}


def language_labels(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """The language of the reviewed documents, those with a row in ``labels``: ``doc_id, domain``."""
    reviewed = read_table(spark, data_dir, "labels").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(reviewed, "doc_id", "left_semi").distinct()


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language memberships, rate and number of copies in the mix."""
    docs = read_table(spark, data_dir, "documents")
    _, members, fitted = fit_mix(docs, language_labels(spark, data_dir, docs), LANGUAGE_TARGETS)
    return members.select("doc_id", F.col("__tokens").alias("n_tokens"),
                          *[F.round(F.get("__p", F.lit(i)), 6).alias(f"p_{d}")
                            for i, d in enumerate(LANGUAGE_TARGETS)],
                          rate(fitted.multipliers).alias("rate"), copies(fitted.multipliers).alias("copies"))
