"""Sampling rates that bring a corpus to target weights of its domains.

No text belongs to one domain alone: a classifier learnt from labelled texts says
how likely each domain is.  The rates are fitted so that the expected tokens of
each domain meet their target, as far as the texts of the main domain can stay,
and are as near to 1 as that allows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import materialize
from panelkit.sources.tables import table_path

#: Domains and their shares of the tokens to train on.
TARGET_WEIGHTS = {"clean": 0.98, "poor": 0.015, "toxic": 0.005}
#: Most labelled texts that the classifier learns from: those with the lowest hash of their id.
MAX_TRAINING_ROWS = 20_000
#: A sign is of use only if so large a share of some domain's texts has it.
#: Rarer ones mostly show that some labelled texts are copies of each other.
#: As a text has only so many signs, this also bounds how many the classifier knows.
MIN_SHARE = 0.03
#: A sign speaks for a domain if its texts have it so many times as often as others.
MIN_LIFT = 4.0
#: A lift counts for what it is at least: so many standard errors (of its log) are taken off, so that chance does not speak on small tables.
CERTAINTY = 2.5
#: Characters at the beginning of a word that are a sign, as inflected words share them, and at its end, if they are no letters.
BEGINNING, ENDING = 5, 2
#: Once, twice and so many times or more are different signs: what chance puts into a text once, it seldom puts there again.
MOST_TIMES = 3
#: The expected tokens of a domain may miss what can be reached by this share of it.
MAX_ERROR = 0.01
MAX_STEPS = 40
#: Rates this near to 1 mean that a text stays.
TOLERANCE = 0.1


def domain(quality: Column, toxic: Column) -> Column:
    """Domain of a labelled text, null where a label is missing."""
    return F.when(toxic == 1, "toxic").when(quality == 0, "poor").when((quality == 1) & (toxic == 0), "clean")


def _with_signs(docs: DataFrame, *keep: str) -> DataFrame:
    """``n_tokens`` and ``signs`` of each text: how its words begin, marks at their ends, and how many pairs of words are new to it (in fifths)."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"\s+"), lambda w: w != "")
    size = F.size("words")
    pairs = F.zip_with("words", F.slice("words", F.lit(2), size), lambda a, b: F.xxhash64(a, b))
    new = F.floor(F.size(F.array_distinct(pairs)) * 5 / F.greatest(size, F.lit(1)))
    beginnings = F.transform("words", lambda w: F.substring(w, 1, BEGINNING))
    marks = F.filter(F.transform("words", lambda w: F.substring(w, -ENDING, ENDING)), lambda e: F.upper(e) == e)
    return docs.select(*keep, words.alias("words")).select(
        *keep, size.alias("n_tokens"), F.concat(beginnings, marks, F.array(F.concat(F.lit("new pairs "), new))).alias("signs"))


def _numbered(sign: Column, times: Column) -> Column:
    return F.concat_ws(" ", sign, F.least(times, F.lit(MOST_TIMES)))


def _known_signs(texts: DataFrame, known: list[str], *keep: str) -> DataFrame:
    """One row for each text, with those of its different ``signs`` that the classifier knows, each with its number of times."""
    names = sorted({k.rpartition(" ")[0] for k in known})
    own = texts.select(*keep, F.filter("signs", lambda s: s.isin(names)).alias("signs"))
    numbered = F.transform(F.array_distinct("signs"), lambda s: _numbered(s, F.size(F.filter("signs", lambda t: t == s))))
    return own.select(*keep, F.filter(numbered, lambda s: s.isin(known)).alias("signs"))


def learn_signs(docs: DataFrame, labels: DataFrame, domains: list[str], max_rows: int = MAX_TRAINING_ROWS) -> tuple[dict[str, list[float]], dict[str, Column], dict[str, Column]]:
    """The signs that speak for a domain, with how much for each (log); and the log share of
    each domain among all texts, and among those with none of these signs.

    ``labels`` has ``doc_id`` and ``domain``; other domains than those asked for are not learnt.
    Labels of texts that are not in ``docs`` do not count.
    """
    chosen = materialize(labels.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain").distinct()
                         .join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(max_rows))
    # At most max_rows ids and labels, so each task can hold them.
    texts = materialize(_with_signs(docs.join(F.broadcast(chosen), "doc_id"), "doc_id", "domain"))
    sizes = {r["domain"]: r["n"] for r in texts.groupBy("domain").agg(F.countDistinct("doc_id").alias("n")).collect()}
    count = {d: sizes.get(d, 0) for d in domains}
    total = sum(count.values())
    numbered = texts.select("doc_id", "domain", F.explode("signs").alias("sign")).groupBy("doc_id", "domain", "sign").agg(F.count("*").alias("times"))
    seen = numbered.select("domain", _numbered(F.col("sign"), F.col("times")).alias("sign")).groupBy("sign").agg(*(F.count_if(F.col("domain") == d).alias(d) for d in domains))
    everywhere = reduce(Column.__add__, (F.col(d) for d in domains))

    def weight(d: str) -> Column:
        own, other = F.col(d) + 0.5, everywhere - F.col(d) + 0.5
        lift = F.log(own / (count[d] + 1) / (other / (total - count[d] + 1)))
        least = lift - CERTAINTY * F.sqrt(1 / own + 1 / other)
        # Signs that lean only a little come in crowds, as those of a language do, and would add up to false certainty.
        return F.when((F.col(d) >= MIN_SHARE * count[d]) & (least >= math.log(MIN_LIFT)), least).otherwise(0.0)

    # A few hundred rows: see MIN_SHARE.
    best = seen.select("sign", *(weight(d).alias(d) for d in domains)).where(F.greatest(F.lit(0.0), *domains) > 0).collect()
    known = {r["sign"]: [r[d] for d in domains] for r in best}
    found = {r["domain"]: r["n"] for r in _known_signs(texts, list(known), "doc_id", "domain").where(F.size("signs") > 0)
             .groupBy("domain").agg(F.countDistinct("doc_id").alias("n")).collect()}
    without = {d: count[d] - found.get(d, 0) for d in domains}

    def shares(n: dict[str, int]) -> dict[str, Column]:
        return {d: F.lit(math.log((n[d] + 0.5) / (sum(n.values()) + 0.5 * len(n)))) for d in domains}

    return known, shares(count), shares(without)


def domain_shares(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the probability of each domain, in a column of its name.

    A text without signs that the classifier knows, an empty or a null one has
    each domain's share among the labelled texts without such signs.  Rows of one ``doc_id`` count
    as one text.
    """
    known, prior, without = learn_signs(docs, labels, domains)
    weights = F.map_from_arrays(F.lit(list(known)).cast("array<string>"), F.lit(list(known.values())).cast("array<array<double>>"))
    found = _known_signs(_with_signs(docs, "doc_id"), list(known), "doc_id", "n_tokens").select(
        "doc_id", "n_tokens", F.transform("signs", lambda s: weights[s]).alias("found"))

    def total(i: int) -> Column:
        return F.sum(F.aggregate("found", F.lit(0.0), lambda rest, w: rest + w[i]))

    sums = found.groupBy("doc_id").agg(F.max("n_tokens").alias("n_tokens"), *(
        F.when(F.sum(F.size("found")) > 0, prior[d] + total(i)).otherwise(without[d]).alias(d) for i, d in enumerate(domains)))
    top = F.greatest(*domains) if len(domains) > 1 else F.col(domains[0])
    whole = reduce(Column.__add__, (F.exp(F.col(d) - top) for d in domains))
    return sums.select("doc_id", "n_tokens", *((F.exp(F.col(d) - top) / whole).alias(d) for d in domains))


def nearest_totals(tokens: dict[str, dict[str, float]], weights: dict[str, float]) -> tuple[dict[str, float], dict[str, float]]:
    """The expected tokens of each domain that come nearest to ``weights`` with the main domain's
    texts kept, and a rate for the texts of each domain that gives them.

    ``tokens[e][d]`` are the tokens expected of domain ``d`` in the texts that most likely are of ``e``.
    What the main domain's texts hold of another one cannot go, so its target is never below that.
    """
    anchor = max(weights, key=weights.get)
    others = [d for d in weights if d != anchor]
    budget = sum(tokens[e][anchor] for e in weights) / weights[anchor]
    target = {d: max(weights[d] * budget, tokens[anchor][d], 1.0) for d in others}
    rate = dict.fromkeys(weights, 1.0)

    def total(d: str) -> float:
        return sum(rate[e] * tokens[e][d] for e in weights)

    # Least squares of the relative errors, one rate after the other; none falls below 0.
    for _ in range(1000):
        for e in others:
            slope = {d: tokens[e][d] / target[d] for d in others}
            if norm := sum(x * x for x in slope.values()):
                rate[e] = max(0.0, rate[e] + sum(slope[d] * (1 - total(d) / target[d]) for d in others) / norm)
    return {d: total(d) for d in weights}, rate


def fit_rates(shares: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``shares`` with ``rate``, how often each text should be used: 0 or more.

    Texts that most likely are of the domain with the largest weight stay as they
    are; the others are brought to their weight beside it, or as near as these
    texts allow.  The fit is a projected gradient descent from rates of 1: each
    step sums the expected tokens of each domain over all texts, then moves the
    rates against the domains' errors, until each total is within ``MAX_ERROR``.
    """
    domains = list(weights)
    anchor = max(weights, key=weights.get)
    others = [d for d in domains if d != anchor]
    top = F.greatest(*domains) if others else F.col(anchor)
    likeliest = reduce(lambda rest, d: F.when(F.col(d) == top, d).otherwise(rest), [*others, anchor], F.lit(anchor))

    def expected(rate: Column) -> list[Column]:
        return [F.coalesce(F.sum(F.col("n_tokens") * F.col(d) * rate), F.lit(0.0)).alias(d) for d in domains]

    tokens = {d: dict.fromkeys(domains, 0.0) for d in domains}
    tokens |= {r["likeliest"]: {d: r[d] for d in domains} for r in shares.groupBy(likeliest.alias("likeliest")).agg(*expected(F.lit(1.0))).collect()}
    goal, even = nearest_totals(tokens, weights)
    movable = {d: sum(tokens[e][d] for e in others) for d in others}
    push = dict.fromkeys(others, 0.0)
    for _ in range(MAX_STEPS):
        moved = F.greatest(F.lit(0.0), reduce(Column.__add__, (F.col(d) * push[d] for d in others), F.lit(1.0)))
        rate = F.when(likeliest == anchor, 1.0).otherwise(moved)
        now = shares.agg(*expected(rate)).first()
        if all(abs(now[d] - goal[d]) <= MAX_ERROR * goal[d] for d in others):
            return shares.withColumn("rate", rate)
        push = {d: push[d] - (now[d] - goal[d]) / max(movable[d], 1.0) for d in others}
    # One rate for all texts of a domain meets the totals too, only farther from 1.
    return shares.withColumn("rate", reduce(lambda rest, d: F.when(likeliest == d, even[d]).otherwise(rest), domains, F.lit(1.0)))


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = TARGET_WEIGHTS) -> DataFrame:
    """Domain probabilities and sampling rate of every text of ``docs`` (``doc_id``, ``text``)."""
    return fit_rates(materialize(domain_shares(docs, labels, list(weights))), weights)


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as many times as its rate says; a draw decides on the fraction.

    The draw depends on ``doc_id`` alone; rows without one stay.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) / float(1 << 20)
    times = F.when(F.abs(F.col("rate") - 1) <= TOLERANCE, 1).otherwise(F.ceil(F.col("rate") - draw).cast("int"))
    name = "times" + "_" * max(map(len, docs.columns))  # longer than any column of docs
    changed = rates.select("doc_id", times.alias(name)).where(F.col(name) != 1)
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce(name, F.lit(1))))
    return docs.join(changed, "doc_id", "left").select(*docs.columns, copies.alias(name)).drop(name)


def labelled_domains(spark: SparkSession, root: str) -> DataFrame:
    labels = spark.read.parquet(table_path(root, "labels"))
    return labels.select("doc_id", domain(F.col("quality"), F.col("toxic")).alias("domain"))


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Domain probabilities and sampling rate of every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return mixing_rates(docs, labelled_domains(spark, root))
