"""Document rates that bring a corpus to target shares of domains, when documents belong to domains only partly.

A naive Bayes classifier learns domains from a labelled table and gives every
document a posterior. Projected gradient steps then fit rates, 0 or more, so
that the expected tokens of each domain reach their target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.plans.storage import materialize

BINS = 12


def _words(text: Column) -> Column:
    return F.split(text, " ")


def with_traits(docs: DataFrame, markers: Mapping[str, Sequence[str]], *others: str) -> DataFrame:
    """``doc_id``, the ``others``, ``tokens`` and ``traits``: bins from 0 to 11 of what tells domains apart.

    They are the share of different words, the mean word length, the length,
    and the number of each domain's ``markers`` used. Words are what stands
    between spaces, punctuation and line breaks included; ``tokens`` counts them.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", *others, F.length(text).alias("chars"), _words(text).alias("words"))
    counted = words.select("doc_id", *others, "chars", F.size("words").alias("tokens"), F.array_distinct("words").alias("kinds"))
    n = F.col("tokens")
    traits = [F.size("kinds") * (BINS - 1) / n, F.col("chars") / n, F.log2(n + F.lit(1)) * 0.75]
    traits += [F.size(F.array_intersect("kinds", F.array(*map(F.lit, words)))) if words else F.lit(0) for _, words in sorted(markers.items())]
    binned = [F.least(F.floor(trait), F.lit(BINS - 1)).cast("int") for trait in traits]
    return counted.select("doc_id", *others, F.when(F.col("chars") > 0, n).otherwise(0).alias("tokens"), F.array(*binned).alias("traits"))


def learn_markers(sample: DataFrame, domains: Sequence[str], most: int = 40) -> dict[str, list[str]]:
    """For each domain up to ``most`` words that stand in its documents much more often than in others."""
    words = sample.select("domain", F.explode(F.array_distinct(_words(F.coalesce("text", F.lit(""))))).alias("word"))
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    used = materialize(words.groupBy("word").pivot("domain", list(domains)).count().na.fill(0), "words")
    found = {}
    for domain in domains:
        inside = F.col(f"`{domain}`") / max(1, sizes.get(domain, 0))
        outside = sum((F.col(f"`{d}`") for d in domains if d != domain), F.lit(0)) / max(1, sum(n for d, n in sizes.items() if d != domain))
        usual = used.where((inside >= 0.02) & (inside > 8 * outside)).orderBy(F.desc(inside - outside), "word")
        found[domain] = [r["word"] for r in usual.limit(most).collect()]
    return found


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: Sequence[str], most: int = 3000) -> DataFrame:
    """``doc_id``, ``tokens`` and ``posterior``, the probability of each of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain``. The classifier learns from up
    to ``most`` labelled documents, the same ones each time; a domain without
    any keeps a small probability.
    """
    chosen = labelled.where(F.col("domain").isin(list(domains))).select("doc_id", "domain").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    markers = learn_markers(sample, domains)
    bins = with_traits(sample, markers, "domain").select("domain", F.posexplode("traits").alias("trait", "bin"))
    counts = np.full((3 + len(domains), BINS, len(domains)), 0.5)
    for r in bins.groupBy("domain", "trait", "bin").count().collect():
        counts[r["trait"], r["bin"], domains.index(r["domain"])] += r["count"]
    logs = np.log(counts / counts.sum(axis=1, keepdims=True))
    prior = np.log(counts[0].sum(axis=0) / counts[0].sum())
    numbers = lambda values: F.array(*[F.lit(float(v)) for v in values])
    scores = [
        F.lit(float(prior[d])) + sum(F.get(numbers(logs[t, :, d]), F.get("traits", F.lit(t))) for t in range(len(logs)))
        for d in range(len(domains))
    ]
    scored = with_traits(docs, markers).select("doc_id", "tokens", F.array(*scores).alias("scores"))
    odds = scored.select("doc_id", "tokens", *[F.exp(F.get("scores", F.lit(d)) - F.array_max("scores")).alias(f"odds{d}") for d in range(len(domains))])
    total = sum(F.col(f"odds{d}") for d in range(len(domains)))
    return odds.select("doc_id", "tokens", F.array(*[F.col(f"odds{d}") / total for d in range(len(domains))]).alias("posterior"))


def fit_rates(profiles: DataFrame, weights: Sequence[float], whole: int, rounds: int = 20, tolerance: float = 1e-4) -> DataFrame:
    """``profiles`` with ``rate``: how often to take each document so that domains reach their ``weights``.

    The total is set so that domain number ``whole`` keeps its tokens. Least
    squares over the domain totals are solved by projected gradient steps from
    a rate of 1. A step lowers each rate by the posterior times one number per
    domain and stops at 0, so after any number of steps a document's rate
    follows from its posterior and those numbers; each step is one aggregation.
    Steps are scaled by how the domains overlap in documents that still move.
    """
    n, steps = len(weights), []
    p = [F.get("posterior", F.lit(d)) for d in range(n)]

    def rate() -> Column:
        if not steps:
            return F.lit(1.0)
        past = F.array(*[F.array(*[F.lit(float(v)) for v in step]) for step in steps])
        return F.aggregate(past, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - sum(x * F.get(step, F.lit(d)) for d, x in enumerate(p))))

    target = None
    for _ in range(rounds):
        taken = profiles.withColumn("rate", rate())
        n_tokens, moves = F.col("tokens"), (F.col("rate") > 0).cast("int")
        sums = taken.agg(*[F.sum(n_tokens * x * F.col("rate")) for x in p], *[F.sum(n_tokens * x * y * moves) for x in p for y in p]).first()
        now, gram = np.array([v or 0.0 for v in sums[:n]]), np.array([v or 0.0 for v in sums[n:]]).reshape(n, n)
        target = now[whole] * np.array(weights) / weights[whole] if target is None else target
        if np.abs(now - target).max() <= tolerance * target.sum():
            break
        steps.append(np.linalg.pinv(gram) @ (now - target))
    return profiles.withColumn("rate", rate())


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], whole: str) -> DataFrame:
    """``doc_id``, ``tokens``, ``posterior``, ``rate`` and ``copies`` for each document.

    ``weights`` gives each domain's share of the tokens; ``whole`` is the one
    whose tokens stay as they are. ``copies`` rounds the rate up or down by a
    hash of ``doc_id``, so that the copies' mean is the rate. Null and empty
    texts have no tokens but a rate like others. Without labels for a domain,
    or for an empty table, the rates come as near as they can. Other columns
    are ignored.
    """
    domains = list(weights)
    profiles = materialize(domain_posteriors(docs, labelled, domains), "posteriors")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return fit_rates(profiles, [weights[d] for d in domains], domains.index(whole)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed_documents(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], whole: str) -> DataFrame:
    """``docs`` with each row as often as ``mix`` says. Rows that share a ``doc_id`` are all taken as often as the most wanted one."""
    copies = mix(docs, labelled, weights, whole).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
    return docs.join(taken, "doc_id")
