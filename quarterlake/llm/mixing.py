"""Mix documents to target weights of domains they belong to in part.

A classifier trained on labelled rows gives each document a probability for every
domain. Documents then get rates, how often each is to be used, such that the
expected tokens of every domain meet their target while rates stay close to 1.
No document is used more often than a given limit, so rare domains may fall short.
The rates follow from one price for each domain. Prices are found by gradient steps,
scaled so that rare domains move as fast as large ones; each step is one aggregation
in Spark.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored

PAIRS = 2048  # features: hashed pairs of neighbouring bytes
UNLABELLED = "unlabelled"  # the only domain where no row has a label
LEAST = 1e-9  # added to the domain matrix, so that it can be inverted when a domain has no tokens


def _features(text: str) -> np.ndarray:
    """How often each hashed pair of neighbouring bytes occurs, at length one."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8).astype(np.int32)
    counts = np.bincount((data[:-1] * 259 + data[1:]) % PAIRS, minlength=PAIRS).astype(np.float32)
    return counts / max(1.0, float(np.linalg.norm(counts)))


@dataclass(frozen=True)
class DomainModel:
    """Domains in alphabetical order, with weights for the features of each and an offset."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: list[str]) -> np.ndarray:
        x = np.stack([np.append(_features(t), np.float32(1)) for t in texts]) @ self.weights
        p = np.exp(x - x.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_features(t).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["domain", "features"])


def train_domains(labelled: DataFrame, sample: int = 3000, rounds: int = 300) -> DomainModel:
    """Softmax regression on ``labelled(doc_id, text, domain)``, on at most ``sample`` rows by a hash of their id.

    Without a labelled row, all texts belong to the one domain ``UNLABELLED``.
    """
    ids = labelled.where("domain is not null and text is not null").select("doc_id", "domain") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample)
    rows = labelled.join(F.broadcast(ids), ["doc_id", "domain"], "left_semi").where("text is not null") \
        .select("domain", "text").mapInArrow(_labelled_features, "domain string, features binary").toPandas()
    domains = tuple(sorted(set(rows["domain"])))
    if not domains:
        return DomainModel((UNLABELLED,), np.zeros((PAIRS + 1, 1), np.float32))
    x = np.stack([np.append(np.frombuffer(f, np.float32), np.float32(1)) for f in rows["features"]])
    y = (rows["domain"].to_numpy()[:, None] == np.array(domains, object)).astype(np.float32)
    w = last = np.zeros((PAIRS + 1, len(domains)), np.float32)
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - last)
        p = np.exp((s := x @ ahead) - s.max(1, keepdims=True))
        last, w = w, ahead - x.T @ (p / p.sum(1, keepdims=True) - y) / len(x) - 1e-5 * ahead
    return DomainModel(domains, w)


def _posteriors(model: DomainModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = [t or "" for t in some.column(1).to_pylist()]
                hundredths = np.rint(100 * model.posteriors(texts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([len(t.split()) for t in texts], pa.int64()),
                     pa.array(list(hundredths), pa.list_(pa.int32()))], names=["doc_id", "tokens", "hundredths"])

    return run


def _rate(prices: np.ndarray, most: float) -> Column:
    """A document's rate: 1 less the prices of its domains, between 0 and ``most``."""
    cost = F.aggregate(F.zip_with("hundredths", F.array(*map(F.lit, prices.tolist())), lambda p, s: p * s / 100),
                       F.lit(0.0), lambda a, b: a + b)
    return F.least(F.lit(float(most)), F.greatest(F.lit(0.0), 1 - cost))


def shares_in_reach(own: np.ndarray, wanted: np.ndarray, most: float) -> np.ndarray:
    """``wanted`` with no share above nine tenths of ``most`` times the own one; the others take what is left over."""
    limits = np.maximum(own, 0.9 * most * own)
    shares = np.minimum(wanted, limits)
    for _ in own:
        open_ = shares < limits
        weights = np.where(open_, wanted if wanted[open_].any() else own, 0)
        if (left := 1 - shares.sum()) <= 1e-12 or not weights.any():
            break
        shares = np.minimum(limits, shares + left * weights / weights.sum())
    return shares


def _prices(alike: DataFrame, domains: tuple[str, ...], targets: dict[str, float], most: float, close: float,
            rounds: int) -> np.ndarray:
    """The price of each domain with which rates come closest to the targets."""
    n = range(len(domains))
    parts = [F.col("hundredths")[d] / 100 for d in n]
    sums = alike.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * parts[a] * parts[b]) for a in n for b in n],
                     *[F.sum(F.col("tokens") * parts[d]) for d in n]).first()
    total = float(sums[0] or 0)
    prices = best = np.zeros(len(n))
    if not total:
        return prices
    own = have = np.array(sums[1 + len(n) ** 2:], float) / total
    wanted = np.array([targets.get(d, own[k]) for k, d in enumerate(domains)], float)
    wanted = wanted / wanted.sum() if wanted.sum() > 0 else own
    aims = shares_in_reach(own, wanted, most)
    scale = np.linalg.inv(np.array(sums[1:1 + len(n) ** 2], float).reshape(len(n), -1) / total + LEAST * np.eye(len(n)))
    least, reached, waited = np.inf, own, 0
    for _ in range(rounds):
        gap = (np.abs(have - aims) / np.maximum(np.maximum(aims, own), LEAST)).max()
        waited = 0 if gap < 0.99 * least else waited + 1
        if gap < least:
            least, reached, best = gap, have, prices
        if gap <= close or waited > 20:
            break
        prices = prices + scale @ (have - aims)
        used = alike.withColumn("used", F.col("tokens") * _rate(prices, most))
        have = np.array(used.agg(*[F.sum(F.col("used") * parts[d]) for d in n]).first(), float) / total
    for domain, share, target in zip(domains, reached, wanted):
        if abs(share - target) > close * max(share, target):
            logging.getLogger(__name__).warning("%s reaches %.4f of all tokens instead of %.4f", domain, share, target)
    return best


def mix_to_targets(docs: DataFrame, model: DomainModel, targets: dict[str, float], most: float = 16,
                   close: float = 0.004, rounds: int = 200) -> DataFrame:
    """Rates for ``docs(doc_id, text)`` with which the expected tokens of each domain meet ``targets``.

    ``targets`` are shares of all tokens (words between white space); a domain not named keeps its own, and all are
    scaled to sum to 1. Returns ``doc_id``, ``tokens``, ``domains`` (the probability of each), ``rate`` and
    ``copies``: the rate rounded up or down by a hash of the id, up as often as its fraction says.

    No document is used more than ``most`` times. A domain too rare for its target gets as near as that allows, and
    the others share what it leaves; a warning is logged for each target missed, and ``domain_shares`` lists them.

    Probabilities are used in hundredths, so documents alike in all domains are one row while rates are sought.
    The search ends when no share is off its aim by more than the part ``close`` of it, after ``rounds`` steps, or
    when steps no longer help. Null and empty texts have no tokens and rates like any other. Rows are treated one by
    one. An empty table gives no rows; a model learned without labels gives every document the rate 1.
    """
    found = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(_posteriors(model), "doc_id long, tokens long, hundredths array<int>"))
    alike = stored(found.groupBy("hundredths").agg(F.sum("tokens").alias("tokens")))
    prices = _prices(alike, model.domains, targets, most, close, rounds)
    rates = stored(alike.select("hundredths", _rate(prices, most).alias("rate")))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    names = F.array(*map(F.lit, model.domains))
    return found.join(rates, "hundredths").select(
        "doc_id", "tokens", F.map_from_arrays(names, F.transform("hundredths", lambda p: p / 100)).alias("domains"),
        "rate", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"))


def domain_shares(mixed: DataFrame, targets: dict[str, float]) -> DataFrame:
    """For each domain of a result of ``mix_to_targets``: its share of all tokens before and after, and its target.

    A share without tokens, and the target of a domain that has none, is null.
    """
    each = mixed.select("tokens", "rate", F.explode("domains").alias("domain", "part")).groupBy("domain").agg(
        F.sum(F.col("tokens") * F.col("part")).alias("own"),
        F.sum(F.col("tokens") * F.col("part") * F.col("rate")).alias("used"))
    totals = each.agg(F.sum("own").alias("all_own"), F.sum("used").alias("all_used"))
    wanted = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]) if targets else F.lit(None)
    target = F.try_element_at(wanted, "domain") if targets else F.lit(None).cast("double")
    return each.crossJoin(F.broadcast(totals)).select(
        "domain", F.try_divide("own", "all_own").alias("own_share"), F.try_divide("used", "all_used").alias("share"),
        target.alias("target"))
