"""URL filter: allow and block rules first, then a logistic regression on character n-grams.

The regression learns from a small table of labelled URLs, so it also judges hosts nobody has
listed. Host and path n-grams are hashed apart: "bet" in a host says more than in a path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _features(host: str, path: str, buckets: int, sizes: Sequence[int] = (3, 4, 5)) -> list[int]:
    """Distinct buckets of the n-grams of host labels and path."""
    grams = set()
    for part, text in (("h", f".{host}."), ("p", path.lower())):
        data = text.encode("utf-8", "surrogatepass")
        for n in sizes:
            grams.update(part.encode() + data[i : i + n] for i in range(len(data) - n + 1))
    return sorted({crc32(g) % buckets for g in grams})


@dataclass(frozen=True)
class UrlModel:
    """One weight per n-gram bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, host: str, path: str) -> float:
        """Probability that a URL should be blocked."""
        found = _features(host, path, len(self.weights))
        margin = self.intercept + self.weights[found].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_urls(
    labelled: Sequence[tuple[str, str, bool]], buckets: int = 1 << 18, rounds: int = 500, penalty: float = 1e-3, step: float = 0.02,
    blocked_share: float = 0.2,
) -> UrlModel:
    """Fit on (host, path, blocked) rows by gradient descent.

    Both classes weigh the same, whatever the table's mix; ``blocked_share`` is the share of
    URLs to block that is expected where the model is used.
    """
    rows = [_features(host, path, buckets) for host, path, _ in labelled]
    y = np.array([blocked for *_, blocked in labelled], dtype=float)
    if not 0 < y.sum() < len(y):
        raise ValueError("labelled URLs must hold both allowed and blocked ones")
    size = np.array([len(r) for r in rows])
    used, term = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(y)), size)
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    weights, intercept = np.zeros(len(used)), 0.0
    velocity, drift = np.zeros(len(used)), 0.0
    for _ in range(rounds):
        margin = np.bincount(row, weights[term], len(y)) + intercept
        gap = (1 / (1 + np.exp(-margin)) - y) * balance
        velocity = 0.9 * velocity - step * (np.bincount(term, gap[row], len(used)) + penalty * weights)
        drift = 0.9 * drift - step * gap.sum()
        weights, intercept = weights + velocity, intercept + drift
    out = np.zeros(buckets)
    out[used] = weights
    return UrlModel(out, intercept + float(np.log(blocked_share / (1 - blocked_share))))


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = (), id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` per page.

    A rule's verdict stands; other URLs are blocked at a score of 0.5 or more. A URL that is
    NULL or has no ``://`` has an empty host and path.
    """
    url = F.col(url_column).cast("string")
    parsed = pages.select(F.col(id_column).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            scores = pa.array([model.score(h, p) for h, p in zip(hosts, paths)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["page_id", "host", "path", "score"])

    kind = parsed.schema["page_id"].dataType.simpleString()
    scored = parsed.mapInArrow(run, f"page_id {kind}, host string, path string, score double")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("_found", found).select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), by_model).alias("verdict"), "score",
    )
