"""URL filter: host and path rules, and logistic regression on character n-grams for the rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import CODES, Spans, texts

#: (host, path, verdict). A rule holds for its host and all hosts below it, and for paths that begin with its path.
Rule = tuple[str, str, str]
GRAMS = (3, 4, 5)
WEIGHTS = 1 << 16
#: Labelled URLs to learn from, at most.
TRAINING_URLS = 5_000


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without ``://`` or for a null."""
    after = F.when(F.locate("://", url) > 0, F.substring_index(url, "://", 1)).otherwise(None)
    rest = F.coalesce(F.substring(url, F.length(after) + 4, F.length(url)), F.lit(""))
    before_query = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(before_query, "/", 1)
    return lower_ascii(host), F.substring(before_query, F.length(host) + 1, F.length(rest))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == own) | host.endswith(f".{own}")) & path.startswith(start),
            F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for own, start, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def features(url: np.ndarray) -> np.ndarray:
    """Table places of the distinct character n-grams of a host and path, with a mark at either end."""
    own = CODES[np.concatenate(([2], url, [3]))]
    spans = Spans(own)
    grams = [spans.windows(n) + np.uint64(n) for n in GRAMS if len(own) >= n]
    return np.unique((np.concatenate(grams) if grams else own) % np.uint64(WEIGHTS)).astype(np.int64)


def train(urls: list[bytes], blocked: list[bool], rounds: int = 30, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and bias of the logistic regression, by AdaGrad over the URLs in order.

    With one label only, or none, the bias alone decides: that label, or allow.
    """
    weights, slopes = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-3)
    if len(set(blocked)) < 2:
        return weights, 1.0 if blocked and blocked[0] else -1.0
    rows, bias = [features(np.frombuffer(u, np.uint8)) for u in urls], 0.0
    for _ in range(rounds):
        for own, label in zip(rows, blocked, strict=True):
            scale = len(own) ** -0.5
            error = 1 / (1 + np.exp(-np.clip(weights[own].sum() * scale + bias, -30, 30))) - label
            slope = error * scale + 1e-5 * weights[own]
            slopes[own] += slope**2
            weights[own] -= rate * slope / np.sqrt(slopes[own])
            bias -= 0.01 * error
    return weights, bias


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", limit: int = TRAINING_URLS) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by what the ruled URLs teach.

    The URLs that rules decide are the labelled table of the regression; of more
    than ``limit`` different ones, those with the smallest hashes are taken.
    Returns a row for each row of the input: its id, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict``. A null or malformed URL has an empty
    host and path, which the regression judges like any other.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    site = F.concat("host", "path")
    known = ruled.where("found is not null").select(site.alias("site"), "found.verdict").distinct()
    sample = known.orderBy(F.xxhash64("site"), "site").limit(limit).collect()
    weights, bias = train([x["site"].encode() for x in sample], [x["verdict"] == "block" for x in sample])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = []
            for url, verdict in zip(texts(batch.column("site")), batch.column("verdict").to_pylist(), strict=True):
                if verdict is None:
                    own = features(url)
                    verdict = "block" if weights[own].sum() * len(own) ** -0.5 + bias > 0 else "allow"
                verdicts.append(verdict)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "path", "rule")), pa.array(verdicts, pa.string())], names)

    names = ["id", "host", "path", "rule", "verdict"]
    kind = parts.schema["id"].dataType.simpleString()
    columns = ruled.select("id", "host", "path", "found.rule", "found.verdict", site.alias("site"))
    judged = columns.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_col)
