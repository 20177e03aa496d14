"""Quality rules for documents, judged together with the host that they come from.

Each document is measured (words, symbols, repeated lines and phrases) and
held against fixed rules.  Failures are then counted by host.  A host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
the hosts themselves, so that a host with few documents is not condemned for
one bad page.  Documents of a host that mostly publishes junk are rejected
with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from nodflow.llm.text import IS_SPACE, RAW_BYTES, annotate, mix, per_text, quoted, span_hashes, text_slices, words_of
from nodflow.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
#: A host is rejected when its shrunk failure rate is above this.
HOST_LIMIT = 0.5


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it equal an earlier one; does it equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = other[order[:-1][same]] = True
    return earlier, other


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five MEASURES of each text in ``data``."""
    n = len(offsets) - 1
    starts, ends, of = words_of(data, offsets)
    inside = ~IS_SPACE[data]
    word_chars = per_text(inside & ((data & 0xC0) != 0x80), offsets)

    filled = offsets[:-1] < offsets[1:]
    cuts = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1][filled], cuts + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(data) else line_ends
    running = np.concatenate([[0], np.cumsum(inside)])
    worded = running[line_ends] > running[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_of = np.searchsorted(offsets, line_starts, side="right") - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    lines = span_hashes(data, line_starts, line_ends, RAW_BYTES) + salt[line_of]
    dup_lines = np.bincount(line_of[_seen_before(lines)[0]], minlength=n)

    words = span_hashes(data, starts, ends, RAW_BYTES)
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = of[2:] == of[:-2]
        windows = mix(mix(words[:-2] + salt[of[:-2]]) + words[1:-1]) + words[2:]
        at = np.flatnonzero(whole)
        at = at[_seen_before(windows[at])[1]]
        for k in range(3):
            covered[at + k] = True
    return [
        np.bincount(of, minlength=n), word_chars, per_text(_SYMBOL[data], offsets), dup_lines,
        np.bincount(of[covered], minlength=n),
    ]


def _measurer():
    def run(texts: pa.Array) -> list[pa.Array]:
        parts = [measure(data, offsets) for _, _, data, offsets in text_slices(texts)]
        return [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k in range(len(MEASURES))]

    return run


def base_failed() -> Column:
    """Too short, or more than half of the words stand in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def junk() -> Column:
    """Mostly symbols, mostly repeated lines, or words of unnatural length."""
    words = F.col("n_words")
    return (
        (F.col("n_symbols") > 0.5 * words)
        | (F.col("n_dup_lines") * 10 > words)
        | (F.col("word_chars") < 2 * words)
        | (F.col("word_chars") > 20 * words)
    )


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Each host's number of documents, failures, and failure rate shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all documents.  Its weight comes
    from how much more the hosts' rates differ than chance alone explains
    (method of moments); with no such excess every host gets the common rate.
    One row comes back per host, NULL included.
    """
    hosts = judged.groupBy(F.col(quoted(host)).alias("host")).agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    n, k = F.col("documents"), F.col("failures")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(k).alias("k"), F.sum(n * n / F.lit(1.0)).alias("nn"), F.count("*").alias("hosts"))
    mean = F.when(F.col("n") > 0, F.col("k") / F.col("n")).otherwise(0.0)
    total = total.select("n", "nn", "hosts", mean.alias("mean"))
    spread = hosts.crossJoin(F.broadcast(total)).groupBy("mean", "n", "nn", "hosts").agg(F.sum(n * F.pow(k / n - F.col("mean"), 2)).alias("squares"))
    chance = F.col("mean") * (1 - F.col("mean"))
    # E[squares] = (hosts - 1) * chance + (n - nn/n - hosts + 1) * chance * rho, rho = 1 / (weight + 1)
    rho = F.try_divide(F.col("squares") - (F.col("hosts") - 1) * chance, (F.col("n") - F.col("nn") / F.col("n") - F.col("hosts") + 1) * chance)
    rho = F.least(F.greatest(F.coalesce(rho, F.lit(0.0)), F.lit(1e-6)), F.lit(0.999))
    prior = spread.select(F.col("mean"), (1 / rho - 1).alias("weight"))
    rate = (k + F.col("mean") * F.col("weight")) / (n + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select("host", n, k, rate.alias("host_rate"))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", kept: list[str] | None = None) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns columns ``kept`` (all by default) with the MEASURES, ``base_failed``,
    ``host_rate`` and ``kept``.  A NULL or empty text has no words and
    fails.  A NULL host counts as one host.  Repeated rows are judged each on
    its own.  Input columns named like a result are replaced.
    """
    kept = [c for c in (docs.columns if kept is None else kept) if c.lower() not in ("base_failed", "host_rate", "kept")]
    held = docs.select("*", F.col(quoted(host)).alias("_host"))
    measured = annotate(held, text, [*kept, "_host"], dict.fromkeys(MEASURES, LongType()), _measurer)
    judged = measured.withColumns({"base_failed": base_failed(), "_failed": base_failed() | junk()})
    narrow = annotate(held, text, ["_host"], dict.fromkeys(MEASURES, LongType()), _measurer).select("_host", (base_failed() | junk()).alias("_failed"))
    rates = host_rates(narrow, "_host", "_failed").select(F.col("host").alias("_of"), "host_rate")
    out = judged.join(rates, F.col("_host").eqNullSafe(F.col("_of")), "left")
    verdict = ~F.col("_failed") & (F.col("host_rate") <= HOST_LIMIT)
    return out.select(*map(quoted, [c for c in measured.columns if c != "_host"]), "base_failed", "host_rate", verdict.alias("kept"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, kept=["doc_id"])
