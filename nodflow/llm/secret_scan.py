"""Find credentials in text, and mask them.

One automaton made from all rules reads each text once and tells which rules
have a match in it.  Only the few texts with one are looked at again, with the
regular expressions of those rules, for the exact spans.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from nodflow.llm.automaton import Automaton
from nodflow.llm.text import annotate, quoted, text_slices
from nodflow.sources.tables import read_table


class Rule(NamedTuple):
    """``match`` finds candidates; the last group (else the match) needs ``least`` characters.

    ``sign`` is a pattern for the automaton with a match in every text that
    holds a span of the rule.  Long counts in several signs multiply the states.
    """

    kind: str
    match: str
    least: int
    sign: str


def _any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(_any_case(w) for w in ("password", "passwd", "secret", "token", "api_?key"))
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGN = rf"({_NAMES})[\"']?\x20*[:=]\x20*[\"']?"

# A private key goes on from its header to the END line, over base64 and whatever quotes or comments its lines; without
# an END line, to the end of the base64 lines.  The runs are possessive, so that each character is read a few times at most.
_KEY_HEADER = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
_BETWEEN = r"(?:[\s\"'`,;*#>|]|\\[nrt]|\+\s|//\s)"
_KEY_FIELDS = rf"(?:{_BETWEEN}*+(?:Proc-Type|DEK-Info|Comment):(?:(?!\\[nr])[^\r\n])*+)*+"
_KEY_LINES = rf"(?:{_BETWEEN}++[A-Za-z0-9+/]{{16,}}+=*+)++(?:{_BETWEEN}{{0,9}}?(?:\n|\\n){_BETWEEN}{{0,9}}+[A-Za-z0-9+/]++=*+(?=[\"',;\\\s]{{0,9}}?(?:\n|\\n|\Z)))?"
_KEY = rf"{_KEY_HEADER}(?:{_KEY_FIELDS}(?:[A-Za-z0-9+/=\s\\\"'`,;*#>|]*+-----END [A-Z ]*PRIVATE KEY-----|{_KEY_LINES}))?"

RULES = (
    Rule("assign", rf"{_ASSIGN}({_VALUE}+)", 8, rf"{_ASSIGN}{_VALUE}{{8}}"),
    Rule("access", "AKIA[A-Z0-9]+", 16, "AKIA[A-Z0-9]"),
    Rule("hex", "[0-9a-f]+", 32, "[0-9a-f]{32}"),
    Rule("private_key", _KEY, 0, _KEY_HEADER),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]+", 40, "gh[opsur]_"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20, "xox[abprs]-"),
)

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


@lru_cache(maxsize=4)
def automaton_of(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([r.sign for r in rules])


def exact_spans(text: str, rules: list[Rule]) -> list[dict]:
    """Leftmost matches of each rule that do not overlap, without those too short; by start, then rule."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.match, text):
            if len(m[m.re.groups]) >= rule.least:
                found.append((m.start(), order, {"kind": rule.kind, "start": m.start(), "end": m.end()}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, kept: list[str] | None = None) -> DataFrame:
    """Columns ``kept`` (all by default) and ``secrets``: kind, start and end (exclusive) in code points.

    NULL and empty texts have none.  Spans of different kinds may overlap.
    Rows are independent; an input column ``secrets`` is replaced.
    """

    def start():
        automaton = automaton_of(rules)

        def run(texts: pa.Array) -> list[pa.Array]:
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, _, data, offsets in text_slices(texts):
                of, bits = automaton.scan(data, offsets)
                for i in np.unique(of):
                    mask = int(np.bitwise_or.reduce(bits[of == i]))
                    spans[first + i] = exact_spans(texts[int(first + i)].as_py(), [r for k, r in enumerate(rules) if mask >> k & 1])
            return [pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

        return run

    return annotate(docs, text, docs.columns if kept is None else kept, {"secrets": SPANS}, start)


def mask_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every found span of the text by ``[secret]``; spans that overlap or touch become one."""
    found = find_secrets(docs, text, rules)
    body, spans = F.col(quoted(text)), F.col("secrets")

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] > state["at"]
        between = F.substring(body, state["at"] + 1, span["start"] - state["at"])
        out = F.when(apart | (state["at"] == 0), F.concat(state["out"], between, F.lit("[secret]"))).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    empty = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate(spans, empty, step, lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    new = F.when(F.size(spans) > 0, masked).otherwise(body)
    return found.withColumn(text, new).select(*map(quoted, [c for c in docs.columns if c.lower() != "secrets"]))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each common kind in every document, a digest of these, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"), kept=["doc_id"])
    common = [r.kind for r in RULES[:3]]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in common),
        F.sha2(listed(of(*common)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
