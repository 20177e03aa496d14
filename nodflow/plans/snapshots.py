"""Tables made of folders that never change, listed by a snapshot file.

A root holds the data folders of its tables and, under ``_snapshots``, numbered
files that say which folders make up each table.  The file with the highest
number is live.  A load or a rebuild writes new folders first and then the next
snapshot file, so all tables named in it switch at once, a failed write changes
nothing, and a change to one partition leaves the files of the others alone.

A table may also name locations outside the root, which are read where they lie.
One writer at a time: a second one with the same number fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nodflow.plans.storage import file_system

SNAPSHOTS = "_snapshots"
#: Data folders that this process wrote; only these are ever removed.
_written: set[str] = set()


class Table(NamedTuple):
    """What a table is made of, and which parts of other tables its rows were computed from."""

    parts: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()


def _numbers(spark: SparkSession, root: str) -> list[str]:
    fs, folder = file_system(spark, f"{root}/{SNAPSHOTS}")
    if not fs.exists(folder):
        return []
    return sorted(n for s in fs.listStatus(folder) if (n := s.getPath().getName()).endswith(".json"))


def _read(spark: SparkSession, root: str, name: str) -> dict[str, Table]:
    fs, path = file_system(spark, f"{root}/{SNAPSHOTS}/{name}")
    stream = fs.open(path)
    try:
        tables = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return {t: Table(tuple(v["parts"]), tuple(v["sources"])) for t, v in tables.items()}


def live(spark: SparkSession, root: str) -> dict[str, Table]:
    """The tables as they are now; none if nothing was published."""
    names = _numbers(spark, root)
    return _read(spark, root, names[-1]) if names else {}


def publish(spark: SparkSession, root: str, changed: Mapping[str, Table]) -> None:
    """Make ``changed`` tables the live ones, together; the others stay as they are."""
    names = _numbers(spark, root)
    tables = (_read(spark, root, names[-1]) if names else {}) | dict(changed)
    target = f"{root}/{SNAPSHOTS}/{int(names[-1][:9]) + 1 if names else 1:09d}.json"
    fs, draft = file_system(spark, f"{target}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps({name: t._asdict() for name, t in tables.items()}).encode()))
    out.close()
    path = file_system(spark, target)[1]
    if fs.exists(path) or not fs.rename(draft, path):
        raise RuntimeError(f"another writer has changed the tables under {root}")


def write_parts(df: DataFrame, root: str, table: str, partition_by: str | None = None) -> tuple[str, ...]:
    """Write rows as new folders, one for each value of ``partition_by``, and return them; they are not live yet."""
    load = f"{table}/load={uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{root}/{load}")
    _written.add(f"{root}/{load}")
    if not partition_by:
        return (load,)
    fs, folder = file_system(spark := df.sparkSession, f"{root}/{load}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
    return tuple(f"{load}/{n}" for n in names if n.startswith(f"{partition_by}="))


def is_outside(part: str) -> bool:
    return part.startswith("/") or ":/" in part


def read_parts(spark: SparkSession, root: str, parts: Sequence[str], schema: str) -> DataFrame:
    """Rows of some parts of a table in the columns of ``schema`` (partition columns included), and their ``part``.

    ``part`` is as listed in the snapshot.
    """
    names = [f.name for f in spark.createDataFrame([], schema).schema]
    frames = [spark.createDataFrame([], f"{schema}, part string")]
    inside = [p for p in parts if not is_outside(p)]
    if inside:
        table = inside[0].split("/", 1)[0]
        stored = spark.read.schema(f"{schema}, load string").option("basePath", f"{root}/{table}").parquet(*(f"{root}/{p}" for p in inside))
        folder = f"regexp_extract(_metadata.file_path, '({table}/load=.*)/[^/]*$', 1)"
        frames.append(stored.selectExpr(*(f"`{n}`" for n in names), f"{folder} AS part"))
    for place in (p for p in parts if is_outside(p)):
        frames.append(spark.read.schema(schema).parquet(place).selectExpr(*(f"`{n}`" for n in names), f"'{place}' AS part"))
    return reduce(DataFrame.unionByName, frames[1:] or frames)


def versions(spark: SparkSession, root: str, table: str) -> dict[int, Table]:
    """The stored states of a table by number, from 1 in the order in which they were published."""
    snapshots = [_read(spark, root, name) for name in _numbers(spark, root)]
    states = list(dict.fromkeys(tables[table] for tables in snapshots if table in tables))
    return {n: t for n, t in enumerate(states, 1) if all(_exists(spark, root, p) for p in t.parts)}


def _exists(spark: SparkSession, root: str, part: str) -> bool:
    fs, folder = file_system(spark, part if is_outside(part) else f"{root}/{part}")
    return fs.exists(folder)


def prune(spark: SparkSession, root: str, tables: Iterable[str], keep: int = 2) -> int:
    """Delete the folders that only replaced states of ``tables`` use; returns how many.

    The newest ``keep`` states of each table stay, the live one in any case.  Only
    folders that this process wrote are removed: what earlier runs left behind is
    for the storage's own lifecycle rules.
    """
    of_tables = {t: versions(spark, root, t) for t in tables}
    kept = {p for t in live(spark, root).values() for p in t.parts}
    kept |= {p for states in of_tables.values() for n in sorted(states)[-keep:] if keep > 0 for p in states[n].parts}
    removed = 0
    for folder in sorted(_written):
        load = folder.removeprefix(f"{root}/")
        used = any(p == load or p.startswith(f"{load}/") for p in kept)
        known = any(p == load or p.startswith(f"{load}/") for states in of_tables.values() for t in states.values() for p in t.parts)
        if folder.startswith(f"{root}/") and known and not used:
            fs, path = file_system(spark, folder)
            removed += fs.delete(path, True)
            _written.discard(folder)
    return removed
