"""Tables of partial rows that readers merge, kept safe against replays.

Each write lands in its own ``load=<tag>`` folder with dynamic partition
overwrite, so writing the same tag again (a replayed micro-batch, a repeated
backfill) replaces its rows instead of adding them. Compaction and rebuilds
write a new load that readers ignore until a small commit file names it and the
loads it supersedes; so they see the old rows or the new ones, never both.
Superseded folders stay until the next such commit, for readers still on them.

The same file remembers every load whose rows are counted, so that a load which
comes again later stays out. Batches of a stream are remembered as ranges of numbers,
which keeps the file small however long the stream runs.
"""

from __future__ import annotations

import contextlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.session import work_root
from clickspark.sources import files

COMMITS = "_superseded"
FENCE = "_fence"
PENDING = "_pending"
#: Loads that stay hidden until a commit names them.
MERGED = "merged-"
_NUMBERED = re.compile(r"(.*-)(\d{10})")


def as_ranges(tags: set[str]) -> list[str | list]:
    """Tags in brief: numbered ones as ``[prefix, first, last]`` for each run of numbers."""
    brief: list[str | list] = []
    for tag in sorted(tags):
        match = _NUMBERED.fullmatch(tag)
        if not match:
            brief.append(tag)
        elif brief and isinstance(brief[-1], list) and brief[-1][0] == match[1] and brief[-1][2] == int(match[2]) - 1:
            brief[-1][2] += 1
        else:
            brief.append([match[1], int(match[2]), int(match[2])])
    return brief


def from_ranges(brief: list[str | list]) -> set[str]:
    """The tags that :func:`as_ranges` wrote down."""
    return {t for part in brief for t in ([part] if isinstance(part, str) else [f"{part[0]}{n:010d}" for n in range(part[1], part[2] + 1)])}


class PartialTable:
    """A folder of partial rows, merged at read time by ``merge``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge

    def create(self) -> "PartialTable":
        if not files.is_managed(self.spark, self.path):
            files.mkdirs(self.spark, f"{self.path}/{COMMITS}")
            files.write_text(self.spark, f"{self.path}/{files.MARKER}", "partial table\n")
        return self

    def loads(self) -> list[str]:
        """Tags of the load folders present."""
        return [d[5:] for d in files.list_dirs(self.spark, self.path) if d.startswith("load=")]

    def commits(self) -> list[dict]:
        """What the commit files say. One that a newer file has replaced while they were read is read anew."""
        while True:
            texts = [files.read_text(self.spark, f"{self.path}/{COMMITS}/{name}") for name in self._commit_files()]
            if None not in texts:
                return [json.loads(t) for t in texts]

    def superseded(self) -> set[str]:
        """Loads whose rows other loads hold by now."""
        return {load for commit in self.commits() for load in from_ranges(commit["counted"])}

    def live(self) -> list[str]:
        """Loads that readers see: neither superseded nor waiting for their commit."""
        commits = self.commits()  # before the folders, which outlive the commit that retires them
        gone = {load for c in commits for load in from_ranges(c["counted"])}
        shown = {load for c in commits for load in c["shown"]}
        return [t for t in self.loads() if t not in gone and (not t.startswith(MERGED) or t in shown)]

    def _commit_files(self) -> list[str]:
        return files.list_files(self.spark, f"{self.path}/{COMMITS}")

    def covered(self) -> set[str]:
        """Every arrival whose rows the table holds, directly or through a compaction, rebuild or backfill."""
        return self.superseded() | set(self.live())

    @contextlib.contextmanager
    def arriving(self, load: str):
        """Announce a load before its events reach any table, and withdraw the notice once it is written here.

        A rebuild or backfill meanwhile leaves these events to their load. After a failure the
        notice stays until the load is repeated.
        """
        files.write_text(self.spark, f"{self.path}/{PENDING}/{load}", "")
        if self.is_fenced():
            raise RuntimeError(f"{self.path} is fenced; {load} will replay after a restart")
        yield
        files.remove_managed(self.spark, self.path, f"{PENDING}/{load}")

    def pending(self) -> set[str]:
        """Loads that have been announced but not written yet."""
        return set(files.list_files(self.spark, f"{self.path}/{PENDING}"))

    def write(self, rows: DataFrame, load: str) -> None:
        (rows.select(*self.schema.fieldNames()).withColumn("load", F.lit(load))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load").parquet(self.path))

    def write_unfenced(self, rows: DataFrame, load: str) -> None:
        """Write a load, but take it back and fail if a rebuild has begun meanwhile, which may not have seen it."""
        self.write(rows, load)
        if self.is_fenced():
            files.remove_managed(self.spark, self.path, f"load={load}")
            raise RuntimeError(f"{self.path} is fenced; {load} will replay after a restart")

    def partial_rows(self, loads: list[str] | None = None) -> DataFrame:
        """Partial rows of the live loads, or of those given (others are pruned by folder)."""
        schema = T.StructType(self.schema.fields + [T.StructField("load", T.StringType())])
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        rows = rows.where(F.col("load").isin(self.live() if loads is None else loads))
        return rows.select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        return self.merge(self.partial_rows())

    def replace(self, rows: DataFrame, name: str, supersede: list[str], counted: set[str] = frozenset()) -> str:
        """Write ``rows`` as a new load, then switch from ``supersede`` to it with one commit file.

        ``counted`` names other arrivals whose rows are in ``rows``. The new commit file
        carries on what earlier ones say, so these can go once it exists. A step that
        fails before the commit changes nothing for readers.
        """
        tag = f"{MERGED}{name}"
        self.write(rows, tag)
        earlier, commits = self._commit_files(), self.commits()
        present = set(self.loads())
        retired = {load for c in commits for load in from_ranges(c["counted"])}
        shown = {load for c in commits for load in c["shown"]} - set(supersede) | {tag}
        merged = {load for load in retired | set(supersede) if load.startswith(MERGED)} & present
        arrived = {load for load in retired | set(supersede) | set(counted) if not load.startswith(MERGED)}
        commit = json.dumps({"shown": sorted(shown & present), "counted": as_ranges(arrived | merged)})
        files.write_text(self.spark, f"{self.path}/{COMMITS}/{uuid.uuid4().hex[:12]}.json", commit)
        for old in earlier:
            files.remove_managed(self.spark, self.path, f"{COMMITS}/{old}")
        unfinished = {load for load in present if load.startswith(MERGED)} - shown - set(supersede)
        for old in retired & present | unfinished:
            files.remove_managed(self.spark, self.path, f"load={old}")
        return tag

    def purge(self) -> None:
        """Delete the files of all loads that no reader sees, also for queries that began before."""
        live = set(self.live())
        for load in set(self.loads()) - live:
            files.remove_managed(self.spark, self.path, f"load={load}")

    @contextlib.contextmanager
    def fenced(self, holder: str):
        """Keep writers out while the body runs (a rebuild, for instance).

        Writers check ``is_fenced`` before each write and fail instead of
        writing; a stream that fails this way has not committed its batch and
        replays it after a restart from its checkpoint.
        """
        marker = f"{self.path}/{FENCE}"
        if files.exists(self.spark, marker):
            raise RuntimeError(f"{self.path} is already fenced by {files.read_text(self.spark, marker)}")
        files.write_text(self.spark, marker, holder)
        try:
            yield self
        finally:
            files.remove_managed(self.spark, self.path, FENCE)

    def is_fenced(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{FENCE}")

    def compact(self, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str:
        """Merge all live partial rows into one row per key, totals unchanged, and leave out what ``keep`` drops."""
        live = self.live()  # what arrives from here on is neither merged nor retired
        work_root(self.spark)
        # Cut the lineage so the new load is not written from a plan that reads the table.
        merged = keep(self.merge(self.partial_rows(live))).checkpoint(eager=True)
        return self.replace(merged, f"compact-{uuid.uuid4().hex[:12]}", live)
