"""The month-partitioned event table and its upkeep.

Layout: ``<table>/ym=<yyyymm>/load=<tag>/part-*.parquet``. ``ym`` is the
partition key readers prune on. ``load`` names the write that produced the
files (a bulk load, or one micro-batch of a stream); writes use dynamic
partition overwrite, so repeating a write with the same tag replaces exactly
its own files and never adds rows twice. Upkeep rewrites the loads of one or more
months as one load that stays hidden until a single small file names all folders it
replaces, so readers see the old rows or the new ones in every month at once. Rows are grouped and sorted
by ``(ym, event_type, country, event_time)`` so Parquet min/max statistics let
scans skip row groups on those columns.
"""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions import year_month
from clickspark.schema import EVENT_COLUMNS, EVENT_SCHEMA
from clickspark.session import ensure_utc
from clickspark.sources import files

TABLE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("arrival", T.StringType()), T.StructField("ym", T.IntegerType()), T.StructField("load", T.StringType())])
#: Loads that hold the rows of several arrivals.
MERGED = ("compact-", "expire-", "repair-", "erase-")
#: Folder with a file for each merged load, which makes it visible. It lists the ``ym/load`` folders that readers skip from then on.
COMMITS = "_replaces"
ROWS_PER_GROUP = 250_000
#: Bloom filters tell a reader which parts of a file cannot hold a session or user; parts are small enough to skip well.
LOOKUPS = {"parquet.bloom.filter.enabled#session_id": "true", "parquet.bloom.filter.enabled#user_id": "true",
           "parquet.bloom.filter.adaptive.enabled": "true", "parquet.block.row.count.limit": str(ROWS_PER_GROUP)}
SORT_KEY = ["ym", "event_type", "country", "event_time"]


def create_table(spark: SparkSession, table: str) -> None:
    """Create the (empty) table folder if it does not exist."""
    if not files.is_managed(spark, table):
        files.mkdirs(spark, table)
        files.write_text(spark, f"{table}/{files.MARKER}", "event table\n")


#: Text that names one moment, with a date and a time.
TIME_TEXT = r"^\s*\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)?\s*$"


def _converted(events: DataFrame, field: T.StructField) -> tuple[Column, Column]:
    """A column in the table's type, and whether each value kept its meaning (null if there was none)."""
    given, kind = F.col(field.name), events.schema[field.name].dataType
    cast = given.try_cast(field.dataType)
    if kind == field.dataType:
        return given, given.isNotNull()
    if isinstance(kind, T.StringType):
        if isinstance(field.dataType, T.TimestampType):
            return cast, given.rlike(TIME_TEXT) & cast.isNotNull()
        if isinstance(field.dataType, T.DecimalType):
            return cast, cast.cast("decimal(38,18)") == given.try_cast("decimal(38,18)")
        return cast, cast.isNotNull()
    return cast, cast.isNotNull() & (cast.try_cast(kind) == given)


def check_events(events: DataFrame) -> DataFrame:
    """The event columns in the table's types, whatever types ``events`` has them in, and ``fault``.

    ``fault`` is null for events that fit; else it names the first column whose value
    is missing or would change its meaning in the table's type, such as a price with a
    third decimal or a time without a date. A missing ``referrer`` or ``price``, or the
    whole column, is direct traffic and price 0; any other missing column is an error.
    ``given`` keeps the event as it came, as JSON, where there is a fault.
    """
    absent = {"referrer": F.lit(""), "price": F.lit(0).cast(EVENT_SCHEMA["price"].dataType)}
    missing = [c for c in EVENT_COLUMNS if c not in events.columns and c not in absent]
    if missing:
        raise ValueError(f"events lack the columns {', '.join(missing)}")
    columns, fault = [], F.lit(None).cast("string")
    for field in reversed(EVENT_SCHEMA.fields):
        name = field.name
        if name not in events.columns:
            columns.append(absent[name].alias(name))
            continue
        value, fits = _converted(events, field)
        if name in absent:
            value, fits = F.when(F.col(name).isNull(), absent[name]).otherwise(value), F.col(name).isNull() | fits
        columns.append(value.alias(name))
        fault = F.when(F.coalesce(fits, F.lit(False)), fault).otherwise(F.lit(name))
    given = F.when(fault.isNotNull(), F.to_json(F.struct(*[F.col(f"`{c}`") for c in events.columns])))
    return events.select(*reversed(columns), fault.alias("fault"), given.alias("given"))


def conform_events(events: DataFrame) -> DataFrame:
    """The events of :func:`check_events`; one that does not fit fails the job that reads it, and a failed write adds no rows."""
    problem = F.concat(F.col("fault"), F.lit(" is missing or does not fit the table: "), F.coalesce("given", F.lit("")))
    checked = check_events(events)
    first = F.when(F.col("fault").isNotNull(), F.raise_error(problem)).otherwise(F.col(EVENT_COLUMNS[0]))
    return checked.select(first.alias(EVENT_COLUMNS[0]), *EVENT_COLUMNS[1:])


def with_partition_key(events: DataFrame) -> DataFrame:
    return conform_events(events).withColumn("ym", year_month("event_time"))


def _write_sorted(rows: DataFrame, path: str, partitions: int | None = None) -> None:
    """Bring rows of one month, type and country together, sort inside each task, write by month and load.

    Spark merges small write tasks and splits large ones by the bytes that were
    really shuffled (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so any
    input gives files of a sensible size. ``partitions`` sets a fixed number of
    key ranges instead.
    """
    dealt = rows.repartitionByRange(partitions, *SORT_KEY) if partitions else rows.hint("rebalance", *SORT_KEY[:3])
    (dealt.sortWithinPartitions(*SORT_KEY)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**LOOKUPS)
     .partitionBy("ym", "load").parquet(path))


def write_events(spark: SparkSession, events: DataFrame, table: str, load: str | None = None,
                 partitions: int | None = None) -> str:
    """Bulk-load ``events`` into ``table`` (created if absent); returns the load tag.

    Columns of other types are converted (see :func:`conform_events`); otherwise
    values are stored unchanged, and no row is dropped, merged or fixed. Rows are
    grouped by month, type and country and sorted by time, so each file covers
    a narrow slice of that key and its min/max statistics skip well.
    """
    ensure_utc(spark)
    create_table(spark, table)
    load = load or f"bulk-{uuid.uuid4().hex[:12]}"
    _write_sorted(with_partition_key(events).withColumn("load", F.lit(load)), table, partitions)
    return load


def load_checked(spark: SparkSession, events: DataFrame, table: str, rejects: str) -> str:
    """Load the events that fit the table, after writing those that don't to the folder ``rejects``; returns the load tag.

    The report holds each rejected event as JSON (``given``) and the column at fault
    (``fault``), see :func:`check_events`. It is complete before the table changes.
    """
    ensure_utc(spark)
    checked = check_events(events)
    checked.where("fault IS NOT NULL").select("fault", "given").write.parquet(rejects)
    return write_events(spark, checked.where("fault IS NULL").select(*EVENT_COLUMNS), table)


def append_batch(events: DataFrame, table: str, load: str) -> None:
    """Write one micro-batch under its own tag; a replay replaces it exactly."""
    _write_sorted(with_partition_key(events).withColumn("load", F.lit(load)), table)


def months(spark: SparkSession, table: str) -> list[int]:
    """Months that have a folder, in order."""
    return sorted(int(d[3:]) for d in files.list_dirs(spark, table) if d.startswith("ym=") and d[3:].isdigit())


def _commits(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """What each visible merged load has replaced."""
    names = files.list_files(spark, f"{table}/{COMMITS}")
    return {name: (files.read_text(spark, f"{table}/{COMMITS}/{name}") or "").splitlines() for name in names}


def month_loads(spark: SparkSession, table: str, ym: int, commits: dict[str, list[str]] | None = None) -> tuple[set[str], set[str]]:
    """Loads of a month that readers see, and those that a merged load has replaced."""
    commits = _commits(spark, table) if commits is None else commits  # before the folders, which outlive their replacement
    present = {d[5:] for d in files.list_dirs(spark, f"{table}/ym={ym}") if d.startswith("load=")}
    replaced = {x.split("/")[1] for old in commits.values() for x in old if x.startswith(f"{ym}/")}
    waiting = {x for x in present if x.startswith(MERGED) and x not in commits}
    return present - replaced - waiting, present & replaced


def loads(spark: SparkSession, table: str) -> set[str]:
    """Tags of the loads that readers see, across all months (folder names only)."""
    commits = _commits(spark, table)
    return set().union(*[month_loads(spark, table, ym, commits)[0] for ym in months(spark, table)])


def visible(spark: SparkSession, table: str) -> Column:
    """Condition on ``ym`` and ``load`` that leaves out replaced loads and merged ones still being written."""
    merged, replaced = set(), F.lit(False)
    commits = _commits(spark, table)
    for ym in months(spark, table):
        live, old = month_loads(spark, table, ym, commits)
        merged |= {x for x in live if x.startswith(MERGED)}
        if old:
            replaced = replaced | (F.col("ym").eqNullSafe(F.lit(ym)) & F.col("load").isin(sorted(old)))
    in_progress = F.lit(False)
    for prefix in MERGED:
        in_progress = in_progress | F.col("load").startswith(prefix)
    return ~replaced & (~in_progress | F.col("load").isin(sorted(merged)))


def read_table_rows(spark: SparkSession, table: str) -> DataFrame:
    """Every row with its ``ym`` and ``load`` partition values."""
    ensure_utc(spark)
    shown = visible(spark, table)  # before Spark lists the files: replaced ones outlive the switch
    return spark.read.schema(TABLE_SCHEMA).option("basePath", table).parquet(table).where(shown)


def with_arrival(rows: DataFrame) -> DataFrame:
    """Fill ``arrival``, the load by which a row first came. Merged months store it; elsewhere it is the folder's name."""
    return rows.withColumn("arrival", F.coalesce("arrival", "load"))


def arrivals(spark: SparkSession, table: str) -> set[str]:
    """Every load that has rows in the table, also inside merged months (one small column of those is read)."""
    present = loads(spark, table)
    merged = [x for x in present if x.startswith(MERGED)]
    inside = read_table_rows(spark, table).where(F.col("load").isin(merged)).select("arrival").distinct().collect() if merged else []
    return (present - set(merged)) | {r["arrival"] for r in inside}


def merged_months(spark: SparkSession, table: str, load: str) -> list[int]:
    """Months whose merged load already holds rows of ``load``."""
    merged = [x for x in loads(spark, table) if x.startswith(MERGED)]
    if not merged:
        return []
    held = read_table_rows(spark, table).where(F.col("load").isin(merged) & (F.col("arrival") == load))
    return [r["ym"] for r in held.select("ym").distinct().collect()]


def _ym_of(value: dt.datetime) -> int:
    value = value.astimezone(dt.timezone.utc)
    return value.year * 100 + value.month


def _utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def read_events(spark: SparkSession, table: str, since=None, until=None,
                with_ym: bool = False) -> DataFrame:
    """Rows with ``since <= event_time < until`` (either bound optional).

    Besides the time predicate, which Parquet statistics use to skip row
    groups, the matching ``ym`` range is added so whole months outside the
    range are pruned before any file is opened.
    """
    rows = read_table_rows(spark, table)
    if since is not None:
        since = _utc(since)
        rows = rows.where((F.col("ym") >= F.lit(_ym_of(since)))
                          & (F.col("event_time") >= F.lit(since)))
    if until is not None:
        until = _utc(until)
        last = until - dt.timedelta(microseconds=1)
        rows = rows.where((F.col("ym") <= F.lit(_ym_of(last)))
                          & (F.col("event_time") < F.lit(until)))
    cols = EVENT_COLUMNS + (["ym"] if with_ym else [])
    return rows.select(*cols)


def _kept(now, days: int):
    """Second-truncated time plus ``days`` after ``now``.

    Written as ``event_time >= first kept second``, a comparison with a
    constant, so Parquet statistics can skip expired row groups; it is the
    same as comparing whole seconds.
    """
    from clickspark.plans.reports import now_literal
    first_kept = F.timestamp_seconds(F.unix_seconds(now_literal(now)) - F.lit(int(days) * 86_400) + F.lit(1))
    return F.col("event_time") >= first_kept


def retained(events: DataFrame, now=None, days: int = 90) -> DataFrame:
    """Rows that retention keeps: second-truncated time plus ``days`` after ``now``."""
    return events.where(_kept(now, days))


def _month_bounds(ym: int) -> tuple[dt.datetime, dt.datetime]:
    y, m = divmod(ym, 100)
    start = dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)
    days = calendar.monthrange(y, m)[1]
    return start, start + dt.timedelta(days=days)


def expire_events(spark: SparkSession, table: str, now, days: int = 90) -> dict:
    """Apply retention in place; returns the months dropped and rewritten.

    Months that end at or before the cutoff are dropped whole. The one month
    holding the cutoff is rewritten without its expired rows; readers see it as
    it was until the new files are complete. Later months are not touched.
    Running it twice changes nothing.
    """
    now = _utc(now)
    keep_from = now - dt.timedelta(days=days) + dt.timedelta(seconds=1)
    dropped, rewritten = [], []
    for ym in months(spark, table):
        start, end = _month_bounds(ym)
        if end <= keep_from:
            files.remove_managed(spark, table, f"ym={ym}")
            dropped.append(ym)
        elif start < keep_from:
            month = read_table_rows(spark, table).where(F.col("ym") == ym)
            if month.where(~_kept(now, days)).isEmpty():
                continue
            _rewrite(spark, table, [ym], "expire", lambda rows: rows.where(_kept(now, days)))
            rewritten.append(ym)
    return {"dropped": dropped, "rewritten": rewritten}


def _rewrite(spark: SparkSession, table: str, yms: list[int], kind: str,
             keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write the rows of some months that ``keep`` keeps as one load, then switch readers to it.

    The switch is one small file for all months. A step that fails before it changes
    nothing for readers, and a batch that lands meanwhile stays as it is. Replaced files
    stay on disk until the next upkeep of their month, for queries that still read them.
    """
    commits, old, chosen = _commits(spark, table), [], F.lit(False)
    for ym in yms:
        live, replaced = month_loads(spark, table, ym, commits)
        for load in sorted(replaced):
            files.remove_managed(spark, table, f"ym={ym}/load={load}")
        old += [f"{ym}/{load}" for load in sorted(live)]
        chosen = chosen | ((F.col("ym") == ym) & F.col("load").isin(sorted(live)))
    on_disk = {name[5:] for ym in months(spark, table) for name in files.list_dirs(spark, f"{table}/ym={ym}")}
    for spent in commits.keys() - on_disk:
        files.remove_managed(spark, table, f"{COMMITS}/{spent}")
    tag = f"{kind}-{uuid.uuid4().hex[:12]}"
    rows = keep(with_arrival(read_table_rows(spark, table).where(chosen)))
    _write_sorted(rows.select(*EVENT_COLUMNS, "arrival", "ym", F.lit(tag).alias("load")), table)
    files.write_text(spark, f"{table}/{COMMITS}/{tag}", "\n".join(old))


def purge(spark: SparkSession, table: str) -> None:
    """Delete all files that no reader sees: replaced ones, also if a query still reads them, and those of failed upkeep."""
    commits = _commits(spark, table)
    for ym in months(spark, table):
        folder = f"ym={ym}"
        live = month_loads(spark, table, ym, commits)[0]
        for name in files.list_dirs(spark, f"{table}/{folder}"):
            if name.startswith("load=") and name[5:] not in live:
                files.remove_managed(spark, table, f"{folder}/{name}")


def compact_months(spark: SparkSession, table: str, min_loads: int = 2, yms: list[int] | None = None) -> list[int]:
    """Merge each month's many small loads (one per micro-batch) into one sorted load.

    Months with fewer than ``min_loads`` loads are left alone. Rows are
    unchanged; only the number and order of files change. Returns the months
    rewritten. Ingestion may go on meanwhile, but run one upkeep job at a time.
    """
    done = []
    for ym in months(spark, table):
        if (yms is None or ym in yms) and len(month_loads(spark, table, ym)[0]) >= min_loads:
            _rewrite(spark, table, [ym], "compact")
            done.append(ym)
    return done


def deduplicate_events(spark: SparkSession, table: str) -> list[int]:
    """Keep one row of each event id, wherever its copies lie; returns the months rewritten.

    The row with the smallest time stays, then the smallest type, user, session, url,
    referrer, device, browser, country and price. Only ids are compared first, and only
    months that hold copies are rewritten. Readers see all months as they were until
    every one is ready. Rebuild the rollup afterwards, so that it counts the same rows.
    """
    ids = read_table_rows(spark, table).select("event_id", "ym")
    repeated = ids.groupBy("event_id").count().where("count > 1").select("event_id")
    yms = sorted(r["ym"] for r in ids.join(repeated, "event_id", "left_semi").select("ym").distinct().collect())
    if yms:
        order = ["event_time", "event_type", "user_id", "session_id", "url", "referrer", "device", "browser", "country", "price", "ym", "arrival"]
        _rewrite(spark, table, yms, "repair", lambda rows: rows.groupBy("event_id").agg(F.min(F.struct(*order)).alias("kept"))
                 .select("event_id", "kept.*"))
    return yms


def erase_users(spark: SparkSession, table: str, users: DataFrame) -> list[int]:
    """Remove every row of the users in the first column of ``users``; returns the months rewritten.

    Months without them stay as they are. Readers see the table with all of these rows
    or with none. Then all replaced files are deleted, so no data file holds an erased row
    when this returns; queries that began before may fail for it.
    """
    listed = users.select(F.col(f"`{users.columns[0]}`").cast("long").alias("user_id")).distinct()
    held = read_table_rows(spark, table).select("user_id", "ym").join(listed, "user_id", "left_semi")
    yms = sorted(r["ym"] for r in held.select("ym").distinct().collect())
    if yms:
        _rewrite(spark, table, yms, "erase", lambda rows: rows.join(listed, "user_id", "left_anti"))
    purge(spark, table)
    return yms


def find_sessions(spark: SparkSession, table: str, session_ids: DataFrame | list[str]) -> DataFrame:
    """Every row of some sessions, with its month. Files say which sessions they may hold, so most are never read.

    Meant for a few sessions: their ids become a condition of the scan.
    """
    if isinstance(session_ids, DataFrame):
        session_ids = [r[0] for r in session_ids.distinct().collect()]
    rows = read_table_rows(spark, table)
    return rows.where(F.col("session_id").isin(session_ids)).select(*EVENT_COLUMNS, "ym")


def drop_month(spark: SparkSession, table: str, ym: int) -> bool:
    """Delete one month's folder; a month that is absent changes nothing."""
    return files.remove_managed(spark, table, f"ym={int(ym)}")


def drop_table(spark: SparkSession, table: str) -> bool:
    """Delete the whole table, leaving no rows and no files."""
    return files.remove_managed(spark, table)
