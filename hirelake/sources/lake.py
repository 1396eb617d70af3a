"""The day-partitioned Parquet lake: writing days, listing stored days, reading date sets.

A dataset lives at ``<root>/<layer>/<name>/year=YYYY/month=M/day=D/``. Writes use
dynamic partition overwrite, so a run replaces exactly the days present in its
output and leaves every other day untouched.

Files appear when the job commits, but days are moved into place one by one. So each write
first records which days it may touch, under ``_writes`` in the dataset's folder, and at the
end that it is through. Days of a write that never got there don't count as stored, and the next run
builds them again.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from hirelake.functions.calendar import date_ranges, in_dates
from hirelake.sources import files

PARTITION_COLUMNS = ["year", "month", "day"]


@dataclass(frozen=True)
class Dataset:
    """A lake dataset: its layer and name, the column that dates a row, and its schema."""

    layer: str
    name: str
    date_col: str
    schema: str

    def path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.layer}/{self.name}"

    @property
    def key(self) -> str:
        return f"{self.layer}/{self.name}"


# Floor on the size of a coalesced write partition while writing days (see below).
WRITE_MIN_PARTITION_BYTES = "1"


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Sets a SQL setting for the duration of one write and restores the previous value."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


#: Stands for rows without a date in the record of writes.
UNDATED = _dt.date.min
_WRITE = re.compile(r"(\d+)-(?:(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)|(done))").fullmatch


def _writes(spark: SparkSession, path: str) -> tuple[dict[int, list[tuple[_dt.date, _dt.date]]], set[int]]:
    """The recorded writes of a dataset: the ranges of days that each may touch, and which are through."""
    ranges: dict[int, list[tuple[_dt.date, _dt.date]]] = {}
    done = set()
    for found in filter(None, map(_WRITE, files.names(spark, f"{path}/_writes"))):
        if found[4]:
            done.add(int(found[1]))
        else:
            days = _dt.date.fromisoformat(found[2]), _dt.date.fromisoformat(found[3])
            ranges.setdefault(int(found[1]), []).append(days)
    return ranges, done


def _unfinished(spark: SparkSession, path: str) -> Callable[[_dt.date], bool]:
    """Whether the last write that could touch a day was stopped."""
    ranges, done = _writes(spark, path)
    if set(ranges) <= done:
        return lambda day: False

    def stopped(day: _dt.date) -> bool:
        last = max((n for n, days in ranges.items() if any(a <= day <= b for a, b in days)), default=None)
        return last is not None and last not in done

    return stopped


@contextmanager
def recorded_write(spark: SparkSession, path: str, days: Iterable[_dt.date] | None, kept: Iterable[_dt.date] = ()) -> Iterator[None]:
    """Records a write that may touch ``days`` (None: all but ``kept``), and its end if it gets there.

    The record is in the names of empty files, one for each range of days, so one listing reads it.
    """
    ranges, done = _writes(spark, path)
    number = max([0, *ranges, *done]) + 1
    if days is not None:
        spans = date_ranges(days)
    else:
        day, spans, first = _dt.timedelta(days=1), [], UNDATED
        for start, end in date_ranges(kept):
            spans += [(first, start - day)] if start > first else []
            first = end + day
        spans.append((first, _dt.date.max))
    for start, end in spans:
        files.touch(spark, f"{path}/_writes/{number}-{start.isoformat()}_{end.isoformat()}")
    yield
    files.touch(spark, f"{path}/_writes/{number}-done")


def write_daily_partitions(df: DataFrame, path: str) -> None:
    """Writes rows as Parquet partitioned by year, month and day, replacing only the days present.

    The rebalance hint clusters rows by day and lets adaptive execution split a large
    day over several tasks. Coalescing would otherwise merge many small days into one
    task that writes every day's file in turn; lowering the partition-size floor keeps
    at least one writer per core. On large inputs the floor never binds, so the
    layout there is unchanged.
    """
    spark = df.sparkSession
    with _session_setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", WRITE_MIN_PARTITION_BYTES):
        (
            df.hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(path)
        )


def replace_days(rows: DataFrame, path: str, filled: Iterable[_dt.date], emptied: Iterable[_dt.date] = ()) -> None:
    """Writes ``rows`` over the stored days ``filled``, which they all belong to, and leaves the days ``emptied`` without rows.

    It is recorded as one write: if it is stopped, none of these days counts as stored.
    """
    filled, emptied = list(filled), list(emptied)
    spark = rows.sparkSession
    columns = StructType([f for f in rows.schema.fields if f.name not in PARTITION_COLUMNS])
    with recorded_write(spark, path, [*filled, *emptied]):
        if filled:
            write_daily_partitions(rows, path)
        for day in emptied:
            folder = f"{path}/year={day.year}/month={day.month}/day={day.day}"
            if files.exists(spark, folder):
                spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)


def _stored_partitions(spark: SparkSession, path: str) -> tuple[set[_dt.date], bool]:
    """The stored days of a dataset, from its folder names, and whether it holds undated rows.

    Days that a stopped write may have left half done are not among them.
    """
    dated, undated = _present_dates(spark, path)
    unfinished = _unfinished(spark, path)
    return {d for d in dated if not unfinished(d)}, undated and not unfinished(UNDATED)


def _present_dates(spark: SparkSession, path: str) -> tuple[set[_dt.date], bool]:
    """Days with a folder, and whether there is one for undated rows, finished or not."""
    names = "\n".join(files.matching(spark, "/".join([path, *(f"{c}=*" for c in PARTITION_COLUMNS)])))
    dated = {_dt.date(*map(int, d)) for d in re.findall(r"year=(\d+)/month=(\d+)/day=(\d+)\b", names)}
    return dated, "year=__HIVE_DEFAULT_PARTITION__" in names


def stored_dates(spark: SparkSession, path: str) -> set[_dt.date]:
    """The stored days of a dataset (bounded by the calendar); rows without a date have none."""
    return _stored_partitions(spark, path)[0]


def unfinished_dates(spark: SparkSession, path: str) -> set[_dt.date]:
    """Days that a stopped write may have left half done, or removed, of those that it had to write.

    Of a write that could touch any day, only those count of which something is there.
    """
    ranges, done = _writes(spark, path)
    unfinished = _unfinished(spark, path)
    asked = {
        a + _dt.timedelta(days=k)
        for n, spans in ranges.items() if n not in done
        for a, b in spans if a != UNDATED and b != _dt.date.max
        for k in range((b - a).days + 1)
    }
    return {d for d in asked | _present_dates(spark, path)[0] if unfinished(d)}


def missing_dates(spark: SparkSession, path: str, dates: Iterable[_dt.date]) -> list[_dt.date]:
    """Requested dates with no partition in the dataset, sorted."""
    have = stored_dates(spark, path)
    return sorted(set(dates) - have)


def read_dataset(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Reads a whole dataset; a dataset that does not exist yet reads as empty with ``schema``."""
    if not files.exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def partition_filter(dates: Iterable[_dt.date]):
    """Predicate on the partition columns selecting a date set (prunes partitions)."""
    return in_dates(F.make_date("year", "month", "day"), dates)


def read_by_dates(
    spark: SparkSession,
    path: str,
    dates: Iterable[_dt.date],
    date_col: str | None = None,
    schema: str | None = None,
    mixed_types: bool = False,
) -> DataFrame:
    """Rows stored under the requested days; with ``date_col`` also only rows dated in them.

    Dates with no partition contribute nothing. ``mixed_types`` reads days whose writers gave
    columns other types than ``schema`` has (see ``read_mixed``).
    """
    ds = sorted(set(dates))
    df = read_mixed(spark, path, schema, ds) if mixed_types else read_dataset(spark, path, schema)
    if not ds:
        return df.limit(0)
    df = df.where(partition_filter(ds))
    if date_col is not None:
        df = df.where(in_dates(date_col, ds))
    return df


def incremental_ingest(
    spark: SparkSession,
    path: str,
    build: Callable[[list[_dt.date] | None], DataFrame],
    dates: Iterable[_dt.date] | None,
    overwrite: bool = False,
    date_col: str | None = None,
) -> list[_dt.date] | None:
    """Builds and writes the requested days missing from a dataset (every day with ``overwrite``).

    With ``dates`` None every day the source has is requested: the source is built
    once and days already stored are dropped by ``date_col`` (no separate pass to list
    the source's days); rows without a date are kept too, in a partition of their own. A day for which ``build`` gives no rows writes nothing, so an
    existing partition for it keeps its rows. Returns the days that were built (None
    for every day).
    """
    if dates is None:
        rows = build(None)
        stored, undated = (set(), False) if overwrite else _stored_partitions(spark, path)
        if stored or undated:
            rows = rows.where(F.when(F.col(date_col).isNull(), not undated).otherwise(~in_dates(date_col, stored)))
        with recorded_write(spark, path, None, stored | ({UNDATED} if undated else set())):
            write_daily_partitions(rows, path)
        return None
    todo = sorted(set(dates)) if overwrite else missing_dates(spark, path, dates)
    if todo:
        rows = build(todo)
        with recorded_write(spark, path, todo):
            write_daily_partitions(rows, path)
    return todo


def incremental_enrich(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    transform: Callable[[DataFrame], DataFrame],
    dates: Iterable[_dt.date] | None,
    overwrite: bool = False,
    source_schema: str | None = None,
) -> list[_dt.date]:
    """Enriches the stored source days missing from the target (every requested day with
    ``overwrite``; every stored source day, and rows without a date, when ``dates`` is None)
    and writes them.
    Returns the days that were enriched."""
    source_days, undated = _stored_partitions(spark, source_path)
    target_days, target_undated = (set(), False) if overwrite else _stored_partitions(spark, target_path)
    if dates is not None:
        source_days &= set(dates)
    todo = sorted(source_days - target_days)
    wanted = partition_filter(todo)
    if dates is None and undated and not target_undated:
        wanted = F.col("year").isNull() | wanted
    elif not todo:
        return todo
    rows = transform(read_dataset(spark, source_path, source_schema).where(wanted))
    with recorded_write(spark, target_path, [*todo, *([UNDATED] if dates is None else [])]):
        write_daily_partitions(rows, target_path)
    return todo


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Gives rows exactly the declared columns: present ones are cast, absent ones are typed NULLs.

    A text that is not a value of the declared type becomes NULL.
    """
    target = StructType.fromDDL(schema)
    have = set(df.columns)
    cols = [
        (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ]
    return df.select(*cols)


def _by_types(spark: SparkSession, path: str, places: list[str]) -> list[tuple[StructType, list[str]]]:
    """Deals folders or files into groups whose Parquet footers agree on the type of every column.

    Spark merges the footers of a group in one job. If they disagree, each half is looked at by
    itself, down to the files of a day, so a change of types costs a few jobs and not one for each day.
    """
    reader = spark.read.option("mergeSchema", "true").option("basePath", path)
    try:
        return [(reader.parquet(*places).schema, places)]
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE" not in str(e):
            raise
    if len(places) == 1:
        inside = [f for f in files.matching(spark, f"{places[0]}/*") if not f.rsplit("/", 1)[1].startswith(("_", "."))]
        if inside in ([], places):
            raise FileNotFoundError(f"no readable files in {places[0]}")
        return _by_types(spark, path, inside)
    half = len(places) // 2
    return _by_types(spark, path, places[:half]) + _by_types(spark, path, places[half:])


def read_mixed(spark: SparkSession, path: str, schema: str, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """Reads days that were written with differing columns as one table with the declared ones.

    Columns may be missing, in another order, of another type or undeclared. Files are grouped by
    the types in their footers, each group is read with its own types and cast, and all groups
    are put together. Without stored days there are no rows, but the same columns.
    """
    places = files.matching(spark, "/".join([path, *(f"{c}=*" for c in PARTITION_COLUMNS)]))
    if dates is not None:
        wanted = {f"year={d.year}/month={d.month}/day={d.day}" for d in dates}
        places = [p for p in places if "/".join(p.split("/")[-3:]) in wanted]
    groups: dict[str, tuple[dict, list[str]]] = {}
    for found, some in _by_types(spark, path, sorted(places)) if places else []:
        fields = {f.name: f for f in found.fields}
        known, same = groups.setdefault(_signature(fields, schema), ({}, []))
        known.update(fields)
        same += some
    rows = spark.createDataFrame([], schema)
    for fields, some in groups.values():
        reader = spark.read.schema(StructType(list(fields.values()))).option("basePath", path)
        rows = rows.union(conform_schema(reader.parquet(*some), schema))
    return rows


def _signature(fields: dict, schema: str) -> str:
    """Types of the declared columns; groups that lack some can join one that has them as declared."""
    declared = StructType.fromDDL(schema).fields
    return str([fields[f.name].dataType if f.name in fields else f.dataType for f in declared])
