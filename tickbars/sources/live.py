"""Keyed tables that streams write to while others read them.

A live table is a folder in which nothing is ever changed in place:

* ``dt=...`` holds the table as it was first written, if it was;
* ``_changes/write=<number>-<name>`` holds the rows that one write added;
* ``_folds/fold=<number>-...`` holds dates rewritten with all writes up to then;
* ``_index/<number>.json`` says which fold holds which date, and which writes are in it.

Writes are numbered in one rising sequence, whichever query or run they come from, and of a
key written more than once the last write counts.  A micro-batch writes only its own rows.
:meth:`LiveTable.fold` brings them into the table: it rewrites only the dates they touch and
takes effect at once, when its index appears.  Streams and readers go on meanwhile, and what
they write stays for the next fold.  A fold that is stopped has changed nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tickbars import schemas
from tickbars.operators.keys import latest_by_key
from tickbars.sources import fs

DT = "dt"
CHANGES, FOLDS, INDEX = "_changes", "_folds", "_index"
DIGITS = 12  # of a write's number, so that names sort like numbers
NUMBER = "write_id"  # a column of this name receives the write's number

_made: set[str] = set()  # folders that this process has written
_replaced: dict[str, list[str]] = {}  # per table, what its last fold has made superfluous


@dataclass
class _Index:
    """Where a live table's dates are: the fold of each rewritten one (None if nothing is left of it)."""

    number: int = 0
    dates: dict[str, str | None] = field(default_factory=dict)
    writes: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class LiveTable:
    """A live table at ``path`` with one current row per ``keys``, split by the UTC date of ``time_col``.

    ``fmt`` and ``options`` name the storage format.  All formats but Parquet hold times as
    whole microseconds since 1970, so that they mean the same instant in every time zone."""

    path: str
    schema: StructType
    keys: Sequence[str]
    time_col: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def _at(self, *parts: str) -> str:
        return "/".join((self.path.rstrip("/"), *parts))

    def _load(self, spark: SparkSession, base: str, paths: list[str], *extra: StructField) -> DataFrame:
        """The rows below ``paths``, whose folders ``name=value`` count from ``base``."""
        names = [*self.schema.fieldNames(), DT, *(f.name for f in extra)]
        types = StructType([*stored_schema(self.schema, self.fmt).fields, StructField(DT, DateType()), *extra])
        reader = spark.read.format(self.fmt).schema(types).options(**self.options).option("basePath", base)
        return restored_times(reader.load(paths), self.schema, self.fmt).select(*names)

    def _save(self, rows: DataFrame, path: str) -> None:
        if not fs.exists(rows.sparkSession, path):
            _made.add(path)
        out = stored_times(rows, self.fmt).write.mode("overwrite").partitionBy(DT)
        # whatever the session says, a write that is repeated replaces all of its first attempt
        out = out.option("partitionOverwriteMode", "static")
        out.format(self.fmt).options(**self.options).save(path)

    def _index(self, spark: SparkSession) -> _Index:
        names = fs.file_names(spark, self._at(INDEX))
        newest = max((n for n in names if n.endswith(".json")), default=None)
        return _Index(**json.loads(fs.read_text(spark, self._at(INDEX, newest)))) if newest else _Index()

    def _next_number(self, spark: SparkSession, index: _Index) -> int:
        writes = fs.child_names(spark, self._at(CHANGES))
        return max([index.number, *(int(w[6 : 6 + DIGITS]) for w in writes)]) + 1

    def _pending(self, spark: SparkSession, index: _Index) -> list[str]:
        """Finished writes that no fold holds yet, oldest first."""
        names = set(fs.child_names(spark, self._at(CHANGES))) - set(index.writes)
        return sorted(n for n in names if fs.is_complete(spark, self._at(CHANGES, n)))

    def in_use(self, spark: SparkSession) -> bool:
        """Whether anything was ever appended, so that writes in place would be lost."""
        return fs.exists(spark, self._at(CHANGES)) or fs.exists(spark, self._at(INDEX))

    def _folded_rows(self, spark: SparkSession, index: _Index, dates: Sequence | None) -> DataFrame | None:
        if not index.dates:
            if not fs.exists(spark, self.path):
                return None
            rows = self._load(spark, self.path, [self.path])
            return rows if dates is None else rows.where(F.col(DT).isin(list(dates)))
        wanted = None if dates is None else {str(d) for d in dates}
        plain = [n[len(DT) + 1 :] for n in fs.child_names(spark, self.path) if n.startswith(f"{DT}=")]
        parts = (
            (self.path, [self._at(f"{DT}={d}") for d in plain if d not in index.dates and (wanted is None or d in wanted)]),
            (
                self._at(FOLDS),
                [self._at(FOLDS, f, f"{DT}={d}") for d, f in index.dates.items() if f and (wanted is None or d in wanted)],
            ),
        )
        found = [self._load(spark, base, paths) for base, paths in parts if paths]
        return found[0].union(found[1]) if len(found) == 2 else found[0] if found else None

    def read(
        self, spark: SparkSession, dates: Sequence | None = None, missing_ok: bool = False, folded: bool = False
    ) -> DataFrame:
        """The current rows with ``dt``; ``dates`` limits what is read to those dates.

        ``folded=True`` leaves out what was written since the last fold.  A table that does
        not exist is an error unless ``missing_ok``."""
        index = self._index(spark)
        writes = [] if folded else self._pending(spark, index)
        if not (missing_ok or fs.exists(spark, self.path)):
            return self._load(spark, self.path, [self.path])  # Spark's own error names the path
        return self._current(spark, index, writes, dates)

    def _current(self, spark: SparkSession, index: _Index, writes: list[str], dates: Sequence | None) -> DataFrame:
        names = [*self.schema.fieldNames(), DT]
        rows = self._folded_rows(spark, index, dates)
        if rows is None:
            rows = spark.createDataFrame([], StructType([*self.schema.fields, StructField(DT, DateType())]))
        if not writes:
            return rows
        # a write that touched no date has no files to read
        paths = [self._at(CHANGES, w) for w in writes if fs.child_names(spark, self._at(CHANGES, w))]
        if not paths:
            return rows
        new = self._load(spark, self._at(CHANGES), paths, StructField("write", StringType()))
        if dates is not None:
            new = new.where(F.col(DT).isin(list(dates)))
        order = ["write", NUMBER] if NUMBER in names else ["write"]
        return latest_by_key(rows.withColumn("write", F.lit("")).union(new), self.keys, order).select(*names)

    def append(self, rows: DataFrame, write: str) -> None:
        """Add or replace rows by key.  ``write`` names this write; repeating it replaces what it wrote."""
        spark = rows.sparkSession
        known = [n for n in fs.child_names(spark, self._at(CHANGES)) if n[7 + DIGITS :] == write]
        name = known[0] if known else f"write={self._next_number(spark, self._index(spark)):0{DIGITS}d}-{write}"
        if NUMBER in self.schema.fieldNames() and NUMBER not in rows.columns:
            rows = rows.withColumn(NUMBER, F.lit(int(name[6 : 6 + DIGITS])).cast("long"))
        dated = rows.withColumn(DT, F.to_date(self.time_col))
        self._save(dated.select(*self.schema.fieldNames(), DT), self._at(CHANGES, name))

    def fold(self, spark: SparkSession) -> None:
        """Bring all finished writes into the table, rewriting only their dates."""
        index = self._index(spark)
        writes = self._pending(spark, index)
        dates = {n for w in writes for n in fs.child_names(spark, self._at(CHANGES, w))}
        if writes:
            self._publish(spark, index, writes, sorted(n[len(DT) + 1 :] for n in dates), None)

    def replace(self, rows: DataFrame, dates: Sequence) -> None:
        """Make ``rows`` all that the table holds for ``dates``; other dates keep their rows."""
        spark = rows.sparkSession
        self.fold(spark)
        dated = rows.withColumn(DT, F.to_date(self.time_col)).select(*self.schema.fieldNames(), DT)
        self._publish(spark, self._index(spark), [], [str(d) for d in dates], dated)

    def take(self, spark: SparkSession, hand_over) -> None:
        """Call ``hand_over`` with the current rows, then empty the table of them.

        Rows written meanwhile stay.  If ``hand_over`` fails or the run is stopped, all rows stay,
        so it must bear being called with the same rows again."""
        self.fold(spark)
        index = self._index(spark)
        dates = [d for d, f in index.dates.items() if f]
        if dates:
            hand_over(self._current(spark, index, [], None))
            self._publish(spark, index, [], dates, None, emptied=True)

    def _publish(
        self, spark: SparkSession, index: _Index, writes: list[str], dates: list[str], rows: DataFrame | None,
        emptied: bool = False,
    ) -> None:
        """Write the new content of ``dates`` and make it current."""
        number = self._next_number(spark, index)
        fold, found = f"fold={number:0{DIGITS}d}-{uuid.uuid4().hex[:8]}", set()
        if not emptied:
            if rows is None:
                rows = self._current(spark, index, writes, dates)
            rows = rows.repartitionByRange(DT, *self.keys).sortWithinPartitions(DT, *self.keys)
            self._save(rows, self._at(FOLDS, fold))
            found = {n[len(DT) + 1 :] for n in fs.child_names(spark, self._at(FOLDS, fold)) if n.startswith(f"{DT}=")}
        old = [self._at(FOLDS, f, f"{DT}={d}") for d, f in index.dates.items() if f and d in dates]
        kept = set(fs.child_names(spark, self._at(CHANGES)))
        after = _Index(
            number,
            {**index.dates, **{d: fold if d in found else None for d in dates}},
            [w for w in [*index.writes, *writes] if w in kept],
        )
        fs.write_text(spark, self._at(INDEX, f"{number:0{DIGITS}d}.json"), json.dumps(vars(after)))
        self.drop_replaced(spark)
        _replaced[self.path] = old + [self._at(CHANGES, w) for w in writes]

    def drop_replaced(self, spark: SparkSession) -> None:
        """Remove the files that the last fold has replaced, as far as this process wrote them.

        Each fold does so for the one before it, so that readers have until then to finish.
        What other runs wrote stays on disk, unread; its owner may remove it."""
        for path in _replaced.pop(self.path, []):
            if path in _made or path.rsplit("/", 1)[0] in _made:
                fs.remove_own(spark, path)


def stored_schema(schema: StructType, fmt: str) -> StructType:
    """``schema`` as files of the format ``fmt`` hold it."""
    if fmt == "parquet":
        return schema
    fields = (StructField(f.name, LongType()) if isinstance(f.dataType, TimestampType) else f for f in schema.fields)
    return StructType(list(fields))


def stored_times(rows: DataFrame, fmt: str) -> DataFrame:
    """``rows`` as the format ``fmt`` stores them: times in whole microseconds, except in Parquet."""
    times = [] if fmt == "parquet" else [f.name for f in rows.schema.fields if isinstance(f.dataType, TimestampType)]
    return rows.withColumns({c: F.unix_micros(c) for c in times})


def restored_times(rows: DataFrame, schema: StructType, fmt: str) -> DataFrame:
    """The reverse of :func:`stored_times` for the columns of ``schema``."""
    times = [] if fmt == "parquet" else [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    return rows.withColumns({c: F.timestamp_micros(c) for c in times})


def bar_table(path: str, fmt: str = "parquet", schema: StructType = schemas.MERGEABLE_BARS, **options) -> LiveTable:
    """The live bar table at ``path``: one bar per symbol and bucket."""
    return LiveTable(path, schema, schemas.BAR_KEY, "batch_time", fmt, options)


def tick_archive(path: str, fmt: str = "parquet", **options) -> LiveTable:
    """The live tick archive at ``path``: one tick per symbol and trade time, with its write's number."""
    return LiveTable(path, schemas.TICK_ARCHIVE, schemas.TICK_KEY, "tx_time", fmt, options)
