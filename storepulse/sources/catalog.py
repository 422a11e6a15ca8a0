"""Declared schemas of the twelve raw sources and a schema-checked reader.

Every source is read from ``<base>/<name>.parquet`` (a file or a folder of
part files). The schema of every part file is checked against the declared one
before anything is computed: a missing column or a type that cannot be widened
losslessly fails the job instead of silently turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target
from pyspark.sql import functions as F
from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSFER_SCHEMA = _schema(
    ("doc_num", L), ("warehouse_id", L), ("unit_id", L), ("check_time", TS),
    ("effective", S), ("cancelled", S), ("progress", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "store_brands": _schema(("store_id", L), ("brand_id", L), ("area", S), ("status", S)),
    "units": _schema(
        ("unit_id", L), ("unit_code", S), ("unit_name", S), ("unit_status", S),
        ("parent_unit_id", L),
    ),
    "registers": _schema(("register_id", L), ("store_id", L)),
    "login_sessions": _schema(("machine_id", L), ("login_time", TS)),
    "sale_slips": _schema(
        ("sale_num", L), ("store_id", L), ("fiscal_date", D), ("effective", S),
        ("entered_at", TS),
    ),
    "renovations": _schema(("store_code", S), ("start_date", D), ("completion_date", D)),
    "warehouse_stock": _schema(
        ("warehouse_id", L), ("sku_id", L), ("on_hand", T.DecimalType(18, 4)),
    ),
    "purchase_orders": _schema(
        ("order_num", L), ("warehouse_id", L), ("order_date", D), ("effective", S),
        ("cancelled", S), ("progress", S),
    ),
    "purchase_receipts": _schema(("receipt_num", L), ("order_num", L), ("check_time", TS)),
    "transfers_a": TRANSFER_SCHEMA,
    "transfers_b": TRANSFER_SCHEMA,
    "transfers_c": TRANSFER_SCHEMA,
}

SOURCE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# When goods were booked into stock; the scorecard itself does not read these.
SCHEMAS["purchase_completions"] = _schema(("order_num", L), ("received_at", TS))
SCHEMAS["transfer_completions"] = _schema(("doc_num", L), ("received_at", TS))
# Lines of sales slips, and the status and dealer that a unit had from a day on.
SCHEMAS["slip_skus"] = _schema(("sale_num", L), ("sku_id", L), ("quantity", T.DecimalType(18, 4)), ("amount", T.DecimalType(18, 2)))
SCHEMAS["unit_history"] = _schema(("unit_id", L), ("effective_from", D), ("unit_status", S), ("parent_unit_id", L))

#: Part files of one source whose footers are read at the same time.
FOOTERS_AT_ONCE = 16

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SourceSchemaError(ValueError):
    """A source lacks a declared column or stores it in an incompatible type."""


def _widens(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(actual, _INTEGRAL)
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return (actual.scale <= declared.scale
                    and actual.precision - actual.scale <= declared.precision - declared.scale)
        return isinstance(actual, _INTEGRAL) and declared.precision - declared.scale >= 19
    return False


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def checked_columns(name: str, actual_schema: T.StructType, file: str = "") -> list:
    """Casts from a file schema to the declared one; raises on a missing or incompatible column."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in actual_schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _widens(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"source {name}{f', file {file}' if file else ''}: " + "; ".join(problems))
    return [
        (F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]


def _in_threads(spark: SparkSession, call: Callable, items: Sequence, most: int) -> list:
    """call() of each item, in order; Spark jobs of all threads keep the session's settings."""
    with ThreadPoolExecutor(max_workers=max(1, min(most, len(items)))) as pool:
        return list(pool.map(inheritable_thread_target(spark)(call), items))


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source, check it against its declared schema and cast to it.

    Spark takes the schema of a folder from one of its files and fills what
    others lack with NULLs. So the footer of every part file is read, many at a
    time, and files that are stored alike are scanned together. Casts are plain
    projections, so column pruning and filter pushdown still reach the scans.
    """
    path = source_path(base, name)
    raw = spark.read.parquet(path)
    files = [unquote(file) for file in raw.inputFiles()]
    if len(files) < 2:
        return raw.select(checked_columns(name, raw.schema))

    def read(*group: str) -> DataFrame:
        return spark.read.option("basePath", path).parquet(*group)  # columns may lie in folder names

    alike: dict[str, list[str]] = {}
    for file, schema in zip(files, _in_threads(spark, lambda file: read(file).schema, files, FOOTERS_AT_ONCE)):
        checked_columns(name, schema, file)
        alike.setdefault(schema.json(), []).append(file)
    if len(alike) == 1:
        return raw.select(checked_columns(name, raw.schema))
    parts = [read(*group) for group in alike.values()]
    return reduce(DataFrame.unionByName, [part.select(checked_columns(name, part.schema)) for part in parts])


@dataclass
class Sources:
    """Lazy handle on the twelve sources of one folder; each is read on first use."""

    spark: SparkSession
    base: str

    def __post_init__(self) -> None:
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.base, name)
        return self._cache[name]

    def prefetch(self, *names: str) -> Sources:
        """Read and check the named sources (all by default) concurrently.

        Each read lists its files and infers the schema from a footer, which
        on an object store is a round trip per source; issuing them together
        overlaps those waits. Returns the handle for chaining.
        """
        missing = [n for n in (names or SOURCE_NAMES) if n not in self._cache]
        for n in missing:
            if n not in SCHEMAS:
                raise KeyError(n)
        if len(missing) > 1:
            frames = _in_threads(self.spark, lambda n: read_source(self.spark, self.base, n), missing, 8)
            self._cache.update(zip(missing, frames))
        elif missing:
            self[missing[0]]
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load_sources(spark: SparkSession, base: str) -> Sources:
    return Sources(spark, base)


def source_row_counts(sources: Sources) -> DataFrame:
    """Row count of every source, whole tables, repeats and NULL rows included.

    All twelve sources are read (and schema-checked) before the plan is built.
    Each count is a metadata-friendly global aggregate; the twelve single-row
    results are stacked with a union, so nothing is shuffled.
    """
    sources.prefetch()
    frames = [sources[name] for name in SOURCE_NAMES]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("source"), F.col("row_count"))
        for name, df in zip(SOURCE_NAMES, frames)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
