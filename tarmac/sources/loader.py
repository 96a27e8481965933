"""Schema-agnostic loading of landed JSON files into typed tables.

For every readable file version the loader:

1. flattens each record into leaf cells: nested objects become one column
   per leaf key path joined with '.', arrays and scalars are leaves;
2. profiles every (file, column) in one distributed aggregate: which JSON
   kinds occur, NaN and null counts, whether any text holds the word UTC,
   and how many (UTC-stripped) values start with each datetime shape;
3. decides one nullable type per column (boolean, bigint, double,
   timestamp_ntz or string) from that profile;
4. writes the tables of all files with equal columns in one job, as a single
   projection of typed, cleaned columns sorted by file, and replaces any
   earlier table of a file's name in one catalog step.

Only the per-column profile (one small row per file and column) reaches the
driver, where it becomes the projection for each file's table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.json import LONG_INTEGER, is_long_integer, null_safe_size, parse_json_array, unmarked, variant_kind
from tarmac.functions.timestamps import DATETIME_PATTERNS, coerce_datetime, has_utc_word, starts_with_pattern, strip_utc
from tarmac.operators.normalize import DATETIME_SHARE
from tarmac.sources import landing
from tarmac.sources.landing import VERSION, ParsedFiles
from tarmac.sources.store import TableStore
from tarmac.sources.tables import bounded_broadcast, spread, stored

# Concurrent writes and catalog calls when loading many files.
WRITE_THREADS = 8
# Files of equal columns that one job writes.
FILES_PER_WRITE = 1000
# Names the file that a written row belongs to; published tables leave it out.
FILE_COLUMN = "_loaded_file"
# Consecutive rows of one file stored and written together by one task.
ROWS_PER_CHUNK = 4096
# Records in one stored file of a write job, so that several tasks share a large job.
RECORDS_PER_FILE = 4 * ROWS_PER_CHUNK


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def nesting_depth(records: DataFrame) -> int:
    """Levels of objects in the most deeply nested record.

    Each level is searched until one more object turns up, so only the last
    search reads all records.
    """
    depth = 1
    while not leaves(records, depth).where(_is_filled_object(F.col("value"))).isEmpty():
        depth += 1
    return depth


def _is_filled_object(value: Column) -> Column:
    """Whether a VARIANT is an object with keys; only objects convert to a map."""
    return F.coalesce(null_safe_size(_as_map(value)), F.lit(0)) > 0


def leaves(records: DataFrame, depth: int | None = None) -> DataFrame:
    """One row per (record, leaf): column_name, keys (the key path) and the leaf VARIANT.

    A non-empty object is expanded one level per pass; empty objects, arrays,
    scalars and nulls are leaves. ``depth`` passes are planned up front.
    """
    depth = nesting_depth(records) if depth is None else depth
    cells = records.select(
        *VERSION,
        "record_no",
        F.explode(_as_map(F.col("record"))).alias("_key", "value"),
    ).select(*VERSION, "record_no", F.array("_key").alias("keys"), "value")
    for _ in range(max(depth - 1, 0)):
        inner = _as_map(F.col("value"))
        expand = _is_filled_object(F.col("value"))
        children = F.transform(
            F.map_entries(inner),
            lambda e: F.struct(F.concat(F.col("keys"), F.array(e["key"])).alias("keys"), e["value"].alias("value")),
        )
        cells = cells.select(
            *VERSION,
            "record_no",
            F.explode(
                F.when(expand, children).otherwise(F.array(F.struct(F.col("keys").alias("keys"), F.col("value").alias("value"))))
            ).alias("c"),
        ).select(*VERSION, "record_no", "c.keys", "c.value")
    return cells.withColumn("column_name", F.array_join("keys", "."))


def column_profile(cells: DataFrame) -> DataFrame:
    """Per (file version, column): occurrence counts, kinds and the inferred type.

    Every per-cell fact is computed once, in projections before the
    aggregate, so the aggregate only counts boolean columns.
    """
    n = len(DATETIME_PATTERNS)
    keep = [*VERSION, "keys", "record_no"]
    typed = cells.select(*keep, "value", F.schema_of_variant("value").alias("_schema"))
    kind = F.substring_index(F.substring_index(F.col("_schema"), "<", 1), "(", 1)
    typed = typed.select(
        *keep,
        "value",
        "_schema",
        kind.alias("_kind"),
        F.when(kind == "STRING", F.variant_get(F.col("value"), "$", "string")).alias("_text"),
    )
    long_integer = is_long_integer(F.col("_text"))
    typed = typed.withColumns(
        {
            "_kind": F.when(long_integer, F.lit("LONG INTEGER")).otherwise(F.col("_kind")),
            "_text": F.when(~long_integer, F.col("_text")),
        }
    )
    value, kind, text = F.col("value"), F.col("_kind"), F.col("_text")
    scale = F.regexp_extract(F.col("_schema"), r"^DECIMAL\(\d+,(\d+)\)", 1)
    wide = (kind == "DECIMAL") & (scale == "0") & F.try_variant_get(value, "$", "bigint").isNull()
    big_int = wide | (kind == "LONG INTEGER")
    # Stripping only changes values holding 'UTC' or starting or ending with
    # white space (every white space character has a code of at most 32), and
    # every datetime shape is decided within a value's first 32 characters.
    edge_space = (F.ascii(text) <= 32) | (F.ascii(F.substring(text, -1, 1)) <= 32)
    has_utc = F.coalesce(text.contains("UTC"), F.lit(False))
    stripped = F.substring(F.when(has_utc | edge_space, strip_utc(text)).otherwise(text), 1, 32)
    head = F.substring(text, 1, 32)
    # All six shapes start with four digits and '-' or '/', or two digits and
    # '/'; values that cannot start one skip the six checks.
    date_start = r"^(\d{4}[-/]|\d{2}/)"
    flags = typed.select(
        *keep,
        kind,
        (kind != "VOID").alias("_present_value"),
        (kind == "BOOLEAN").alias("_bool"),
        (kind == "BIGINT").alias("_int"),
        big_int.alias("_big_int"),
        (kind.isin("DOUBLE", "FLOAT") | ((kind == "DECIMAL") & ~big_int)).alias("_fraction"),
        (kind == "STRING").alias("_string"),
        (kind == "ARRAY").alias("_array"),
        ((kind == "DOUBLE") & F.isnan(F.try_variant_get(value, "$", "double"))).alias("_nan"),
        (has_utc & has_utc_word(text)).alias("_utc"),
        head.alias("_head"),
        stripped.alias("_stripped"),
    )
    head, stripped = F.col("_head"), F.col("_stripped")
    raw_start = F.coalesce(head.rlike(date_start), F.lit(False))
    stripped_start = F.coalesce(stripped.rlike(date_start), F.lit(False))
    flags = flags.select(
        "*",
        *[(raw_start & starts_with_pattern(head, p)).alias(f"_raw_{i}") for i, p in enumerate(DATETIME_PATTERNS)],
        *[(stripped_start & starts_with_pattern(stripped, p)).alias(f"_stripped_{i}") for i, p in enumerate(DATETIME_PATTERNS)],
    )
    aggs = [
        F.count(F.lit(1)).alias("present"),
        F.count_if("_present_value").alias("non_null"),
        F.count_if("_bool").alias("n_bool"),
        F.count_if("_int").alias("n_int"),
        F.count_if("_big_int").alias("n_big_int"),
        F.count_if("_fraction").alias("n_fraction"),
        F.count_if("_string").alias("n_string"),
        F.count_if("_array").alias("n_array"),
        F.count_if("_nan").alias("n_nan"),
        # Fixed-width buffers only (no strings or arrays), so Spark can use its
        # hash aggregate instead of sorting every cell.
        F.min(F.when(F.col("_present_value"), F.col("record_no"))).alias("_first_value"),
        F.min(F.when(F.col("_kind") == "ARRAY", F.col("record_no"))).alias("_first_array"),
        F.coalesce(F.bool_or("_utc"), F.lit(False)).alias("utc_flagged"),
        *[F.count_if(f"_raw_{i}").alias(f"raw_{i}") for i in range(n)],
        *[F.count_if(f"_stripped_{i}").alias(f"stripped_{i}") for i in range(n)],
    ]
    by_path = flags.groupBy(*VERSION, "keys").agg(*aggs).withColumn("column_name", F.array_join("keys", "."))
    # Different key paths can flatten to one name; their few rows are merged.
    firsts, flag = ["_first_value", "_first_array"], "utc_flagged"
    counts = [c for c in by_path.columns if c not in {*VERSION, "keys", "column_name", flag, *firsts}]
    profile = (
        by_path.groupBy(*VERSION, "column_name")
        .agg(
            F.array_sort(F.collect_list("keys")).alias("paths"),
            F.bool_or(flag).alias(flag),
            *[F.min(c).alias(c) for c in firsts],
            *[F.sum(c).alias(c) for c in counts],
        )
        .withColumn(
            "first_kind",
            F.when(F.col("_first_array") == F.col("_first_value"), F.lit("ARRAY")).when(
                F.col("_first_value").isNotNull(), F.lit("OTHER")
            ),
        )
    )
    best = F.when(
        F.col("utc_flagged"), F.greatest(*[F.col(f"stripped_{i}") for i in range(n)])
    ).otherwise(F.greatest(*[F.col(f"raw_{i}") for i in range(n)]))
    non_null = F.col("non_null")
    all_text = (F.col("n_string") == non_null) & (non_null > 0)
    is_datetime = all_text & (best > non_null * F.lit(DATETIME_SHARE))
    data_type = (
        F.when(non_null == 0, F.lit("string"))
        .when(F.col("n_bool") == non_null, F.lit("boolean"))
        .when(F.col("n_int") == non_null, F.lit("bigint"))
        .when((F.col("n_int") + F.col("n_fraction") == non_null) & (F.col("n_fraction") > 0), F.lit("double"))
        .when(is_datetime, F.lit("timestamp_ntz"))
        .otherwise(F.lit("string"))
    )
    return profile.select(
        *VERSION,
        "column_name",
        "paths",
        "present",
        "non_null",
        "n_nan",
        "first_kind",
        "utc_flagged",
        is_datetime.alias("is_datetime"),
        data_type.alias("data_type"),
        F.when(F.col("n_array") == 0, F.lit("none")).when(F.col("n_array") == non_null, F.lit("all")).otherwise(F.lit("some")).alias("arrays"),
    )


def leaf_text(value: Column) -> Column:
    """A leaf as text: strings as they are, arrays and other values as JSON text, null and NaN as NULL."""
    kind = variant_kind(value)
    text = F.try_variant_get(value, "$", "string")
    text = F.when(is_long_integer(text), F.substring(text, len(LONG_INTEGER) + 1, 1 << 30)).otherwise(text)
    nan = (kind == "DOUBLE") & F.isnan(F.try_variant_get(value, "$", "double"))
    return F.when(kind == "STRING", text).when((kind != "VOID") & ~nan, unmarked(F.to_json(value)))


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    paths: tuple[tuple[str, ...], ...]
    data_type: str
    utc_flagged: bool
    arrays: str = "none"  # whether "all", "some" or "none" of the values are arrays

    @property
    def column_name(self) -> str:
        """The flattened name; ``name`` may differ from it where two names differ only in case."""
        return ".".join(self.paths[0])


def _value_at(fields: Column, path: tuple[str, ...]) -> Column:
    """The value under a key path, read from the record's map of fields; any text can be a key."""
    value = F.try_element_at(fields, F.lit(path[0]))
    for key in path[1:]:
        value = F.try_element_at(_as_map(value), F.lit(key))
    return value


def typed_table(records: DataFrame, specs: Sequence[ColumnSpec], *keep: str) -> DataFrame:
    """Rows of a file's table, in the order of ``specs``, with the columns ``keep`` of its records.

    Value, text and cleaned text are columns of their own, one step after the
    other: each is computed once, however often the next step uses it, and
    plans stay small for tables of many columns.
    """

    def step(df: DataFrame, column: Callable[[int, ColumnSpec], Column]) -> DataFrame:
        return df.select(*keep, *[column(i, spec).alias(f"_{i}") for i, spec in enumerate(specs)])

    def as_text(spec: ColumnSpec) -> bool:
        return spec.data_type in {"string", "timestamp_ntz"}

    def value(i: int, spec: ColumnSpec) -> Column:
        return F.coalesce(*(_value_at(F.col("_fields"), path) for path in spec.paths))

    def plain(i: int, spec: ColumnSpec) -> Column:
        """Numbers and booleans as such, all else as text beside a mark for strings that may hold UTC."""
        value = F.col(f"_{i}")
        if as_text(spec):
            text = leaf_text(value)
            return F.struct(text.alias("text"), (variant_kind(value) == "STRING").alias("string")) if spec.utc_flagged else text
        number = F.try_variant_get(value, "$", spec.data_type)
        return F.nanvl(number, F.lit(None).cast("double")) if spec.data_type == "double" else number

    def cleaned(i: int, spec: ColumnSpec) -> Column:
        value = F.col(f"_{i}")
        if not (as_text(spec) and spec.utc_flagged):
            return value
        return F.when(value["string"], strip_utc(value["text"])).otherwise(value["text"])

    rows = records.select(*keep, _as_map(F.col("record")).alias("_fields"))
    rows = step(step(step(rows, value), plain), cleaned)
    typed = [coerce_datetime(F.col(f"_{i}")) if s.data_type == "timestamp_ntz" else F.col(f"_{i}") for i, s in enumerate(specs)]
    return rows.select(*[column.alias(spec.name) for column, spec in zip(typed, specs, strict=True)], *keep)


@dataclass(frozen=True)
class WrittenTable:
    """A published table: its rows are those of ``file_id`` in ``folder``, which tables of equal columns share."""

    table_name: str
    folder: str
    file_id: int
    specs: tuple[ColumnSpec, ...]


@dataclass
class LoadedFiles:
    """Everything the loader learned about a set of file versions."""

    parsed: ParsedFiles
    records: DataFrame
    cells: DataFrame
    profile: DataFrame
    specs: dict[tuple[str, object], list[ColumnSpec]] = field(default_factory=dict)
    written: list[WrittenTable] = field(default_factory=list)


def materialize(spark: SparkSession, df: DataFrame, prefix: str) -> DataFrame:
    """A stored copy of ``df``, spread over the cores when it is small."""
    return spread(stored(df, prefix))


def by_chunk(df: DataFrame, position: str) -> DataFrame:
    """Rows dealt out by file and by chunk of consecutive rows.

    A large file keeps one task per chunk instead of landing in a single task.
    """
    return df.repartition(*VERSION, F.floor(F.col(position) / F.lit(ROWS_PER_CHUNK)))


def analyse(spark: SparkSession, lines: DataFrame, versions: DataFrame | None = None, numbered: bool = False) -> LoadedFiles:
    """Parse, flatten and profile the given file versions, or all in ``lines``; keep records of readable ones.

    ``numbered`` records count from 1 within their file.
    """

    def stage(df: DataFrame, name: str) -> DataFrame:
        return stored(df.withColumn("file_id", landing.file_id()) if name == "lines" else df, name)

    # Lines are dealt out as text, so that parsing is spread as evenly as the stored rows.
    own = lines.dropna(subset=VERSION) if versions is None else landing.lines_of(lines, versions)
    parsed = landing.parse_versions(by_chunk(own, "line_no"), stage, numbered)
    records = parsed.records
    if numbered:
        records = stored(by_chunk(records, "record_no").withColumn("file_id", landing.file_id()), "records")
    depth = parsed.status.agg(F.max("levels")).first()[0] or 1
    if depth == landing.MANY_LEVELS:
        deep = parsed.status.where(F.col("levels") == depth).select(*VERSION, landing.file_id().alias("file_id"))
        depth = max(2, nesting_depth(records.join(deep, [*VERSION, "file_id"], "left_semi")))
    cells = leaves(records, depth)
    profile = stored(column_profile(cells), "profile")
    return LoadedFiles(ParsedFiles(parsed.status, records), records, cells, profile)


def collect_specs(profile: DataFrame) -> dict[tuple[str, object], list[ColumnSpec]]:
    """Bring the per-file column specs (one small row per file and column) to the driver."""
    specs: dict[tuple[str, object], list[ColumnSpec]] = {}
    rows = profile.select(*VERSION, "column_name", "paths", "data_type", "utc_flagged", "arrays").collect()
    for r in rows:
        specs.setdefault((r.path, r.landed_at), []).append(
            ColumnSpec(r.column_name, tuple(map(tuple, r.paths)), r.data_type, bool(r.utc_flagged), r.arrays)
        )
    return {version: distinct_names(sorted(columns, key=lambda s: s.name)) for version, columns in specs.items()}


def distinct_names(columns: list[ColumnSpec]) -> list[ColumnSpec]:
    """Columns with a number added to names that differ from an earlier one only in case."""
    taken: set[str] = {c.name.lower() for c in columns}
    seen: set[str] = set()
    out = []
    for column in columns:
        name, number = column.name, 2
        while name.lower() in seen or (name != column.name and name.lower() in taken):
            name, number = f"{column.name}_{number}", number + 1
        seen.add(name.lower())
        out.append(replace(column, name=name))
    return out


def file_records(records: DataFrame, path: str, landed_at) -> DataFrame:
    """Records of one version."""
    return records.where(F.col("file_id") == F.xxhash64(F.lit(path), F.lit(landed_at))).where(
        (F.col("path") == path) & (F.col("landed_at") == F.lit(landed_at))
    )


Target = tuple[str, object, str]  # path, landed_at, table name


def deal_out(records: DataFrame, jobs: dict[int, int]) -> DataFrame:
    """Records of the files in ``jobs`` (file id to number of its write job), stored so that each job reads its own alone.

    They are sorted by file, so the number of stored files follows the amount of data and not the number of loaded files.
    """
    spark = records.sparkSession
    job_of = bounded_broadcast(spark.createDataFrame(list(jobs.items()), "file_id long, job int"), landing.VERSION_BROADCAST_LIMIT)
    order = ["job", "file_id", "record_no"]
    own = records.select("file_id", "record_no", "record").join(job_of, "file_id").repartitionByRange(*order)
    return stored(own.sortWithinPartitions(*order), "records-by-job", "job", RECORDS_PER_FILE)


def write_tables(store: TableStore, loaded: LoadedFiles, targets: list[Target]) -> list[Target]:
    """Write a table for each target; returns the versions that failed, with the reason in place of the name.

    Files with equal columns are written together, so the number of jobs
    follows the number of distinct schemas. If such a job fails, its files are
    written one by one: a bad file leaves its earlier table untouched and is
    reported, without stopping the others.
    """
    if not targets:
        return []
    named = store.spark.createDataFrame(targets, "path string, landed_at timestamp, table_name string")
    file_ids = {(r.path, r.landed_at): r.file_id for r in named.select(*VERSION, F.xxhash64(*VERSION).alias("file_id")).collect()}
    alike: dict[tuple[ColumnSpec, ...], list[Target]] = {}
    for target in targets:
        alike.setdefault(tuple(loaded.specs.get(target[:2], [])), []).append(target)
    together = [(specs, list(some)) for specs, own in alike.items() for some in batched(own, FILES_PER_WRITE)]
    jobs = [(job, specs, some) for job, (specs, some) in enumerate(together)]
    dealt = deal_out(loaded.records, {file_ids[target[:2]]: job for job, _, some in jobs for target in some})

    def write(job: int, specs: tuple[ColumnSpec, ...], some: list[Target]) -> list[tuple]:
        """(written table, target) for each file that was written, and a problem for each other one."""
        ids = [file_ids[target[:2]] for target in some]
        records = dealt.where((F.col("job") == job) & F.col("file_id").isin(ids)).withColumnRenamed("file_id", FILE_COLUMN)
        try:
            folder = store.write(typed_table(records, specs, FILE_COLUMN), "loads", FILE_COLUMN)
        except Exception as error:
            if len(some) == 1:
                return [(*some[0][:2], str(error))]
            return [done for target in some for done in write(job, specs, [target])]
        return [(WrittenTable(target[2], folder, i, specs), target) for i, target in zip(ids, some, strict=True)]

    def publish(done: tuple) -> Target | None:
        if len(done) == 3:
            return done
        table, (path, landed_at, name) = done
        try:
            store.publish(f"{table.folder}/{FILE_COLUMN}={table.file_id}", name)
            loaded.written.append(table)
            return None
        except Exception as error:  # one bad table must not stop the others
            return path, landed_at, str(error)

    with ThreadPoolExecutor(max_workers=max(WRITE_THREADS, store.spark.sparkContext.defaultParallelism)) as pool:
        written = [done for some in pool.map(lambda job: write(*job), jobs) for done in some]
        return [problem for problem in pool.map(publish, written) if problem]


def table_values(spark: SparkSession, written: list[WrittenTable]) -> DataFrame:
    """Every value that the stored tables hold, one row each, in the value column that fits its type.

    Tables of equal columns lie in one folder and are read together, so the
    plan grows with the number of distinct schemas, not of tables. In a column
    that mixes arrays with text, values that read as a JSON array count as such.
    """
    together: dict[tuple[str, tuple[ColumnSpec, ...]], list[WrittenTable]] = {}
    for table in written:
        together.setdefault((table.folder, table.specs), []).append(table)
    parts = [_values_of(spark, folder, specs, tables) for (folder, specs), tables in together.items()]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], VALUE_SCHEMA))


VALUE_SCHEMA = (
    "table_name string, UniqueId string, column_name string, data_type string, text_value string, json_value string,"
    " bigint_value bigint, double_value double, boolean_value boolean, time_value timestamp_ntz"
)
VALUE_COLUMNS = {"bigint": "bigint_value", "double": "double_value", "boolean": "boolean_value", "timestamp_ntz": "time_value"}


def _values_of(spark: SparkSession, folder: str, specs: tuple[ColumnSpec, ...], tables: list[WrittenTable]) -> DataFrame:
    def stored_value(spec: ColumnSpec) -> Column:
        return F.col("`" + spec.name.replace("`", "``") + "`")

    def cell(spec: ColumnSpec) -> Column:
        value = stored_value(spec)
        is_array = {"all": F.lit(True), "none": F.lit(False)}.get(spec.arrays, parse_json_array(value).isNotNull())
        values = {
            "text_value": F.when(~is_array, value) if spec.data_type == "string" else None,
            "json_value": F.when(is_array, value) if spec.data_type == "string" else None,
        } | {name: value if spec.data_type == kind else None for kind, name in VALUE_COLUMNS.items()}
        kinds = {f.name: f.dataType for f in StructType.fromDDL(VALUE_SCHEMA)}
        return F.struct(
            F.lit(spec.column_name).alias("column_name"),
            F.lit(spec.data_type).alias("data_type"),
            *[(F.lit(None).cast(kinds[n]) if v is None else v).alias(n) for n, v in values.items()],
            value.isNotNull().alias("held"),
        )

    names = spark.createDataFrame([(t.file_id, t.table_name) for t in tables], "_file long, table_name string")
    own_id = next((stored_value(s).cast("string") for s in specs if s.column_name == "UniqueId"), F.lit(None).cast("string"))
    rows = spark.read.parquet(folder).select(
        F.col(FILE_COLUMN).cast("long").alias("_file"), own_id.alias("UniqueId"), F.explode(F.array(*map(cell, specs))).alias("cell")
    )
    return (
        rows.where("cell.held").join(F.broadcast(names), "_file").select("table_name", "UniqueId", "cell.*").drop("held")
    )


def file_audit(status: DataFrame, names: DataFrame, profile: DataFrame) -> DataFrame:
    """One row per JSON file: table name, load status, rows and columns read and written, and why it was not loaded."""
    columns = profile.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if("utc_flagged").alias("utc_cleaned"),
        F.count_if(F.col("data_type") == "timestamp_ntz").alias("datetime_converted"),
    )
    joined = names.join(status.select(*VERSION, "status", "records", "first_bad_line"), VERSION, "left").join(columns, VERSION, "left")
    load_status = (
        F.when(F.col("collision"), F.lit("collision"))
        .when(F.col("status") == "error", F.lit("failed"))
        .when(F.col("status") == "empty", F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    loaded = load_status == "loaded"
    reason = (
        F.when(load_status == "collision", F.concat(F.lit("another file also gives table "), "table_name"))
        .when(load_status == "failed", F.concat(F.lit("no valid JSON"), F.coalesce(F.concat(F.lit(" at line "), "first_bad_line"), F.lit(""))))
        .when(load_status == "empty", F.lit("no records"))
    )
    return joined.select(
        *VERSION,
        "table_name",
        load_status.alias("status"),
        F.when(loaded, F.col("records")).cast("bigint").alias("rows_read"),
        F.when(loaded, F.coalesce(F.col("n_columns"), F.lit(0))).cast("bigint").alias("columns_read"),
        F.when(loaded, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
        F.when(loaded, F.coalesce(F.col("utc_cleaned"), F.lit(0))).cast("bigint").alias("utc_cleaned"),
        F.when(loaded, F.coalesce(F.col("datetime_converted"), F.lit(0))).cast("bigint").alias("datetime_converted"),
        reason.alias("reason"),
    )


def with_failed_writes(audit: DataFrame, problems: list[tuple[str, object, str]]) -> DataFrame:
    """The audit with the given versions marked as failed, nothing read or written, as far as it has such columns."""
    if not problems:
        return audit
    failed = audit.sparkSession.createDataFrame(problems, "path string, landed_at timestamp, problem string")
    bad = F.col("problem").isNotNull()
    values = {"status": F.lit("failed"), "rows_read": F.lit(None), "columns_read": F.lit(None), "rows_written": F.lit(0), "records": F.lit(None), "reason": F.col("problem")}
    kinds = {f.name: f.dataType for f in audit.schema}
    changed = {c: F.when(bad, v.cast(kinds[c])).otherwise(F.col(c)) for c, v in values.items() if c in kinds}
    return audit.join(failed, VERSION, "left").withColumns(changed).select(*audit.columns)


@dataclass
class DirectoryLoad:
    audit: DataFrame
    loaded: LoadedFiles


def load_directory(spark: SparkSession, lines: DataFrame, store: TableStore, write: bool = True, numbered: bool = False) -> DirectoryLoad:
    """Load every current JSON file of the inbox into its own table and audit each file.

    Files that fail, hold no records or share a table name with another file
    are reported and leave their earlier table untouched.
    """
    lines = spread(lines)
    names = stored(landing.table_name_map(landing.json_manifest(lines)), "names")
    loaded = analyse(spark, lines, names, numbered)
    audit = stored(file_audit(loaded.parsed.status, names, loaded.profile), "audit")
    if write:
        loaded.specs = collect_specs(loaded.profile)
        targets = [
            (r.path, r.landed_at, r.table_name)
            for r in audit.where(F.col("status") == "loaded").select(*VERSION, "table_name").collect()
        ]
        audit = with_failed_writes(audit, write_tables(store, loaded, targets))
        audit = store.replace(audit, "_load_audit")
    return DirectoryLoad(audit, loaded)


def loaded_versions(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("status") == "loaded").select(*VERSION)


def restrict(df: DataFrame, versions: DataFrame) -> DataFrame:
    return df.join(bounded_broadcast(versions.select(*VERSION), landing.VERSION_BROADCAST_LIMIT), VERSION, "left_semi")
