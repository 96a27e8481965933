"""JSON files landed in an inbox, stored as one row per line.

The landing table has one row per (path, landed_at, line_no). A *version* of
a file is all lines of one (path, landed_at); the *current* file of a path is
its latest version. Content is the lines joined by newlines in line order.

Reading a version follows one rule for both layouts:

* if the trimmed content is exactly one JSON value, the layout is
  ``document``: an object is one record, an array gives one per element;
* otherwise every non-blank line must be a JSON object (or an array of
  objects) and gives its records; the layout is ``lines``;
* otherwise the version fails.

Lines are parsed independently and in parallel. Content is assembled per
version only for versions with two or more non-blank lines that are not all
valid records and mostly no complete values, which is the only case where a
multi-line document can exist;
such a document is one value and cannot be split, as with Spark's own
multi-line JSON reader. Records are numbered in file order with a blocked
prefix sum, so no version's lines are sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.json import mark_long_integers, null_safe_size, parse_json_array, parse_json_value, schema_kind, variant_kind
from tarmac.sources.tables import bounded_broadcast, keep_last_repeated_key

VERSION = ["path", "landed_at"]
# Lines per block when numbering records in file order.
NUMBERING_BLOCK = 8192
# More records than one line can hold: a VARIANT's size limit leaves room for fewer.
RECORDS_PER_LINE = 1 << 25
# Largest number of file versions a lookup table may hold and still be broadcast.
VERSION_BROADCAST_LIMIT = 1_000_000


def is_json_path(path: Column) -> Column:
    """Keys the loader picks up: ending in '.json', case-sensitive."""
    return path.endswith(".json")


def table_name_of(path: Column) -> Column:
    """Target table: the part after the last '/', every '.json' removed, lower-cased."""
    return F.lower(F.replace(F.substring_index(path, "/", -1), F.lit(".json"), F.lit("")))


def version_sizes(lines: DataFrame) -> DataFrame:
    """Per version: number of lines and UTF-8 bytes of its newline-joined content."""
    return lines.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum(F.octet_length("text")) + F.count(F.lit(1)) - 1).cast("bigint").alias("n_bytes"),
    )


def latest_landing(lines: DataFrame) -> DataFrame:
    """Per path: latest landed_at, number of versions, and lines and bytes of the latest version."""
    sizes = version_sizes(lines)
    per_path = sizes.groupBy("path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("n_lines", "n_bytes"), "landed_at").alias("latest"),
    )
    return per_path.select("path", "landed_at", "versions", "latest.n_lines", "latest.n_bytes")


def current_versions(lines: DataFrame) -> DataFrame:
    """(path, landed_at) of the latest version of every path."""
    return lines.groupBy("path").agg(F.max("landed_at").alias("landed_at"))


def json_manifest(lines: DataFrame) -> DataFrame:
    """Current JSON files: path and landed_at of the current version."""
    return current_versions(lines.where(F.col("path").isNotNull())).where(is_json_path(F.col("path")))


def table_name_map(files: DataFrame) -> DataFrame:
    """Target table name per JSON file and whether another file maps to the same name."""
    named = files.withColumn("table_name", table_name_of(F.col("path")))
    shared = named.groupBy("table_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(shared, "table_name").select(
        "path", "landed_at", "table_name", (F.col("_n") > 1).alias("collision")
    )


def lines_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """The lines of the given versions (semi-join; the version list is size-checked for broadcast)."""
    keys = bounded_broadcast(versions.select(*VERSION), VERSION_BROADCAST_LIMIT)
    return lines.join(keys, VERSION, "left_semi")


def _object_size(value: Column) -> Column:
    return null_safe_size(F.try_variant_get(value, "$", "map<string,variant>"))


def _records_of(value: Column) -> Column:
    """The records a parsed value gives: an object alone, or an array's elements."""
    kind = variant_kind(value)
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.when(kind == "OBJECT", F.array(value)).when(kind == "ARRAY", elements)


# Stands for any number of levels from three.
MANY_LEVELS = 3


def object_levels(schema: Column) -> Column:
    """Upper bound, from a VARIANT's schema, for the levels of objects directly within objects: 1, 2 or ``MANY_LEVELS``.

    Arrays are leaves, whatever they hold. Spark quotes key names that could hold brackets.
    """
    inner = "(?s)OBJECT<.*OBJECT<"
    plain = F.when(schema.contains("`"), F.regexp_replace(schema, "`(?:[^`]|``)*+`", "key")).otherwise(schema)
    without_lists = F.regexp_replace(plain, r"ARRAY<(OBJECT<[^<>]*>|[^<>]*)>", "ARRAY")
    without_flat = F.regexp_replace(without_lists, r"OBJECT<[^<>]*>", "FLAT")
    return (
        F.when(schema.isNull() | ~without_lists.rlike(inner), F.lit(1))
        .when(without_flat.rlike(inner), F.lit(MANY_LEVELS))
        .otherwise(F.lit(2))
    )


def line_facts(lines: DataFrame) -> DataFrame:
    """Per line: its parsed value, whether it is blank or a valid record line, its levels of objects and its records.

    Value, schema and kind are columns of their own, one step after the other,
    so that each is computed once. ``n_keyed`` counts records with a key.
    """
    value, schema, kind = F.col("value"), F.col("schema"), F.col("kind")
    parsed = lines.select(*lines.columns, parse_json_value(mark_long_integers(F.col("text"))).alias("value"))
    parsed = parsed.select("*", F.schema_of_variant(value).alias("schema"))
    parsed = parsed.select("*", schema_kind(schema).alias("kind"), F.col("text").rlike(r"^\s*$").alias("blank"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    objects_only = F.forall(elements, lambda e: F.coalesce(variant_kind(e) == "OBJECT", F.lit(False)))
    facts = parsed.select(
        "*",
        F.coalesce(F.col("blank") | (kind == "OBJECT") | ((kind == "ARRAY") & objects_only), F.lit(False)).alias(
            "record_line"
        ),
        F.when(kind == "OBJECT", F.lit(1)).when(kind == "ARRAY", F.size(elements)).otherwise(F.lit(0)).alias("n_records"),
    )
    return facts.select(
        *VERSION,
        "line_no",
        "value",
        object_levels(schema).alias("levels"),
        "blank",
        F.when(kind == "OBJECT", F.lit(3)).when(kind == "ARRAY", F.lit(2)).when(kind.isNotNull(), F.lit(1)).alias(
            "kind_code"
        ),
        "record_line",
        "n_records",
        # Record lines hold objects or arrays of objects, so one of their records has a
        # key exactly when the text holds a quote. Keys are counted (a map per record)
        # only for others, such as a one-line array of strings read as a document.
        F.when(F.col("record_line"), F.col("text").contains('"').cast("int"))
        .otherwise(_record_counts(_records_of(value))[1])
        .alias("n_keyed"),
    )


def _record_counts(records: Column) -> tuple[Column, Column]:
    n = F.coalesce(null_safe_size(records), F.lit(0))
    keyed = F.coalesce(
        null_safe_size(F.filter(records, lambda r: F.coalesce(_object_size(r), F.lit(0)) > 0)), F.lit(0)
    )
    return n, keyed


@dataclass
class ParsedFiles:
    """Parse results for a set of file versions.

    ``status`` has one row per version with ``layout`` ('document', 'lines' or
    NULL), ``status`` ('ok', 'empty', 'error'), ``records``, plus the
    per-layout views used by the single-layout readers: ``lines_ok``,
    ``lines_records``, ``document_ok``, ``document_records``, and
    ``first_bad_line``, ``n_lines`` and ``levels`` (an upper bound for the levels
    of objects in its records, see ``object_levels``).

    ``records`` has one row per record of each readable version:
    (path, landed_at, record_no, record VARIANT). Numbered records count from
    1; others also carry ``file_id``, and their record_no only keeps file order.
    """

    status: DataFrame
    records: DataFrame


def _keep(df: DataFrame, name: str) -> DataFrame:
    return df


def file_id() -> Column:
    """A number that stands for a file version in folder names."""
    return F.xxhash64(*VERSION)


def parse_versions(
    lines: DataFrame, stage: Callable[[DataFrame, str], DataFrame] | None = None, numbered: bool = True
) -> ParsedFiles:
    """Parse every version present in ``lines`` under the document-or-lines rule.

    ``stage`` may store intermediate results (the parsed lines, assembled
    documents and the status) so that later steps read them instead of
    parsing the text again; without it everything stays one lazy plan.
    Numbering records costs a shuffle of them all; without ``numbered`` they
    are read where their lines are stored, and the stored lines must then have
    a ``file_id``.
    """
    keep_last_repeated_key(lines.sparkSession)
    staged, stage = stage is not None, stage or _keep
    facts = stage(line_facts(lines), "lines")
    n_rec, n_keyed = F.col("n_records"), F.col("n_keyed")
    per_version = facts.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("blank")).alias("n_nonblank"),
        F.coalesce(F.bool_and("record_line"), F.lit(True)).alias("lines_ok"),
        F.min(F.when(~F.col("record_line"), F.col("line_no"))).alias("first_bad_line"),
        F.sum(F.when(F.col("record_line"), n_rec).otherwise(0)).cast("bigint").alias("lines_records"),
        F.sum(F.when(F.col("record_line"), n_keyed).otherwise(0)).cast("bigint").alias("lines_keyed"),
        # The only non-blank line, for versions that have exactly one.
        F.max(F.when(~F.col("blank"), F.col("kind_code"))).alias("single_kind_code"),
        F.max(F.when(~F.col("blank"), n_rec)).cast("bigint").alias("single_records"),
        F.max(F.when(~F.col("blank"), n_keyed)).cast("bigint").alias("single_keyed"),
        F.count_if(F.col("kind_code").isNotNull()).alias("n_values"),
        F.max("levels").alias("line_levels"),
    )
    per_version = stage(per_version, "versions")

    # Multi-line versions that are not valid JSON Lines: try them as one document,
    # unless more than every other line is a complete value. Two of them then follow
    # each other with no comma between, which no document allows, so a large file of
    # lines with a few broken ones is never assembled.
    follow = F.col("n_values") * 2 > F.col("n_nonblank") + 1
    not_lines = (F.col("n_nonblank") >= 2) & ~F.col("lines_ok") & ~follow
    candidates = per_version.where(not_lines).select(*VERSION)
    no_documents = staged and candidates.isEmpty()
    # Joins against lists derived from the parse are left to AQE, which sees
    # their measured size at runtime; a count here would parse every line twice.
    assembled = (
        (lines.where(F.lit(False)) if no_documents else lines.join(candidates, VERSION, "left_semi"))
        .groupBy(*VERSION)
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_lines"))
        .select(*VERSION, mark_long_integers(F.concat_ws("\n", F.transform("_lines", lambda x: x["text"]))).alias("text"))
        .withColumn("elements", parse_json_array(F.col("text")))
        .withColumn("doc", F.when(F.col("elements").isNull(), parse_json_value(F.col("text"))))
        .select(
            *VERSION,
            F.when(F.col("elements").isNotNull(), F.lit("ARRAY")).otherwise(variant_kind(F.col("doc"))).alias("doc_kind"),
            F.coalesce("elements", _records_of(F.col("doc"))).alias("recs"),
        )
    )
    assembled = assembled if no_documents else stage(assembled, "documents")
    d_rec, d_keyed = _record_counts(F.col("recs"))
    documents = assembled.select(
        *VERSION,
        "doc_kind",
        d_rec.cast("bigint").alias("doc_records"),
        d_keyed.cast("bigint").alias("doc_keyed"),
        F.array_max(F.transform("recs", lambda r: object_levels(F.schema_of_variant(r)))).alias("document_levels"),
    )

    # The kind is aggregated as a number so the per-version aggregate keeps
    # fixed-width buffers and runs as a hash aggregate.
    per_version = per_version.withColumn(
        "single_kind",
        F.when(F.col("single_kind_code") == 3, F.lit("OBJECT"))
        .when(F.col("single_kind_code") == 2, F.lit("ARRAY"))
        .when(F.col("single_kind_code") == 1, F.lit("SCALAR")),
    )
    joined = per_version.join(documents, VERSION, "left")
    single = F.col("n_nonblank") == 1
    doc_kind = F.when(single, F.col("single_kind")).otherwise(F.col("doc_kind"))
    document_ok = doc_kind.isNotNull()
    document_records = F.when(single, F.col("single_records")).otherwise(F.col("doc_records"))
    document_keyed = F.when(single, F.col("single_keyed")).otherwise(F.col("doc_keyed"))
    layout = F.when(document_ok, F.lit("document")).when(F.col("lines_ok"), F.lit("lines"))
    records = F.when(document_ok, document_records).when(F.col("lines_ok"), F.col("lines_records"))
    keyed = F.when(document_ok, document_keyed).when(F.col("lines_ok"), F.col("lines_keyed"))
    readable = layout.isNotNull() & ~(document_ok & ~doc_kind.isin("OBJECT", "ARRAY"))
    status_col = (
        F.when(~readable, F.lit("error"))
        .when((records == 0) | (keyed == 0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    status = joined.select(
        *VERSION,
        layout.alias("layout"),
        status_col.alias("status"),
        F.when(readable, records).alias("records"),
        F.col("lines_ok"),
        F.when(F.col("lines_ok"), F.col("lines_records")).alias("lines_records"),
        (document_ok & doc_kind.isin("OBJECT", "ARRAY")).alias("document_ok"),
        F.when(document_ok & doc_kind.isin("OBJECT", "ARRAY"), document_records).alias("document_records"),
        "first_bad_line",
        "n_lines",
        F.greatest("line_levels", "document_levels").alias("levels"),
        ((F.col("n_nonblank") >= 2) & F.col("doc_kind").isNotNull()).alias("from_document"),
    )
    status = stage(status, "status")

    # Records of versions read line by line (including single-line documents).
    readable_lines = status.where((F.col("status") != "error") & ((F.col("layout") == "lines") | _single_line_document()))
    readable_facts = facts.join(readable_lines.select(*VERSION), VERSION, "left_semi")
    from_lines = _number_line_records(readable_facts) if numbered else _ordered_line_records(readable_facts)
    multi_docs = status.where((F.col("status") != "error") & (F.col("layout") == "document") & ~_single_line_document())
    from_docs = (
        assembled.join(multi_docs.select(*VERSION), VERSION, "left_semi")
        .select(*VERSION, F.posexplode("recs").alias("_idx", "record"))
        .select(*VERSION, (F.col("_idx") + 1).cast("bigint").alias("record_no"), "record")
    )
    from_docs = from_docs if numbered else from_docs.withColumn("file_id", file_id())
    records = from_lines if no_documents else from_lines.unionByName(from_docs)
    return ParsedFiles(status.drop("from_document"), records)


def _single_line_document() -> Column:
    """Documents that came from a version's only non-blank line (read with the lines)."""
    return (F.col("layout") == "document") & ~F.col("from_document")


def _ordered_line_records(facts: DataFrame) -> DataFrame:
    """Each line's records with a number that grows in file order (line, then element) but leaves gaps."""
    exploded = facts.where(~F.col("blank")).select(
        *VERSION, "file_id", "line_no", F.posexplode(_records_of(F.col("value"))).alias("_idx", "record")
    )
    return exploded.select(*VERSION, (F.col("line_no") * RECORDS_PER_LINE + F.col("_idx")).alias("record_no"), "record", "file_id")


def _number_line_records(facts: DataFrame) -> DataFrame:
    """Explode each line's records and number them in file order (line, then element).

    Numbering is a prefix sum over lines: per-block totals are summed in a
    small window over blocks, and lines are ranked only within their block.
    """
    recs = facts.where(~F.col("blank")).select(
        *VERSION, "line_no", _records_of(F.col("value")).alias("recs")
    ).withColumn("n", F.coalesce(null_safe_size(F.col("recs")), F.lit(0)).cast("bigint"))
    recs = recs.withColumn("block", F.floor(F.col("line_no") / F.lit(NUMBERING_BLOCK)))
    blocks = recs.groupBy(*VERSION, "block").agg(F.sum("n").alias("block_n"))
    block_order = Window.partitionBy(*VERSION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("block_offset", F.coalesce(F.sum("block_n").over(block_order), F.lit(0)))
    in_block = Window.partitionBy(*VERSION, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    lined = recs.withColumn("line_offset", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
    numbered = lined.join(offsets.select(*VERSION, "block", "block_offset"), [*VERSION, "block"])
    exploded = numbered.select(
        *VERSION,
        (F.col("block_offset") + F.col("line_offset")).alias("base"),
        F.posexplode("recs").alias("_idx", "record"),
    )
    return exploded.select(*VERSION, (F.col("base") + F.col("_idx") + 1).cast("bigint").alias("record_no"), "record")
