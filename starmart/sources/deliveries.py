"""Read CSV files whose headers and schemas vary from file to file.

Spark's CSV reader matches columns across files by position, and which records it drops depends on
the columns a query selects. This module parses each record against its own file's header instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from starmart.functions.text import (
    is_integer,
    nullify_tokens,
    parse_number,
    split_record,
)
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import (
    with_record_position,
    number_positioned_records,
    number_records,
)
from starmart.operators.sizing import is_small_by_stats, repartition_if_small
from starmart.scratch import checkpoint, materialize

OTHER_COLUMNS = "other_columns"

_HEADER_LINE = 1
_MALFORMED_COLUMNS = ("file_name", "line_no", "fault", "line_text")

# Ordered from narrowest to widest.
_CANDIDATE_TYPES = ("BIGINT", "DOUBLE", "STRING")

# Running aggregates over a file are partitioned into blocks of this many lines.
_BLOCK_LINES = 100_000


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read numbered lines from a file, directory or glob. Large files are split across tasks."""
    numbered = number_records(_scan(spark, path, line_sep), "line_no", per_file=True)
    return numbered.select("file_name", "line_no", "line_text")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records like ``read_lines``, but allow line breaks inside double-quoted fields.

    A line starts inside a quoted field if an odd number of quotes precede it in its file, so files
    remain splittable. A record takes the number of its first line and ends with LF or CRLF.
    """
    text = col("line_text")
    quote_parity = (octet_length(text) - octet_length(replace(text, lit('"')))) % 2
    with_parity = _with_running_aggregate(
        read_lines(spark, path, "\n"), F.sum, quote_parity
    )
    parity_sum = zeroifnull("_earlier_blocks") + col("_this_block")
    record_start = when((parity_sum - quote_parity) % 2 == 0, col("line_no"))
    lines = materialize(
        with_parity.select("file_name", "line_no", text, record_start.alias("start"))
    )

    forward_filled = _with_running_aggregate(lines, F.max, col("start"))
    is_single_line = isnotnull("start") & (quote_parity == 0)
    sorted_lines = sort_array(collect_list(struct("line_no", text)))["line_text"]
    multiline_records = (
        forward_filled.where(~is_single_line)
        .groupBy("file_name", coalesce("_this_block", "_earlier_blocks"))
        .agg(array_join(sorted_lines, "\n"))
    )
    records = lines.where(is_single_line).drop("start").union(multiline_records)
    return records.withColumn("line_text", regexp_replace(text, r"\r\z", ""))


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV files with one record per line, where ``missing`` tokens are read as null.

    ``lines`` has the columns ``file_name``, ``line_no`` (1 for the header) and ``line_text``.
    """

    lines: DataFrame
    missing: Sequence[str] = ("",)
    delimiter: str = ","

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's ``header`` as an array of column names; null if its quoting is malformed."""
        header_lines = self.lines.where(col("line_no") == _HEADER_LINE)
        headers = header_lines.select(
            "file_name", _fields(self.delimiter).alias("header")
        )
        return headers if is_small_by_stats(self.lines) else checkpoint(headers)

    def body(self) -> DataFrame:
        """Return all non-header lines."""
        return self.lines.where(col("line_no") != _HEADER_LINE)

    def malformed_lines(self) -> DataFrame:
        """Return the lines that ``read`` skips, with the parse error in ``fault``."""
        return (
            self._records(self.headers, "left")
            .where(isnotnull("fault"))
            .select(*_MALFORMED_COLUMNS)
        )

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read well-formed records as strings: ``file_name``, ``columns`` and ``other_columns``.

        Columns missing from a file are null. Extra fields, including repeats of a column name, are
        kept in ``other_columns`` as name-value pairs, so schema drift neither loses data nor
        changes the table's schema.
        """
        records = self._well_formed(_resolve_column_positions(self.headers, columns))
        return records.select("file_name", *_build_value_columns(columns, self.missing))

    def land(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the results of ``read`` and ``malformed_lines``, parsing each line only once."""
        records = self._records(
            _resolve_column_positions(self.headers, columns), "left"
        )
        return _split_malformed(
            materialize(_parse_records(records, ["line_no"], columns, self.missing)),
            columns,
        )

    def read_typed(self, max_columns: int = 200) -> DataFrame:
        """Like ``read``, but infer columns from the headers and cast each to its narrowest type.

        The ``max_columns`` most common names become columns, sorted by name. The rest stay in
        ``other_columns``, so no value is lost. A name that collides case-insensitively with a more
        common or reserved name gets a suffix '_2', '_3' and so on.
        """
        counts = (
            self.headers.select(explode("header").alias("name")).groupBy("name").count()
        )
        top_names = [
            name for name, _ in counts.orderBy(desc("count"), "name").take(max_columns)
        ]
        names = sorted(top_names)
        aliases = _deduplicate_column_names(top_names, {"file_name", OTHER_COLUMNS, ""})
        # Headers may contain arbitrary text, so use positional names until the final rename.
        temp_names = [f"_{index}" for index in range(len(names))]
        raw_df = self.read(names).toDF("file_name", *temp_names, OTHER_COLUMNS)
        (types,) = (
            raw_df.groupBy()
            .agg(array(*map(_infer_narrowest_type, map(col, temp_names))))
            .first()
        )
        casts = (
            col(name).cast(dtype) for name, dtype in zip(temp_names, types, strict=True)
        )
        typed_df = raw_df.select("file_name", *casts, OTHER_COLUMNS)
        return typed_df.toDF("file_name", *map(aliases.get, names), OTHER_COLUMNS)

    def column_types(self) -> DataFrame:
        """Infer the narrowest type and count the non-null values for each column of each file."""
        text = nullify_tokens(col("text"), self.missing)
        column_stats = (
            self._well_formed(self.headers)
            .select("file_name", posexplode("fields").alias("index", "text"))
            .groupBy("file_name", "index")
            .agg(
                _infer_narrowest_type(text).alias("inferred_type"),
                F.count(text).alias("value_count"),
            )
        )
        header_columns = self.headers.select(
            "file_name", posexplode("header").alias("index", "name")
        )
        return header_columns.join(column_stats, ["file_name", "index"], "left").select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            col("name").alias("column_name"),
            coalesce("inferred_type", lit("STRING")).alias("inferred_type"),
            zeroifnull("value_count").alias("value_count"),
        )

    def _records(self, headers: DataFrame, how: str) -> DataFrame:
        return _with_parse_errors(
            repartition_if_small(self.body()), headers, how, self.delimiter
        )

    def _well_formed(self, headers: DataFrame) -> DataFrame:
        return self._records(headers, "inner").where(isnull("fault"))


@dataclass(frozen=True)
class DeliveredFiles:
    """A ``Delivery`` ingested directly from a file, directory or glob.

    With ``multiline``, quoted fields may contain line breaks. This takes extra passes, and an
    unbalanced quote then corrupts the rest of its file rather than a single line.
    """

    spark: SparkSession
    path: str
    missing: Sequence[str] = ("",)
    delimiter: str = ","
    multiline: bool = False

    def land(self, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Like ``Delivery.land``, deriving line numbers from a single materialized, parsed copy."""
        if self.multiline:
            assembled_records = materialize(read_records(self.spark, self.path))
            return Delivery(assembled_records, self.missing, self.delimiter).land(
                columns
            )
        lines = with_record_position(_scan(self.spark, self.path))
        first_splits = lines.where("_split = 0").groupBy("file_name")
        headers = first_splits.agg(min_by("line_text", "_place").alias("line_text"))
        headers = materialize(
            headers.select("file_name", _fields(self.delimiter).alias("header"))
        )
        records = _with_parse_errors(
            lines, _resolve_column_positions(headers, columns), "left", self.delimiter
        )
        parsed = _parse_records(records, ["_split", "_place"], columns, self.missing)
        numbered = number_positioned_records(parsed, "line_no", per_file=True)
        return _split_malformed(numbered.where(col("line_no") != _HEADER_LINE), columns)


def _scan(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    return spark.read.schema("line_text STRING").text(path, lineSep=line_sep)


def _with_running_aggregate(
    lines: DataFrame, agg_func: Callable[[Column], Column], value: Column
) -> DataFrame:
    """Add a per-file running aggregate in two parts.

    ``_this_block`` covers the current block up to each line, and ``_earlier_blocks`` covers all
    preceding blocks.
    """
    block_keys = ["file_name", "_block"]
    with_block = lines.withColumn("_block", floor(col("line_no") / _BLOCK_LINES))
    block_totals = with_block.groupBy(*block_keys).agg(agg_func(value).alias("_total"))
    file_window = Window.partitionBy("file_name").orderBy("_block")
    prior_agg = agg_func(col("_total")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_agg = agg_func(value).over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    prior_totals = block_totals.withColumn("_earlier_blocks", prior_agg)
    return with_block.withColumn("_this_block", running_agg).join(
        prior_totals, block_keys
    )


def _fields(delimiter: str) -> Column:
    return split_record(col("line_text"), delimiter)


def _with_parse_errors(
    lines: DataFrame, headers: DataFrame, how: str, delimiter: str
) -> DataFrame:
    parse_error = (
        when(isnull("header"), "no_readable_header")
        .when(trim("line_text") == "", "blank")
        .when(isnull("fields"), "broken_quotes")
        .when(size("fields") != size("header"), "field_count")
    )
    records = lines.withColumn("fields", _fields(delimiter))
    return lookup_join(records, headers, ["file_name"], how).withColumn(
        "fault", parse_error
    )


def _resolve_column_positions(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the header indices of the requested columns (``wanted``) and the rest (``others``)."""
    header = col("header")
    indices = transform(
        lit(list(columns)), lambda name: array_position(header, name) - 1
    )
    extra_indices = array_except(sequence(lit(0), size(header) - 1), "wanted")
    return headers.withColumn("wanted", indices.cast("array<int>")).withColumn(
        "others", extra_indices
    )


def _build_value_columns(
    columns: Sequence[str], null_tokens: Sequence[str]
) -> list[Column]:
    def get_value(index: Column) -> Column:
        return nullify_tokens(get("fields", index), null_tokens)

    def get_named_value(index: Column) -> Column:
        return struct(
            col("header")[index].alias("name"), get_value(index).alias("value")
        )

    requested = (
        get_value(col("wanted")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    return [*requested, transform("others", get_named_value).alias(OTHER_COLUMNS)]


def _parse_records(
    records: DataFrame,
    position_columns: Sequence[str],
    columns: Sequence[str],
    null_tokens: Sequence[str],
) -> DataFrame:
    malformed_text = when(isnotnull("fault"), col("line_text")).alias("line_text")
    return records.select(
        "file_name",
        *position_columns,
        "fault",
        malformed_text,
        *_build_value_columns(columns, null_tokens),
    )


def _split_malformed(
    parsed: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    value_columns = (parsed[f"`{name}`"] for name in (*columns, OTHER_COLUMNS))
    well_formed = parsed.where(isnull("fault")).select("file_name", *value_columns)
    return well_formed, parsed.where(isnotnull("fault")).select(*_MALFORMED_COLUMNS)


def _deduplicate_column_names(
    names: Sequence[str], used_names: set[str]
) -> dict[str, str]:
    aliases = {}
    for name in names:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        aliases[name] = next(
            alias for alias in candidates if alias.lower() not in used_names
        )
        used_names = used_names | {aliases[name].lower()}
    return aliases


def _infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits all values, or 'STRING' if none exist."""
    is_number = isnotnull(parse_number(text))
    type_index = when(is_integer(text), 0).when(is_number, 1).when(text.isNotNull(), 2)
    return coalesce(get(lit(list(_CANDIDATE_TYPES)), F.max(type_index)), lit("STRING"))
