"""Validating readers for CSV and TSV files with a header row.

The readers operate on a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so a file can be split
across tasks and each bad record can be traced to its source line. An unquoted empty field is null and ``""`` is
an empty string.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_and,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnull,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chartmill.functions.fields import (
    field_text,
    has_leading_zero,
    parse_as,
    split_raw_fields,
)
from chartmill.operators.frames import with_columns_evaluated_once, quoted
from chartmill.operators.joins import join_parent, lookup_join
from chartmill.operators.ordering import with_position
from chartmill.scratch import materialize
from chartmill.sources.files import UNREAD

# Candidate types for schema inference, narrowest first. String is the fallback.
INFERABLE_TYPES = ("int", "bigint", "double", "date")


@dataclass(frozen=True)
class RecordFormat:
    """Format of a delimited file: separator, ordered column names and types, and date and number parsing options."""

    separator: str
    columns: Mapping[str, str]
    date_style: str = "ISO"
    finite_only: bool = True

    @property
    def header(self) -> str:
        """The expected header line."""
        return self.separator.join(self.columns)

    def with_types(self, overrides: Mapping[str, str]) -> "RecordFormat":
        """Return a copy of this format with the given column types overridden."""
        if unknown_columns := set(overrides) - set(self.columns):
            raise ValueError(f"the files have no columns {sorted(unknown_columns)}")
        return replace(self, columns={**self.columns, **overrides})


def _is_header() -> Column:
    return col("line_no") == 1


def _with_fields(lines: DataFrame, separator: str) -> DataFrame:
    return with_columns_evaluated_once(
        lines, {"_fields": split_raw_fields(col("line_text"), separator)}
    )


def has_unbalanced_quotes() -> Column:
    """Return whether a line has an odd number of quotes, which marks the start or end of a multiline record."""
    text = col("line_text")
    return (octet_length(text) - octet_length(F.replace(text, lit('"')))) % 2 == 1


def join_quoted_lines(lines: DataFrame, odd_quotes: str | None = None) -> DataFrame:
    """Merge the lines of records with quoted line breaks, and strip each record's trailing CR.

    The input must be split on LF only. A multiline record spans from one line with unbalanced quotes to the next
    and keeps its first line number. Only the lines of these records are shuffled. If a file has an odd number of
    unbalanced lines, the last one is left unmerged and fails parsing.
    ``odd_quotes`` names a precomputed :func:`has_unbalanced_quotes` column, which avoids scanning every line's text.
    """
    text = col("line_text")
    is_boundary = col(odd_quotes) if odd_quotes else has_unbalanced_quotes()
    boundaries = materialize(lines.filter(is_boundary).select("file_name", "line_id"))
    records = lines.select("file_name", "line_no", text)
    if not boundaries.isEmpty():
        per_file = boundaries.groupBy("file_name").agg(
            count("*").alias("n_ends"), F.max("line_id").alias("line_id")
        )
        paired_boundaries = boundaries.join(
            per_file.filter("n_ends % 2 = 1"), "line_id", "left_anti"
        )
        ranked_boundaries = with_position(
            paired_boundaries, ["line_id"], "rank", start=0
        )
        spans = ranked_boundaries.groupBy(shiftright("rank", 1).alias("record")).agg(
            sequence(F.min("line_id"), F.max("line_id")).alias("line_ids")
        )
        line_to_record = materialize(
            spans.select("record", explode("line_ids").alias("line_id"))
        )
        tagged_lines = lookup_join(
            lines, line_to_record, ["line_id"], "left", spread_by=["line_id"]
        )
        record_text = array_join(
            sort_array(collect_list(struct("line_no", text)))["line_text"], "\n"
        )
        merged = (
            tagged_lines.dropna(subset="record")
            .groupBy("record", "file_name")
            .agg(F.min("line_no"), record_text)
        )
        records = (
            tagged_lines.filter(isnull("record"))
            .select(*records.columns)
            .union(merged.drop("record"))
        )
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.withColumn("line_text", stripped_text)


def parse_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse non-header lines into typed columns and add ``reason``, which is null for valid records.

    The reason is ``fields`` for malformed quoting or a wrong field count, otherwise ``date``, ``number`` or
    ``boolean`` for a value that cannot be parsed as its type. It is ``not_read`` for a file that Spark cannot open.
    """
    return _parse_lines(lines.filter(~_is_header()), record_format).drop("_fields")


def _parse_lines(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    columns = record_format.columns
    fields = col("_fields")
    if conflicts := {*lines.columns, "reason"}.intersection(map(str.lower, columns)):
        raise ValueError(
            f"the field names {sorted(conflicts)} are taken by the columns that describe a line"
        )
    raw_fields = {name: get(fields, position) for position, name in enumerate(columns)}
    parse_options = record_format.date_style, record_format.finite_only
    # Parsing references each field several times, so put the unquoted text in a column to unquote it only once.
    unquoted_names = {
        name: f"_unquoted_{position}" for position, name in enumerate(columns)
    }
    tokenized = _with_fields(lines, record_format.separator)
    unquoted = tokenized.withColumns(
        {unquoted_names[name]: field_text(raw_fields[name]) for name in columns}
    )
    typed_columns = {
        name: parse_as(col(unquoted_names[name]), columns[name], *parse_options)
        for name in columns
    }
    records = with_columns_evaluated_once(unquoted, typed_columns).drop(
        *unquoted_names.values()
    )

    reason = when(col("line_no") == UNREAD, "not_read")
    reason = reason.when(~array_size(fields).eqNullSafe(len(columns)), "fields")
    reason_by_type = {"date": "date", "timestamp_ntz": "date", "boolean": "boolean"}
    type_checks = [
        (reason_by_type.get(dtype, "number"), name)
        for name, dtype in columns.items()
        if dtype != "string"
    ]
    for reason_code, name in sorted(type_checks):
        reason = reason.when(
            (raw_fields[name] != "") & col(quoted(name)).isNull(), reason_code
        )
    return records.withColumn("reason", reason)


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return records.filter(col("reason").isNull()).drop("reason")


def get_bad_records(records: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``reason`` and ``line_text`` for the records that failed to parse."""
    return records.filter(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def summarize_bad_files(records: DataFrame) -> DataFrame:
    """Return the bad record count and the first bad record for each file that has any."""
    first_bad_record = F.min(struct("line_no", "reason", "line_text")).alias("first")
    per_file = (
        get_bad_records(records)
        .groupBy("file_name")
        .agg(count("*").alias("n_bad"), first_bad_record)
    )
    return per_file.select("file_name", "n_bad", "first.*")


def find_header_mismatches(lines: DataFrame, header: str) -> DataFrame:
    """Return each file that does not start with the expected header, along with its actual first line."""
    first_line = when(_is_header(), col("line_text"))
    per_file = lines.groupBy("file_name").agg(
        bool_and(first_line == header).alias("expected"),
        F.min(first_line).alias("line_text"),
    )
    mismatches = per_file.filter(~col("expected").eqNullSafe(True))
    return mismatches.select(
        "file_name", lit(1).alias("line_no"), lit("header").alias("reason"), "line_text"
    )


def exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Drop the lines that belong to any of the given files."""
    return join_parent(
        lines,
        files.select("file_name"),
        ["file_name"],
        "left_anti",
        spread_by=["line_no"],
    )


def _explode_cells(lines: DataFrame, separator: str) -> DataFrame:
    fields = col("_fields")
    cells = _with_fields(lines, separator).select(
        "file_name",
        size(fields).alias("n_fields"),
        posexplode(fields).alias("index", "raw"),
    )
    return cells.withColumns(
        {"position": col("index") + 1, "text": field_text(col("raw"))}
    ).drop("index", "raw")


def _compatible_types_mask(candidates: Sequence[str], column: str = "text") -> Column:
    """Aggregate a column into a bitmask of the candidate types compatible with all its values.

    The result is null if there are no non-null values. Parsing stops at a value's first compatible type, since
    any wider numeric types are then compatible too.
    """

    def build_widening_mask(start: int) -> int:
        is_date = candidates[start] == "date"
        return sum(
            1 << bit
            for bit, name in enumerate(candidates)
            if bit >= start and (name == "date") == is_date
        )

    text = col(column)
    mask = when(text.isNull(), None)
    for position, name in enumerate(candidates):
        mask = mask.when(
            parse_as(text, name).isNotNull(), build_widening_mask(position)
        )
    return bit_and(mask.otherwise(0))


def _inferred_type(type_mask: Column, candidates: Sequence[str]) -> Column:
    compatible_types = (
        when(type_mask.bitwiseAND(1 << bit) != 0, name)
        for bit, name in enumerate(candidates)
    )
    return coalesce(*compatible_types, lit("string"))


def infer_format(
    lines: DataFrame, separator: str, overrides: Mapping[str, str] | None = None
) -> RecordFormat | None:
    """Infer the format of files that share a header, taking names from the header and types from all values.

    ``overrides`` sets explicit types for specific columns, such as codes with leading zeros. Only ISO
    dates are inferred, since other formats are ambiguous. Returns None if there are no files.
    """
    header = transform(split_raw_fields(col("line_text"), separator), field_text)
    headers = [
        names
        for (names,) in lines.filter(_is_header())
        .select(header)
        .distinct()
        .limit(2)
        .collect()
    ]
    if not headers:
        return None
    if (
        len(headers) > 1
        or not headers[0]
        or not all(headers[0])
        or len(set(headers[0])) < len(headers[0])
    ):
        raise ValueError(
            f"the files need one header of distinct names, but have {headers}"
        )

    (names,) = headers
    cells = _explode_cells(lines.filter(~_is_header()), separator).filter(
        col("n_fields") == len(names)
    )
    inferred_types = dict(
        cells.groupBy("position")
        .agg(_inferred_type(_compatible_types_mask(INFERABLE_TYPES), INFERABLE_TYPES))
        .collect()
    )
    types = {
        name: inferred_types.get(position, "string")
        for position, name in enumerate(names, 1)
    }
    return RecordFormat(separator, types).with_types(overrides or {})


def profile_lines(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Profile the lines in a single pass for file validation and type inference.

    Headers and bad records keep their ``line_no``, ``reason`` and ``line_text``, so the result can be passed to
    :func:`summarize_bad_files` and :func:`find_header_mismatches`. Each file's valid records are aggregated into
    one row, whose ``fitting`` array holds each column's compatible-type bitmask for :func:`infer_types_from_profile`.
    """
    parsed = _parse_lines(lines, record_format).withColumn(
        "reason", when(~_is_header(), col("reason"))
    )
    is_valid = ~_is_header() & col("reason").isNull()
    line_columns = {
        name: when(~is_valid, col(name)) for name in ("line_no", "line_text")
    }
    positions = range(len(record_format.columns))
    text_columns = {
        f"_text_{position}": when(is_valid, field_text(get("_fields", position)))
        for position in positions
    }
    type_masks = array(
        *(_compatible_types_mask(INFERABLE_TYPES, name) for name in text_columns)
    ).alias("fitting")
    return (
        parsed.withColumns(line_columns | text_columns)
        .groupBy("file_name", "reason", *line_columns)
        .agg(type_masks)
    )


def infer_types_from_profile(
    profile: DataFrame, column_names: Sequence[str]
) -> dict[str, str]:
    """Map each column name to the narrowest type compatible with all valid records.

    ``profile`` is the output of :func:`profile_lines`. Returns an empty dict if there are no files.
    """
    type_masks = (
        bit_and(col("fitting")[position]) for position in range(len(column_names))
    )
    n_rows, *types = profile.agg(
        count("*"), *(_inferred_type(mask, INFERABLE_TYPES) for mask in type_masks)
    ).first()
    return dict(zip(column_names, types, strict=True)) if n_rows else {}


def infer_types_by_file(
    lines: DataFrame, separator: str, candidates: Sequence[str] = INFERABLE_TYPES
) -> DataFrame:
    """Return ``inferred_type``, ``n_present`` and ``n_leading_zero`` for each column of each file.

    Records whose field count differs from their file's header are ignored. Records are aggregated by field
    count first, so that headers are joined to the aggregates rather than to individual records.
    """
    join_keys = ["file_name", "n_fields", "position"]
    headers = (
        _explode_cells(lines.filter(_is_header()), separator)
        .groupBy(*join_keys)
        .agg(F.min("text").alias("column_name"))
    )
    column_stats = (
        _explode_cells(lines.filter(~_is_header()), separator)
        .groupBy(*join_keys)
        .agg(
            _compatible_types_mask(candidates).alias("fitting"),
            count("text").alias("n_present"),
            count_if(has_leading_zero(col("text"))).alias("n_leading_zero"),
        )
    )
    return headers.join(column_stats, join_keys, "left").select(
        "file_name",
        "position",
        "column_name",
        _inferred_type(col("fitting"), candidates).alias("inferred_type"),
        *(
            coalesce(metric, lit(0)).alias(metric)
            for metric in ("n_present", "n_leading_zero")
        ),
    )
