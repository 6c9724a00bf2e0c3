"""Read SAS transport (XPORT version 5) files into a single DataFrame.

Headers are validated with Spark expressions. Observations are fixed-width, so each valid file is then
split into blocks on observation boundaries and decoded sequentially in the task that read it.
All files are read by Spark itself, so a file larger than 2 GB fails the job.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    conv,
    desc,
    explode,
    forall,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    rtrim,
    sequence,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from chartmill.operators.frames import with_columns_evaluated_once, given, quoted
from chartmill.scratch import materialize
from chartmill.session import limit_arrow_batches
from chartmill.sources import xport_decoding

cloudpickle.register_pickle_by_value(xport_decoding)

BLOCK_BYTES = 4 * 1024**2

# Layout per the XPORT spec: 80-byte header records, one descriptor per variable, then the observations.
_RECORD_BYTES = 80
_HEADER_OFFSETS = {"MEMBER": 240, "DSCRPTR": 320, "NAMESTR": 560}
_VARIABLE_COUNT_OFFSET = 614
_DESCRIPTORS_OFFSET = 640
_DESCRIPTOR_BYTES = 140
_NUMERIC, _TEXT = 1, 2


@dataclass(frozen=True)
class Variable:
    """A numeric or character column of a transport file."""

    name: str
    numeric: bool = True


def _header_record(kind: str) -> Column:
    return lit(f"HEADER RECORD*******{kind:8}HEADER RECORD!!!!!!!".encode())


def _slice_bytes(content: Column, offset: Column | int, length: Column | int) -> Column:
    return substring(content, lit(offset + 1).cast("int"), lit(length).cast("int"))


def _decode_latin1(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def _parse_descriptor(descriptor: Column) -> Column:
    def read_uint(offset: int, length: int) -> Column:
        return conv(F.hex(_slice_bytes(descriptor, offset, length)), 16, 10).cast(
            "bigint"
        )

    return struct(
        lower(rtrim(_decode_latin1(_slice_bytes(descriptor, 8, 8)))).alias("name"),
        read_uint(0, 2).alias("kind"),
        read_uint(4, 2).alias("width"),
        read_uint(84, 4).alias("offset"),
    )


def _header_and_tail(content: Column) -> Column:
    """Extract the header bytes and file metadata needed for validation and decoding."""
    count_digits = regexp_substr(
        _decode_latin1(_slice_bytes(content, _VARIABLE_COUNT_OFFSET, 4)),
        lit("[0-9]{4}"),
    )
    n_variables = coalesce(count_digits.cast("int"), lit(0))
    n_bytes = F.length(content).cast("bigint")
    data_start = _DESCRIPTORS_OFFSET + _RECORD_BYTES * (
        ceil(n_variables * _DESCRIPTOR_BYTES / _RECORD_BYTES) + 1
    )
    tail = _slice_bytes(
        content,
        least(n_bytes, greatest(data_start, n_bytes - _RECORD_BYTES + 1)),
        _RECORD_BYTES,
    )

    def get_descriptor(_: Column, index: Column) -> Column:
        return _slice_bytes(
            content, _DESCRIPTORS_OFFSET + _DESCRIPTOR_BYTES * index, _DESCRIPTOR_BYTES
        )

    return struct(
        n_bytes.alias("n_bytes"),
        transform(
            transform(array_repeat(lit(0), n_variables), get_descriptor),
            _parse_descriptor,
        ).alias("variables"),
        data_start.alias("data_start"),
        _slice_bytes(content, 0, data_start).alias("head"),
        F.length(regexp_extract(_decode_latin1(tail), r" *\z", 0)).alias("padding"),
        _slice_bytes(content, _DESCRIPTORS_OFFSET, n_bytes)
        .contains(_header_record("MEMBER"))
        .alias("second_dataset"),
    )


def _judged(file: Column) -> Column:
    n_bytes, variables, data_start, header = (
        file[name] for name in ("n_bytes", "variables", "data_start", "head")
    )

    def has_header(kind: str, offset: Column | int) -> Column:
        return _slice_bytes(header, offset, _RECORD_BYTES).startswith(
            _header_record(kind)
        )

    def validate_layout(row_bytes: Column) -> Column:
        def is_valid_var(variable: Column) -> Column:
            kind, width = variable["kind"], variable["width"]
            has_valid_type = ((kind == _NUMERIC) & width.between(2, 8)) | (
                (kind == _TEXT) & (width > 0)
            )
            return has_valid_type & (variable["offset"] + width <= row_bytes)

        n_obs = ceil(try_divide(n_bytes - data_start - file["padding"], row_bytes))
        valid = (
            ~file["second_dataset"]
            & forall(variables, is_valid_var)
            & has_header("OBS", data_start - _RECORD_BYTES)
        )
        for kind, offset in _HEADER_OFFSETS.items():
            valid &= has_header(kind, offset)
        valid &= (data_start <= n_bytes) & (data_start + n_obs * row_bytes <= n_bytes)
        status = (
            when(header.isNull(), "not_read")
            .when(~has_header("LIBRARY", 0), "not_xport")
            .when(valid, "sound")
        )
        metadata = file.withField("row_bytes", row_bytes).withField("n_obs", n_obs)
        return metadata.withField("status", status.otherwise("broken")).dropFields(
            "head", "padding", "second_dataset"
        )

    total_width = aggregate(
        variables["width"], lit(0).cast("bigint"), lambda acc, width: acc + width
    )
    return given(total_width, validate_layout)


def inspect_files(files: DataFrame) -> DataFrame:
    """Add ``status``, ``n_bytes``, ``variables``, ``row_bytes`` and ``n_obs`` to ``file_name`` and ``file_bytes``.

    The status is ``sound`` for a valid file: complete headers for one dataset, complete observations and fewer than
    80 bytes of blank padding. It is ``not_xport`` if the library header is missing, ``not_read`` if the content is
    null, and ``broken`` otherwise. The parsed metadata is only meaningful for valid files.
    """
    inspected = with_columns_evaluated_once(
        files, {"_judged": given(_header_and_tail(col("file_bytes")), _judged)}
    )
    return inspected.select("file_name", "file_bytes", "_judged.*")


def infer_variables(inspected: DataFrame) -> list[Variable]:
    """Return the most common variable list among the valid files, or an empty list if no file is valid.

    Names are lowercased. If any is duplicated, empty or ``obs_no``, all variables get positional names instead.
    """
    schemas = inspected.filter(col("status") == "sound").select(
        "variables.name", "variables.kind"
    )
    if not (
        most_common := schemas.groupBy("name", "kind")
        .count()
        .orderBy(desc("count"), "name", "kind")
        .first()
    ):
        return []
    names, kinds, _ = most_common
    if len(set(names) - {"", "obs_no"}) < len(names):
        names = [f"v{position:02d}" for position in range(1, len(names) + 1)]
    return [
        Variable(name, kind == _NUMERIC)
        for name, kind in zip(names, kinds, strict=True)
    ]


def validate_variables(
    inspected: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Mark valid files as ``broken`` if their variable types do not match ``variables`` by position."""
    expected_kinds = lit(
        [_NUMERIC if variable.numeric else _TEXT for variable in variables]
    ).cast("array<bigint>")
    has_type_mismatch = (col("status") == "sound") & (
        col("variables")["kind"] != expected_kinds
    )
    return inspected.withColumn(
        "status", when(has_type_mismatch, "broken").otherwise(col("status"))
    )


def _split_into_blocks(valid_files: DataFrame, block_bytes: int) -> DataFrame:
    """Split valid, inspected files into blocks aligned to observation boundaries."""
    row_bytes = col("row_bytes")
    n_obs = col("n_obs")
    first_obs = col("first_obs")
    obs_per_block = ceil(block_bytes / row_bytes)
    start = col("data_start") + (first_obs - 1) * row_bytes
    length = least(obs_per_block, n_obs - first_obs + 1) * row_bytes
    return valid_files.withColumn(
        "first_obs", explode(sequence(lit(1), n_obs, obs_per_block))
    ).select(
        "file_name",
        first_obs,
        _slice_bytes(col("file_bytes"), start, length).alias("bytes"),
        col("variables")["offset"].alias("offsets"),
        col("variables")["width"].alias("widths"),
    )


def read_transport(
    files: DataFrame,
    expected: Sequence[Variable] = (),
    block_bytes: int = BLOCK_BYTES,
    encoding: str = "latin-1",
) -> tuple[DataFrame, DataFrame]:
    """Return the decoded observations and the rejected files (``file_name``, ``status`` and ``n_bytes``).

    Observations have ``file_name``, ``obs_no`` (1-based) and the columns from :func:`infer_variables`. If ``expected``
    is given, files with different types are rejected, and it is the fallback schema when no file is valid. Missing
    numeric values become null. The first pass infers the schema and the second decodes, without shuffling file
    contents. Python decodes about ``block_bytes`` at a time, regardless of the task's input size.
    """
    limit_arrow_batches(files.sparkSession)
    inspected = inspect_files(files)
    headers = materialize(
        (validate_variables(inspected, expected) if expected else inspected).drop(
            "file_bytes"
        )
    )
    variables = infer_variables(headers) or expected
    rejected_files = validate_variables(headers, variables).filter("status != 'sound'")

    blocks = _split_into_blocks(
        validate_variables(inspected, variables).filter(
            "status = 'sound' AND n_obs > 0"
        ),
        block_bytes,
    )
    columns = (
        f"{quoted(variable.name)} {'double' if variable.numeric else 'string'}"
        for variable in variables
    )
    numeric = [variable.numeric for variable in variables]
    decode = partial(
        xport_decoding.decode_blocks,
        numeric=numeric,
        encoding=encoding,
        step_bytes=block_bytes,
    )
    observations = blocks.mapInArrow(
        decode, ", ".join(["file_name string", "obs_no bigint", *columns])
    )
    return observations, rejected_files.select("file_name", "status", "n_bytes")
