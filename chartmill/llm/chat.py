"""Convert conversations into training examples, one per assistant reply. Uses only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from chartmill.llm.corpus import null_to_empty
from chartmill.session import get_shuffle_parallelism

# Each example repeats its context, so long conversations are repartitioned in blocks of this size to limit skew.
EXAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, newline, text, ``turn_end``, newline.

    Every special token starts with ``<|``. Text is escaped by inserting a backslash between ``<`` and ``|``
    wherever they are separated by zero or more backslashes. This is reversible and prevents text from injecting
    a turn or any other special token. Roles are percent-encoded, which leaves the standard roles unchanged.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"

    def __post_init__(self):
        if not (self.turn_start.startswith("<|") and self.turn_end.startswith("<|")):
            raise ValueError("turn markers must begin with <|")

    @staticmethod
    def escape(text: Column) -> Column:
        """Escape any special tokens in the text."""
        return regexp_replace(text, r"<(?=\\*\|)", r"<\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"<\\(?=\\*\|)", "<")

    def opening(self, role: Column) -> Column:
        """Return the header that precedes a turn's text."""
        return concat(lit(self.turn_start), url_encode(role), lit("\n"))

    @property
    def closing(self) -> str:
        """The terminator that follows a turn's text."""
        return f"{self.turn_end}\n"

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted transcript into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, "\n", 1)
            role = url_decode(substr(header, lit(len(self.turn_start) + 1)))
            return struct(
                role.alias("role"),
                self.unescape(substr(turn, length(header) + 2)).alias("text"),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )


CHAT_ML = ChatTemplate()


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Build each conversation's full ``transcript`` and the example boundaries within it (``stops``)."""
    cleaned = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    header = template.opening(col("role"))
    rendered = cleaned.withColumn(
        "piece", concat(header, template.escape(col("text")), lit(template.closing))
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "piece"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = rendered.withColumns(
        {
            "n_turns": row_number().over(turn_window).cast("bigint"),
            "end": F.sum(length("piece")).over(cumulative_window),
            "is_last": lead(lit(False), 1, True).over(turn_window),
        }
    )
    is_trainable = col("role") == trained_role
    loss_end = col("end") - len(template.closing)
    loss_start = when(
        is_trainable, col("end") - length("piece") + length(header)
    ).otherwise(loss_end)
    loss_mask = loss_start.alias("loss_start"), loss_end.alias("loss_end")
    boundary = struct(
        "n_turns", "end", *loss_mask, is_trainable.alias("trainable"), "is_last"
    )
    ordered_turns = sort_array(collect_list(struct("n_turns", "piece")))["piece"]
    return with_offsets.groupBy("conv_id").agg(
        array_join(ordered_turns, "").alias("transcript"),
        sort_array(collect_list(when(is_trainable | col("is_last"), boundary))).alias(
            "stops"
        ),
    )


def build_prefix_target_examples(
    turns: DataFrame, template: ChatTemplate = CHAT_ML, trained_role: str = "assistant"
) -> DataFrame:
    """Build one training example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_end``, ``trainable`` and ``is_last``. The text
    contains the first ``n_turns`` turns, ending with the reply. The loss mask covers only that reply's text, as
    zero-based, end-exclusive code point offsets. If a conversation does not end with a reply, an extra example
    contains the full transcript, with an empty mask and ``trainable`` false, so no turn is silently dropped.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then by
    formatted text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no examples. Each example is a single string, so a
    conversation must be smaller than 2 GB.
    """
    transcripts = _build_transcripts(turns, template, trained_role)
    is_long = size("stops") > EXAMPLES_PER_BLOCK

    block_starts = sequence(lit(1), size("stops"), lit(EXAMPLES_PER_BLOCK))
    block_stops = explode(
        transform(
            block_starts, lambda start: F.slice("stops", start, EXAMPLES_PER_BLOCK)
        )
    )
    blocks = transcripts.filter(is_long).withColumn("stops", block_stops)
    block_end = element_at("stops", -1)["end"]
    trimmed = blocks.withColumn("transcript", left("transcript", block_end.cast("int")))
    repartitioned = trimmed.repartition(
        get_shuffle_parallelism(turns.sparkSession), "conv_id", block_end
    )

    exploded = (
        transcripts.filter(~is_long)
        .unionByName(repartitioned)
        .select("conv_id", "transcript", inline("stops"))
    )
    text = left("transcript", col("end").cast("int")).alias("text")
    return exploded.select(
        "conv_id", "n_turns", text, "loss_start", "loss_end", "trainable", "is_last"
    )


def audit_examples(examples: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Parse examples and compute per-conversation checksums to verify that formatting lost or injected nothing.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) describe the turns parsed from the last
    example. ``loss_chars`` and ``loss_sha256`` describe the unescaped text covered by the loss masks, in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    start = col("loss_start").cast("int")
    end = col("loss_end").cast("int")
    reply = template.unescape(substring("text", start + 1, end - start))
    parsed = examples.select(
        "conv_id",
        struct("n_turns", reply.alias("reply")).alias("masked"),
        length("text").alias("n_chars"),
        when(col("is_last"), template.turns(col("text"))).alias("turns"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    turn_summary = struct(
        array_size("turns").alias("n"), sha2(array_join(lines, ""), 256).alias("sha256")
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(turn_summary).alias("whole"),
        array_join(sort_array(collect_list("masked"))["reply"], "").alias("replies"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        col("whole.n").cast("bigint").alias("n_turns"),
        col("whole.sha256").alias("turns_sha256"),
        length("replies").cast("bigint").alias("loss_chars"),
        sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
