"""Reassemble multiline records from large CSV files that are read in parallel byte ranges.

A task that starts mid-file cannot know whether it is inside a quoted field, so it computes the quote state at the end
of each line, and of its whole range, for both possible entry states. These per-range state transitions are then
composed in file order to resolve the actual entry state of each range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    format_string,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from cohortvalue.functions.frames import alias_columns
from cohortvalue.operators.joins import Lookup
from cohortvalue.runtime import checkpoint

MAX_RECORD_LINES = 100_000

# A quote opens a quoted field only at the start of the field. Elsewhere it is literal, so counting quotes is not enough.
_ENDS_INSIDE_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_RANGE_KEYS = ("file_path", "range")
_ENTRY_STATES = {"outside": False, "inside": True}


def join_records(
    lines: DataFrame, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Reassemble a newline-delimited text scan into ``file_path`` and ``record`` rows, excluding each file's header.

    Blank lines between records are dropped. A record spanning more than ``max_record_lines`` within one range suggests
    an unterminated quote, so it fails the job rather than exhausting a task's memory.
    """
    line_states = checkpoint(_trace_quote_states(lines))
    resolved_lines = Lookup.of(_resolve_range_entry_states(line_states)).attach(
        line_states, _RANGE_KEYS
    )
    state = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    record_start = coalesce(state["start"], "open_start")
    exceeds_line_limit = (
        col("line") - coalesce(state["start"], "first_line") >= max_record_lines
    )
    unterminated_quote_error = raise_error(
        format_string("A quoted field in %s does not end.", "file_path")
    )
    fragments = resolved_lines.filter(
        ~record_start.eqNullSafe(col("header_line"))
    ).select(
        "file_path",
        "line",
        record_start.alias("start"),
        when(exceeds_line_limit, unterminated_quote_error)
        .otherwise(col("value"))
        .alias("record"),
        ((record_start == col("line")) & ~state["is_open"]).alias("is_whole"),
    )
    joined_lines = array_join(
        sort_array(collect_list(struct("line", "record")))["record"], "\n"
    )
    multiline_records = (
        fragments.filter("NOT is_whole")
        .groupBy("file_path", "start")
        .agg(joined_lines.alias("record"))
    )
    records = (
        fragments.filter("is_whole")
        .select("file_path", "record")
        .union(multiline_records.drop("start"))
    )
    record = col("record")
    stripped_record = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return records.withColumn("record", stripped_record).filter(record != "")


def _compute_quote_state(
    from_outside: Column,
    from_inside: Column,
    window: WindowSpec,
    flip_count_column: str,
    entry: bool,
) -> Column:
    """Compose transitions that set, keep or flip the quote state; ``flip_count_column`` is the running flip count."""
    reset_offset = when(
        from_outside == from_inside, from_outside.cast("long") + col(flip_count_column)
    )
    return (
        coalesce(last(reset_offset, ignorenulls=True).over(window), lit(int(entry)))
        + col(flip_count_column)
    ) % 2 == 1


def _trace_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each line's ``is_open`` flag and record ``start`` for both entry states, ``outside`` and ``inside``."""
    text = col("value")
    has_quote = col("value").contains('"')
    columns = {
        "file_path": col("_metadata.file_path"),
        "range": col("_metadata.file_block_start"),
        "line": monotonically_increasing_id(),
        "opens": has_quote & text.rlike(_ENDS_INSIDE_QUOTES),
        "stays_open": ~has_quote | concat(lit('"'), text).rlike(_ENDS_INSIDE_QUOTES),
    }
    window = Window.partitionBy(*_RANGE_KEYS).orderBy("line")
    opens = col("opens")
    stays_open = col("stays_open")
    line_states = lines.select("value", *alias_columns(columns)).withColumn(
        "flips", count_if(opens & ~stays_open).over(window)
    )
    line_states = line_states.withColumns(
        {
            name: _compute_quote_state(opens, stays_open, window, "flips", entry)
            for name, entry in _ENTRY_STATES.items()
        }
    )

    def build_state_struct(name: str, entry: bool) -> Column:
        record_start = when(~lag(name, default=entry).over(window), col("line"))
        return struct(
            *alias_columns(
                {"is_open": col(name), "start": F.max(record_start).over(window)}
            )
        )

    return line_states.select(
        *_RANGE_KEYS,
        "line",
        "value",
        *alias_columns(
            {
                name: build_state_struct(name, _ENTRY_STATES[name])
                for name in _ENTRY_STATES
            }
        ),
    )


def _resolve_range_entry_states(line_states: DataFrame) -> DataFrame:
    """Resolve whether each range ``starts_inside`` quotes, where that open record starts, and the file's header line."""
    is_non_empty = ~col("value").isin("", "\r")
    end_states = {name: max_by(name, "line") for name in _ENTRY_STATES}
    first_lines = {
        "first_line": F.min("line"),
        "header_line": F.min(when(is_non_empty, col("line"))),
    }
    ranges = line_states.groupBy(*_RANGE_KEYS).agg(
        *alias_columns(end_states | first_lines)
    )

    window = Window.partitionBy("file_path").orderBy("range")
    opens = col("outside.is_open")
    stays_open = col("inside.is_open")
    last_record_start = when(col("starts_inside"), col("inside.start")).otherwise(
        col("outside.start")
    )
    propagated_columns = {
        "open_start": last(last_record_start, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "header_line": first("header_line", ignorenulls=True).over(window),
    }
    return (
        ranges.withColumn("flips", count_if(opens & ~stays_open).over(window))
        .withColumn(
            "ends_inside",
            _compute_quote_state(opens, stays_open, window, "flips", entry=False),
        )
        .withColumn("starts_inside", lag("ends_inside", default=False).over(window))
        .select(
            *_RANGE_KEYS,
            "starts_inside",
            "first_line",
            *alias_columns(propagated_columns),
        )
    )
