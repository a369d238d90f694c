"""Reassemble CSV records that span multiple lines because of quoted line breaks.

Whether a line continues a record depends on all preceding lines, which is why Spark reads a
``multiLine`` file in a single task. Here a file is split into blocks. Each block is evaluated for
both possible start states, inside or outside quotes, and a pass over one summary row per block
then resolves the actual state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.csv_fields import ends_in_quotes, split_fields, without_line_end
from moodwire.operators.ordered import with_blocks
from moodwire.sources.storage import materialize

# Possible quote states at the start of a line.
_STATES = ("outside", "inside")


def repair_records(lines: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Return one row per record: ``first_line_id``, ``file_name``, ``line_count`` and ``fields``.

    Records never span files. Empty lines outside a record are dropped.
    """
    lines = lines.select(
        "line_id", "file_name", without_line_end(F.col("value")).alias("line")
    )
    record_mapping = materialize(_map_multiline_records(lines, num_blocks))
    mapped_lines = lines.join(record_mapping, "line_id", "left")
    single_line_records = mapped_lines.filter(
        F.isnull("first_line_id") & (F.col("line") != "")
    ).select(
        F.col("line_id").alias("first_line_id"),
        "file_name",
        F.lit(1).alias("line_count"),
        F.col("line").alias("record"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))
    multiline_records = (
        mapped_lines.filter(F.isnotnull("first_line_id"))
        .groupBy("first_line_id", "file_name")
        .agg(
            F.count("*").cast("int").alias("line_count"),
            F.array_join(sorted_lines.line, "\n").alias("record"),
        )
    )
    return single_line_records.unionByName(multiline_records).select(
        "first_line_id",
        "file_name",
        "line_count",
        split_fields(F.col("record")).alias("fields"),
    )


def _map_multiline_records(lines: DataFrame, num_blocks: int | None) -> DataFrame:
    """Map each ``line_id`` that starts or ends inside quotes to its record's ``first_line_id``.

    The windows process two flags per line instead of the line text.
    """
    transitions = with_blocks(lines, "line_id", num_blocks).select(
        "file_name",
        "block",
        "line_id",
        *(
            ends_in_quotes(F.col("line"), state == "inside").alias(f"open_from_{state}")
            for state in _STATES
        ),
    )
    line_states = _with_quote_state(
        materialize(transitions), ["file_name", "block"], "line_id"
    )
    preceding_window = _rows_before(["file_name", "block"], "line_id")
    for state in _STATES:
        record_start = F.when(~F.col(f"continues_if_{state}"), F.col("line_id"))
        line_states = line_states.withColumn(
            f"start_if_{state}",
            F.coalesce(record_start, F.max(record_start).over(preceding_window)),
        )
    return (
        line_states.join(_block_start_states(line_states), ["file_name", "block"])
        .filter(_resolve_quote_state("continues_if") | F.col("open_from_outside"))
        .select(
            "line_id",
            F.coalesce(_resolve_quote_state("start_if"), "carried_start").alias(
                "first_line_id"
            ),
        )
    )


def _rows_before(keys: list[str], order_col: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_quote_state(
    transitions: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Flag whether each row starts inside quotes, for both possible start states of its group.

    A transition preserves the state, toggles it, or resets it to a fixed value. The current state
    is therefore the last reset value (or the start state) XOR the parity of the toggles since.
    """
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    preceding_window = _rows_before(keys, order_col)
    odd_flips = F.count_if(from_outside & ~from_inside).over(preceding_window) % 2 == 1
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flipped), True
    ).over(preceding_window)
    return transitions.withColumn("flipped", odd_flips).withColumns(
        {
            f"continues_if_{state}": F.coalesce(last_reset, F.lit(state == "inside"))
            != flipped
            for state in _STATES
        }
    )


def _block_start_states(line_states: DataFrame) -> DataFrame:
    """Return each block's ``starts_inside`` flag and the first line ID of the record it continues."""

    def block_ends_in_quotes(state: str) -> Column:
        open_after_line = F.when(
            F.col(f"continues_if_{state}"), F.col("open_from_inside")
        ).otherwise(F.col("open_from_outside"))
        return F.max_by(open_after_line, "line_id")

    summaries = line_states.groupBy("file_name", "block").agg(
        *(block_ends_in_quotes(state).alias(f"open_from_{state}") for state in _STATES),
        *(F.max(f"start_if_{state}").alias(f"start_if_{state}") for state in _STATES),
    )
    block_states = _with_quote_state(
        summaries, ["file_name"], "block"
    ).withColumnRenamed("continues_if_outside", "starts_inside")
    carried_start = F.max(_resolve_quote_state("start_if")).over(
        _rows_before(["file_name"], "block")
    )
    return block_states.select(
        "file_name", "block", "starts_inside", carried_start.alias("carried_start")
    )


def _resolve_quote_state(prefix: str) -> Column:
    outside, inside = (F.col(f"{prefix}_{state}") for state in _STATES)
    return F.when(F.col("starts_inside"), inside).otherwise(outside)
