"""Live console output with two views: each batch's scored rows and the cumulative trend after that batch."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.times import format_time, utc_date
from moodwire.operators.ranking import top_rows
from moodwire.sources.committed import AppendTable
from moodwire.sources.tables import SCORED_ARTICLE_SCHEMA, SCORED_COLUMNS, empty_frame

SCREEN_ROWS = 20
SCREENS_SCHEMA = (
    "batch_no bigint, batch_date date, view_name string, place int, total_rows bigint, arrival_seq bigint, "
    f"{SCORED_ARTICLE_SCHEMA}, window_start timestamp, window_end timestamp, article_count bigint, avg_score double"
)


class View(NamedTuple):
    """A view's display columns and sort order: ``falling`` columns descending, then ``rising`` columns ascending."""

    columns: tuple[str, ...]
    falling: tuple[str, ...]
    rising: tuple[str, ...]


VIEWS = {
    "rows": View(("arrival_seq", *SCORED_COLUMNS), (), ("arrival_seq",)),
    "trend": View(
        ("window_start", "window_end", "sentiment", "article_count", "avg_score"),
        ("window_start",),
        ("sentiment",),
    ),
}


class Console:
    """Writes each batch's console output to a table and prints it from there, so the two always match.

    At most ``rows`` rows per view are collected to the driver. A replayed batch is printed again but stored once.
    """

    def __init__(self, spark: SparkSession, path: str, rows: int = SCREEN_ROWS):
        self._record = AppendTable(spark, path, SCREENS_SCHEMA)
        self._rows = rows

    def read(self) -> DataFrame:
        """Read all displayed rows, each with its view's ``total_rows``. Columns of other views are null."""
        return self._record.read()

    def show(
        self, batch_id: int, scored_df: DataFrame, trend_df: DataFrame | None = None
    ) -> None:
        """Display a batch of scored messages and the optional trend, dated by the earliest ``received_at``."""
        count, date = scored_df.agg(
            F.count("*"), utc_date(F.min("received_at")).cast("string")
        ).first()
        view_data = {"rows": (scored_df, count)} | (
            {} if trend_df is None else {"trend": (trend_df, trend_df.count())}
        )
        screens_df = empty_frame(scored_df.sparkSession, SCREENS_SCHEMA)
        for name, (df, total_rows) in view_data.items():
            view = VIEWS[name]
            top_df = top_rows(
                df.select(*view.columns),
                self._rows,
                [*map(F.desc, view.falling), *view.rising],
            )
            top_df = top_df.withColumns(
                {"view_name": F.lit(name), "total_rows": F.lit(total_rows)}
            )
            screens_df = screens_df.unionByName(top_df, allowMissingColumns=True)
        batch_columns = {
            "batch_no": F.lit(batch_id).cast("long"),
            "batch_date": F.lit(date).cast("date"),
        }
        if (
            stored_df := self._record.append(
                screens_df.withColumns(batch_columns).coalesce(1), batch_id
            )
        ) is not None:
            print(render(stored_df), end="", flush=True)


def render(screens_df: DataFrame) -> str:
    """Format stored console output as text tables. Timestamps are in UTC and values are not truncated."""

    def format_column(name: str, dtype: str) -> Column:
        return (
            format_time(F.col(name))
            if dtype == "timestamp"
            else F.col(name).cast("string")
        ).alias(name)

    rows_by_screen: dict[tuple, list] = {}
    for row in screens_df.select(
        [format_column(*column) for column in screens_df.dtypes]
    ).collect():
        rows_by_screen.setdefault((int(row.batch_no), row.view_name), []).append(row)
    lines = []
    for (batch_no, name), rows in sorted(rows_by_screen.items()):
        rows.sort(key=lambda row: int(row.place))
        columns = VIEWS[name].columns
        table = [
            columns,
            *(
                [_escape_control_chars(row[column]) for column in columns]
                for row in rows
            ),
        ]
        widths = [max(map(len, cells)) for cells in zip(*table)]
        lines.append(
            f"Batch {batch_no} of {rows[0].batch_date}, {name}: {len(rows)} of {rows[0].total_rows}"
        )
        lines += [
            f"| {' | '.join(map(str.ljust, cells, widths))} |" for cells in table
        ] + [""]
    return "".join(f"{line}\n" for line in lines)


def _escape_control_chars(value: str | None) -> str:
    """Escape control characters to keep a value on one line and prevent terminal escape injection from feed data."""
    if value is None:
        return "NULL"
    return "".join(
        char if char.isprintable() and char != "\\" else ascii(char)[1:-1]
        for char in value
    )
