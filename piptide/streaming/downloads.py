"""Join a stream of news records to the stream of downloads of their URLs.

Spark's stream-stream join permanently assigns each key to one state partition, so a URL that becomes a hot key cannot
be redistributed. Instead, events are stored in a plain Parquet event log, `seen`, partitioned by time rather than URL.
Each micro-batch is joined to the relevant time range of the log, salted according to that join's own key counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from piptide.errors import SettingError
from piptide.functions.sql import extend, is_in, project
from piptide.functions.text import split_non_blank
from piptide.operators.skew import MAX_ROWS_PER_SALT, salted_join
from piptide.sources import files
from piptide.sources.tables import (
    limit_listing_parallelism,
    write_partitions,
    write_table,
)
from piptide.sources.workspace import cached
from piptide.streaming.runtime import start_foreach_batch

MATCH_WINDOW_HOURS = 48
_MICROS_PER_HOUR = 3_600_000_000
_CITED, _FETCHED = "cited", "fetched"
# `seen` is partitioned by join side, fixed-length day range (`stretch`) and batch. Its files are sorted by day.
_FOLDERS = ("side", "stretch", "batch")
_STRETCH_DAYS = 32
_EVENT_LOG_SCHEMA = "id BIGINT, url STRING, micros BIGINT, has_html BOOLEAN, day BIGINT, side STRING, stretch BIGINT, batch BIGINT"


def _union_events(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Union citations and downloads into a single event stream."""

    def to_epoch_micros(utc_time: str) -> str:
        return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {utc_time})"

    url_expr = f"explode(array_distinct({split_non_blank('sourceurls')}))"
    citations = project(
        records,
        id="record_id",
        url=url_expr,
        micros=to_epoch_micros("landed_at"),
        has_html="NULL",
    )
    downloads = project(
        pages,
        id="fetch_id",
        url="url",
        micros=to_epoch_micros("fetched_at"),
        has_html="html IS NOT NULL",
    )
    events = extend(citations, side=f"'{_CITED}'").union(
        extend(downloads, side=f"'{_FETCHED}'")
    )
    return extend(
        events.filter("url IS NOT NULL AND micros IS NOT NULL"),
        day=_floor_div("micros", 24 * _MICROS_PER_HOUR),
    )


def _floor_div(value: str, divisor: int) -> str:
    return f"(({value} - pmod({value}, {divisor})) DIV {divisor})"


def _read_stored_events(
    spark: SparkSession, path: str, side: str, days: set[int]
) -> DataFrame:
    """Read one join side's events for the given days, pruning other `stretch` partitions before file listing."""
    side_dir = f"{path}/side={side}"
    partition_names = {f"stretch={day // _STRETCH_DAYS}" for day in days}
    partition_paths = [
        f"{side_dir}/{name}"
        for name in files.list_names(spark, side_dir)
        if name in partition_names
    ]
    with limit_listing_parallelism(spark):
        events = (
            spark.read.schema(_EVENT_LOG_SCHEMA)
            .option("basePath", path)
            .parquet(*partition_paths)
        )
    return events.filter(is_in("day", sorted(days)))


def _find_new_matches(
    new_events: DataFrame,
    event_log_path: str,
    batch_id: int,
    hours: int,
    part_rows: int,
) -> DataFrame:
    """Return the matches completed by this batch, which must already be written to the event log."""
    spark = new_events.sparkSession
    day_offsets = range(-(-hours // 24) + 1)
    window_micros = hours * _MICROS_PER_HOUR
    # Collects at most one row per side and calendar day.
    batch_days = new_events.select("side", "day").distinct().collect()
    cited_days, fetched_days = (
        {row.day for row in batch_days if row.side == side}
        for side in (_CITED, _FETCHED)
    )
    cited = _read_stored_events(
        spark,
        event_log_path,
        _CITED,
        cited_days | {day - offset for day in fetched_days for offset in day_offsets},
    )
    fetched = _read_stored_events(
        spark,
        event_log_path,
        _FETCHED,
        fetched_days | {day + offset for day in cited_days for offset in day_offsets},
    )

    period = _floor_div("micros", window_micros)
    is_new = f"batch = {batch_id}"
    citations = project(
        cited,
        "id AS record_id",
        "url",
        "micros AS landed",
        period=period,
        newly_cited=is_new,
    )
    # A download matches records from its own or the previous period. Old downloads were already joined to old records.
    downloads = project(fetched, "*", period=f"explode(array({period}, {period} - 1))")
    newly_cited_expr = f"explode(if({is_new}, array(true, false), array(true)))"
    downloads = project(
        downloads,
        "id AS fetch_id",
        "url",
        "micros",
        "has_html",
        "period",
        newly_cited=newly_cited_expr,
    )
    joined = salted_join(
        citations,
        downloads,
        ("url", "period", "newly_cited"),
        ("record_id", "fetch_id"),
        part_rows,
    )
    matches = joined.filter(f"micros - landed BETWEEN 0 AND {window_micros}")
    return project(
        matches,
        "record_id",
        "fetch_id",
        "url",
        "(micros - landed) DIV 1000000 AS wait_seconds",
        "has_html",
    )


def match_downloads(
    records: DataFrame,
    pages: DataFrame,
    output: str,
    hours: int = MATCH_WINDOW_HOURS,
    part_rows: int = MAX_ROWS_PER_SALT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to `matches` every download of a record's URL that occurs within `hours` after the record landed.

    Either side may arrive first, and lateness is unbounded. Salting is decided per batch: a URL is salted if it has
    more than `part_rows` citations or downloads in the batch's time range. Each batch writes its own partitions of
    `seen` and `matches`, which a replay overwrites. Partitions of `seen` that no future batch needs can be expired.
    """
    if min(hours, part_rows) < 1:
        raise SettingError(
            f"Need at least one hour and one row per part, not {hours} and {part_rows}"
        )
    event_log_path = f"{output}/seen"

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            extend(
                batch_df, stretch=_floor_div("day", _STRETCH_DAYS), batch=f"{batch_id}L"
            )
        ) as new_events:
            sorted_events = new_events.hint(
                "rebalance", "side", "stretch"
            ).sortWithinPartitions(*_FOLDERS, "day")
            write_partitions(sorted_events, event_log_path, _FOLDERS, keep_others=True)
            write_table(
                _find_new_matches(
                    new_events, event_log_path, batch_id, hours, part_rows
                ),
                f"{output}/matches/batch={batch_id}",
            )

    return start_foreach_batch(
        _union_events(records, pages), match_batch, output, interval
    )
