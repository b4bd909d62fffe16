"""Streaming jobs for incoming news records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from piptide.functions.sql import aggregate, extend, project
from piptide.functions.text import host, is_http_url
from piptide.operators import news
from piptide.operators.links import citations
from piptide.sources.versioned import VersionedTable, partition_by_quarter
from piptide.streaming.runtime import (
    start_parquet_sink,
    deduplicate_stream,
    start_foreach_batch,
)

_RECORD_COLUMNS = ("record_id", "file_date", "tone_value")


def selection_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of `maintain_daily_news`."""
    schema = "record_id BIGINT, file_date DATE, tone_value DOUBLE, day_records BIGINT"
    return VersionedTable(
        spark, f"{output}/selection", schema, partition_by_quarter("file_date")
    )


def maintain_daily_news(
    records: DataFrame,
    output: str,
    daily_limit: int = news.DAILY_LIMIT,
    interests: news.RelevanceFilter = news.RelevanceFilter(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each business day's top relevant records by tone strength in `selection`, with unbounded lateness.

    The output table also serves as the state: an evicted record can never re-enter the selection, so each day's
    selected records and total count are enough for incremental updates.
    """
    table = selection_table(records.sparkSession, output)

    def update_selection(existing: DataFrame, new_records: DataFrame) -> DataFrame:
        partial_counts = (
            project(existing, "file_date", "day_records")
            .distinct()
            .union(project(new_records, "file_date", "1L"))
        )
        # Small enough to broadcast: one row per calendar day.
        daily_counts = broadcast(
            aggregate(partial_counts, "file_date", day_records="sum(day_records)")
        )
        ranked = news.rank_by_tone_strength(
            project(existing, *_RECORD_COLUMNS).unionByName(new_records),
            ["file_date"],
            daily_limit,
        )
        return news.apply_group_limit(
            ranked.join(daily_counts, "file_date"),
            ["file_date"],
            daily_limit,
            "day_records",
        )

    candidates = project(
        news.filter_daily_candidates(records, interests), *_RECORD_COLUMNS
    )
    return start_foreach_batch(
        candidates,
        lambda batch_df, batch_id: table.merge(batch_df, update_selection, batch_id),
        output,
        interval,
    )


def queue_links(
    records: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each HTTP(S) URL and its host to the download `queue` exactly once."""
    links = project(citations(records).filter(is_http_url("url")), "url")
    return start_parquet_sink(
        extend(deduplicate_stream(links, ["url"]), host=host("url")),
        output,
        "queue",
        interval,
    )
