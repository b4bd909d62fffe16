"""Streaming jobs for sentiment scoring and daily aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from piptide.functions.sql import aggregate, project
from piptide.functions.text import first_line, strip
from piptide.operators.pages import downloaded_pages, page_contents
from piptide.operators.partitioning import rebalance_scan
from piptide.operators.sentiment import (
    DAILY_AGGREGATES,
    TextModel,
    get_published_scores,
)
from piptide.plans.sentiment import text_model
from piptide.sources.tables import write_table
from piptide.sources.versioned import VersionedTable, partition_by_quarter
from piptide.streaming.runtime import deduplicate_stream, start_foreach_batch

MAX_LATENESS_HOURS = 24


def score_pages(
    pages: DataFrame, model: TextModel | str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Extract, clean and score every downloaded page, appending to `scores`.

    Each batch writes its own partition, which a replay overwrites.
    """
    scorer = text_model(pages.sparkSession, model)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        texts = project(
            page_contents(rebalance_scan(batch_df)),
            "fetch_id",
            "url",
            "method",
            text=strip(first_line("text")),
        )
        scores = scorer.score(texts.filter("text != ''")).drop("tokens")
        write_table(scores, f"{output}/scores/batch={batch_id}")

    return start_foreach_batch(downloaded_pages(pages), score_batch, output, interval)


def daily_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of `maintain_daily_sentiment`."""
    schema = "news_date DATE, articles BIGINT, scored_articles BIGINT, late_articles BIGINT, sentiment DOUBLE"
    return VersionedTable(
        spark, f"{output}/daily", schema, partition_by_quarter("news_date")
    )


def maintain_daily_sentiment(
    logits: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mean score per publication day in `daily`, including late articles and dropping duplicates."""
    table = daily_table(logits.sparkSession, output)
    scores = get_published_scores(
        logits, late=f"scored_at > published_at + INTERVAL {MAX_LATENESS_HOURS} HOURS"
    )
    articles = deduplicate_stream(scores, ["article_id"])
    daily_sentiment = aggregate(
        articles, "news_date", **DAILY_AGGREGATES, late_articles="count_if(late)"
    )
    return start_foreach_batch(
        daily_sentiment,
        lambda batch_df, batch_id: table.upsert(batch_df, ["news_date"], batch_id),
        output,
        interval,
    )
