"""Internal state stored with an incremental feature table, so that a batch reads only the quarters it affects.

- Bars and article scores ingested so far, partitioned by quarter. Used to distinguish new rows from duplicates.
- Daily score counts and sums. The sums are exact decimals, so the result doesn't depend on batch order.
- Snapshots of each pair's indicator state at its last row of every quarter. The latest snapshots are stored in a
  dedicated partition and list all of the pair's snapshot dates in `ends`.
"""

from pyspark.sql import DataFrame, SparkSession

from piptide.errors import SettingError
from piptide.functions.sql import aggregate, project
from piptide.operators.series_state import state_schema
from piptide.sources import files, schemas
from piptide.sources.checks import claim_output_path
from piptide.sources.tables import create_empty_df, write_table
from piptide.sources.versioned import VersionedTable, partition_by_quarter

SERIES_VALUES = (*schemas.PRICE_COLUMNS, "sentiment")
_SCORES_SCHEMA = "article_id BIGINT, news_date DATE, sentiment_score DOUBLE"
_DAILY_SUMS_SCHEMA = "news_date DATE, scored_articles BIGINT, score_sum DECIMAL(38, 26)"
_SNAPSHOTS_SCHEMA = f"{state_schema(SERIES_VALUES)}, ends ARRAY<DATE>"


def open_feature_table(spark: SparkSession, output: str) -> VersionedTable:
    """Open the feature table maintained by the correction jobs. Other jobs read it by path, like any table."""
    return VersionedTable(
        spark,
        f"{output}/features",
        schemas.FEATURE_TABLE,
        partition_by_quarter("bar_date"),
        "pair",
    )


class FeatureStore:
    """The feature table and its state tables in one output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._path = f"{output}/features"
        claim_output_path(spark, self._path)
        names = files.list_names(spark, self._path)
        if any(name.endswith(".parquet") for name in names):
            raise SettingError(
                f"{self._path} was built in one go and has no record of its bars; use a new folder"
            )
        if "_state" in names:
            raise SettingError(
                f"{self._path} was started without daily sums and snapshots; use a new folder"
            )
        quarter_partition = partition_by_quarter("bar_date")
        self.features = open_feature_table(spark, output)
        self.bars = VersionedTable(
            spark,
            f"{self._path}/_bars",
            schemas.PRICE_HISTORY,
            quarter_partition,
            "pair",
        )
        self.scores = VersionedTable(
            spark,
            f"{self._path}/_scores",
            _SCORES_SCHEMA,
            partition_by_quarter("news_date"),
        )
        snapshot_partition = f"if(ends IS NULL, {quarter_partition}, 0)"
        self.snapshots = VersionedTable(
            spark,
            f"{self._path}/_snapshots",
            _SNAPSHOTS_SCHEMA,
            snapshot_partition,
            "pair",
        )

    def newest_snapshots(self) -> DataFrame:
        return self.snapshots.read(["part=0"])

    def _sums_path(self, scores_version: int) -> str:
        return f"{self._path}/_daily_sums/{scores_version}"

    def daily_sentiment(self, new_scores: DataFrame | None = None) -> DataFrame:
        """Return the mean score for each day with articles, combining the stored sums with any `new_scores`.

        Updated sums are written under the next version of `scores`. They take effect only once the new scores are
        committed, so an interrupted run can't double-count a score.
        """
        version = self.scores.version
        sums = create_empty_df(self.spark, _DAILY_SUMS_SCHEMA)
        if version:
            sums = self.spark.read.schema(_DAILY_SUMS_SCHEMA).parquet(
                self._sums_path(version)
            )
        if new_scores is not None:
            increment_exprs = (
                "int(sentiment_score IS NOT NULL)",
                "CAST(sentiment_score AS DECIMAL(38, 26))",
            )
            combined = sums.union(project(new_scores, "news_date", *increment_exprs))
            updated_sums = aggregate(
                combined,
                "news_date",
                scored_articles="sum(scored_articles)",
                score_sum="sum(score_sum)",
            )
            sums = write_table(updated_sums, self._sums_path(version + 1))
        return project(
            sums,
            "news_date",
            sentiment="try_divide(double(score_sum), scored_articles)",
        )
