"""Repartitioning for compute-heavy stages, which Spark would otherwise partition by input size alone."""

from pyspark.sql import DataFrame


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Distribute a scan evenly across cores before parsing it.

    Only inputs with at most two splits per core are shuffled, as one large file or row group would leave cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= 2 * cores else df


def repartition_by_keys(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Shuffle by the keys that downstream steps need anyway, with an explicit partition count so AQE won't coalesce."""
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    # Cap Spark's default, which would leave a small machine processing mostly empty partitions.
    num_partitions = int(
        spark.conf.get(conf_key, None) or min(int(spark.conf.get(conf_key)), 4 * cores)
    )
    return df.repartition(max(num_partitions, cores, at_least), *keys)
