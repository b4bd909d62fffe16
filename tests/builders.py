"""Builders for small test tables. All data is synthetic."""

import datetime as dt
import json
import uuid
from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MONDAY = dt.date(2024, 1, 1)


def day(offset: int) -> dt.date:
    return MONDAY + dt.timedelta(days=offset)


def timestamp_at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    tuples = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run tasks concurrently, since small Spark jobs mostly wait. Failures are raised by `Future.result()`."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


class TableFactory:
    """Creates DataFrames and Parquet files from tuples or dicts. Missing values become null."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return str(self.folder / name)

    @staticmethod
    def _arrow(schema: StructType | str, rows: Sequence) -> pa.Table:
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
            for row in rows
        ]
        return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))

    def land(self, name: str, schema: StructType | str, rows: Sequence) -> str:
        """Write a new Parquet file to the named directory and return the directory path."""
        (self.folder / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            self._arrow(schema, rows),
            self.folder / name / f"{uuid.uuid4().hex}.parquet",
        )
        return self.path(name)

    def frame(self, schema: StructType | str, rows: Sequence) -> DataFrame:
        """Create a file-backed DataFrame, so Spark runs generated code instead of folding the rows into the plan."""
        return self.spark.read.schema(schema).parquet(
            self.land(uuid.uuid4().hex, schema, rows)
        )

    def evaluate(
        self, expression: str, values: Sequence, data_type: str = "STRING"
    ) -> list:
        """Evaluate a SQL expression over column `x` for each value, preserving input order."""
        results = (
            self.frame(f"id INT, x {data_type}", list(enumerate(values)))
            .selectExpr("id", expression)
            .collect()
        )
        return [row[1] for row in sorted(results, key=lambda row: row[0])]


def make_bars(pair: str, closes: Sequence[float], first_day: int = 0) -> list[dict]:
    return [
        {
            "pair": pair,
            "bar_date": day(first_day + n),
            "open": close * 0.999,
            "high": close * 1.004,
            "low": close * 0.997,
            "close": close,
        }
        for n, close in enumerate(map(float, closes))
    ]


def random_walk(length: int, seed: int = 0) -> np.ndarray:
    return 1.1 * np.exp(np.random.default_rng(seed).normal(0, 0.005, length).cumsum())


def make_logits(first_logits: Sequence[float]) -> list[dict]:
    """Build one scored article per day, using each value as its first logit and zero for the others."""
    return [
        {
            "article_id": n,
            "published_at": timestamp_at(24 * n + 12),
            "scored_at": timestamp_at(24 * n + 13),
            "logits": [float(x), 0, 0],
        }
        for n, x in enumerate(first_logits)
    ]


def make_news_record(
    record_id: int, offset: int = 0, tone: str | None = "1,2", **overrides
) -> dict:
    """Build a news record that passes the relevance filter and landed on its file date."""
    dates = {
        "file_date": day(offset),
        "landed_at": timestamp_at(24 * offset + 1),
        "raw_date": f"{day(offset):%Y%m%d}",
    }
    content = {"themes": "ECON_INFLATION;", "locations": "1#Town#US#", "tone": tone}
    return {"record_id": record_id, **dates, **content, **overrides}


def make_payload_entry(close: object = "1.5") -> dict:
    return {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": close}


def payload(
    payload_id: int,
    closes: Mapping[int, object],
    pair: str = "EUR/USD",
    fetched: float = 0,
) -> dict:
    body = json.dumps(
        {
            "Meta Data": {},
            "Time Series FX": {
                str(day(n)): make_payload_entry(close) for n, close in closes.items()
            },
        }
    )
    return {
        "payload_id": payload_id,
        "pair": pair,
        "fetched_at": timestamp_at(fetched),
        "output_size": "compact",
        "body": body,
    }
