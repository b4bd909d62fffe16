"""Deterministic sharded WARC archives: output is independent of input order, partitioning and task retries.

An archive is a folder of `.warc.gz` files sorted by URL and a `manifest` table that lists them. Tasks write to
temporary files and rename them on completion. Renaming the manifest into place is the final step and commits the
archive; files not listed in it are never read. Executors access the folder through `pyarrow.fs`.
"""

import datetime as dt
import hashlib
import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from piptide.errors import InputError, SettingError
from piptide.functions.sql import aggregate, extend, project, struct
from piptide.llm.batches import SLICE_BYTES
from piptide.llm.joins import salted_join_groups
from piptide.llm.warc_format import build_warcinfo_member, build_page_member, read_pages
from piptide.operators.ranking import with_rank
from piptide.sources import files
from piptide.sources.tables import scan_parquet
from piptide.sources.workspace import materialize

_NUMBER, _TEXT = pa.int64(), pa.string()
_MANIFEST_SCHEMA = pa.schema(
    {
        "name": _TEXT,
        "shard": _NUMBER,
        "records": _NUMBER,
        "bytes": _NUMBER,
        "sha256": _TEXT,
    }
)
_PAGE_STRING_FIELDS = dict.fromkeys(
    ("url", "record_type", "record_id", "refers_to_id"), _TEXT
)
_PAGES_SCHEMA = pa.schema(
    {"page_id": _NUMBER, **_PAGE_STRING_FIELDS, "payload": pa.binary()}
)

LEAST_SHARDS = 16
MOST_SHARDS = 65_536
SHARD_BYTES = 256 << 20
_SAMPLES_PER_SHARD = 64
_SORT_KEY_URL_BYTES = 256
_HEADER_BYTES = 512
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive layout options and WARC header values."""

    # Roll over to a new file before exceeding this compressed size. An oversized record gets its own file.
    file_bytes: int = 1_000_000_000
    # Defaults to one shard per SHARD_BYTES, clamped to [LEAST_SHARDS, MOST_SHARDS]. Small inputs may use fewer.
    shards: int | None = None
    # Smaller payloads are not deduplicated, since a revisit record would save no space.
    least_revisit_bytes: int = 100
    # In UTC. Configured rather than read from the clock so that reruns are byte-identical.
    captured_at: dt.datetime = dt.datetime(1970, 1, 1)
    content_type: str = "text/html; charset=utf-8"

    def __post_init__(self) -> None:
        if self.shards is not None and not 1 <= self.shards <= MOST_SHARDS:
            raise SettingError(
                f"An archive has 1 to {MOST_SHARDS} shards, not {self.shards}"
            )


def _prepare_records(pages_df: DataFrame) -> DataFrame:
    """Add a payload digest, a content-derived record ID and a unique, bounded-length sort `key` to each page."""
    normalised_df = project(
        pages_df,
        page_id="bigint(page_id)",
        url="binary(url)",
        payload="coalesce(binary(payload), X'')",
    )
    hashed_df = extend(
        normalised_df, digest="unhex(sha2(payload, 256))", bytes="length(payload)"
    )
    with_id_df = extend(
        hashed_df,
        record_id="substring(unhex(sha2(to_json(struct(page_id, url, digest)), 256)), 1, 16)",
    )
    return extend(
        with_id_df,
        key=f"concat(substring(coalesce(url, X''), 1, {_SORT_KEY_URL_BYTES}), X'00', record_id)",
    )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return records with a duplicate payload, each with its `original` (the record with the lowest page_id)."""
    eligible_df = index_df.where(f"bytes >= {min_bytes}")
    original_expr = f"min({struct(unnamed='page_id IS NULL', page_id='page_id', record_id='record_id', url='url')})"
    groups_df = materialize(
        aggregate(eligible_df, "digest", original=original_expr, size="count(*)").where(
            "size > 1"
        ),
        "payloads",
    )
    return (
        salted_join_groups(eligible_df, groups_df, "digest", "key")
        .where("record_id != original.record_id")
        .drop("size")
    )


def _compute_shard_boundaries(
    index_df: DataFrame, num_shards: int | None
) -> list[bytes]:
    """Return the start key of every shard after the first, chosen so that shards are roughly equal in bytes.

    Spark's range partitioning resamples on every run. For deterministic boundaries, records are instead sampled by
    key hash with probability proportional to their size, and every nth sampled key in sort order starts a shard.
    """
    size_expr = f"(bytes + {_HEADER_BYTES}L)"
    total_bytes = (
        aggregate(index_df, total=f"coalesce(sum({size_expr}), 0)").first().total
    )
    num_shards = num_shards or min(
        max(math.ceil(total_bytes / SHARD_BYTES), LEAST_SHARDS), MOST_SHARDS
    )
    sampled_df = index_df.where(
        f"pmod(xxhash64(key), {total_bytes // (num_shards * _SAMPLES_PER_SHARD) + 1}) < {size_expr}"
    )
    ranked_df = with_rank(sampled_df.select("key").distinct(), (), ["key"], "place")
    stride = max(math.ceil(ranked_df.count() / num_shards), 1)
    return sorted(
        bytes(row.key)
        for row in ranked_df.where(
            f"place > 1 AND (place - 1) % {stride} = 0"
        ).collect()
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _iter_rolling_file_members(
    rows: Iterator[dict], settings: ArchiveSettings
) -> Iterator[tuple[int, bytes]]:
    """Yield (file index, compressed record) for a shard's sorted rows, keeping only the first row per key."""
    date = f"{settings.captured_at:%Y-%m-%dT%H:%M:%SZ}"
    file_index = -1
    file_size = math.inf
    for _, key_rows in groupby(rows, itemgetter("key")):
        row = next(key_rows)
        member = build_page_member(row, date, settings.content_type)
        if file_size + len(member) > settings.file_bytes:
            member = build_warcinfo_member(row["record_id"], date) + member
            file_index, file_size = file_index + 1, 0
        file_size += len(member)
        yield file_index, member


def _write_file(
    uri: str, shard_id: int, file_index: int, members: Iterator[bytes]
) -> dict:
    """Write one file and return its manifest entry. The name includes the digest, so task attempts can't conflict."""
    fs, folder = _resolve_file_system(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    num_records = 0
    file_size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in members:
            num_records, file_size = num_records + 1, file_size + file.write(member)
            digest.update(member)
    file_name = (
        f"pages-{shard_id:05d}-{file_index:05d}-{digest.hexdigest()[:16]}.warc.gz"
    )
    fs.move(temp_path, f"{folder}/{file_name}")
    return {
        "name": file_name,
        "shard": shard_id,
        "records": num_records,
        "bytes": file_size,
        "sha256": digest.hexdigest(),
    }


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, _ROWS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
    )
    for shard_id, rows in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
    ):
        for file_index, members in groupby(
            _iter_rolling_file_members(rows, settings), itemgetter(0)
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_file(uri, shard_id, file_index, map(itemgetter(1), members))],
                _MANIFEST_SCHEMA,
            )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest, with one row per file: name, shard, records, bytes and sha256."""
    return scan_parquet(
        spark, f"{folder}/manifest", from_arrow_schema(_MANIFEST_SCHEMA)
    )


def write_archive(
    pages_df: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per page (page_id, url, payload) to a new archive and return its manifest.

    Payloads are deduplicated: the lowest page_id is written as a response and the rest as revisits. The input is read
    twice and payloads are shuffled once. An interrupted run is safe to retry; a committed archive is never overwritten.

    A null payload is treated as empty, a null or empty URL becomes `about:blank`, and a null page_id is omitted from
    the header and sorts last. Payloads are never truncated. Rows that match on all three columns produce a single
    record. Empty input produces an empty manifest. Extra columns are ignored, regardless of their names.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise SettingError(f"{folder} already holds an archive; choose another folder")
    records_df = _prepare_records(pages_df)
    index_df = materialize(records_df.drop("payload"), "record-index")
    boundaries = _compute_shard_boundaries(index_df, settings.shards)

    @arrow_udf("INT")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    # Each revisit sorts directly before the full row it supersedes, which avoids a join on the rows with payloads.
    combined_df = records_df.unionByName(
        _find_revisits(index_df, settings.least_revisit_bytes), allowMissingColumns=True
    )
    sharded_df = combined_df.withColumn("shard", assign_shard("key")).repartitionById(
        len(boundaries) + 1, "shard"
    )
    sorted_df = sharded_df.sortWithinPartitions("key", isnull("original"))
    write_partition = partial(
        _write_shards, uri=files.get_qualified_uri(spark, folder), settings=settings
    )
    staging_path = f"{folder}/manifest-{uuid.uuid4().hex}.draft"
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(staging_path)
    files.atomic_rename(spark, staging_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_file_system(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, buffer_bytes, num_records = [], 0, 0
        with fs.open_input_stream(
            f"{folder}/{entry['name']}", compression=None, buffer_size=1 << 20
        ) as file:
            for page in read_pages(file, entry["name"]):
                buffer.append(page)
                buffer_bytes, num_records = (
                    buffer_bytes + len(page["payload"] or b"") + _HEADER_BYTES,
                    num_records + 1,
                )
                if buffer_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _PAGES_SCHEMA)
                    buffer, buffer_bytes = [], 0
        if num_records != entry["records"]:
            raise InputError(
                f"{entry['name']} has {num_records} records, but the manifest says {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(buffer, _PAGES_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's records: page_id, url, record_type, record_id, refers_to_id and payload.

    Revisits have a null payload, and `refers_to_id` points to the record that stores it. Each file is streamed by one
    task. A digest or record count mismatch fails the job.
    """
    manifest_df = read_manifest(spark, folder)
    read_partition = partial(_read_files, uri=files.get_qualified_uri(spark, folder))
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "name"
    ).mapInArrow(read_partition, from_arrow_schema(_PAGES_SCHEMA))


def summarise_payloads(records_df: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and the `refers_to` page ID for each record.

    Size and digest are computed from the stored payload; a revisit uses the payload of the response it references.
    """
    payload_stats = struct(
        page_id="page_id", bytes="bigint(length(payload))", digest="sha2(payload, 256)"
    )
    column_exprs = {
        "response": "coalesce(refers_to_id, record_id)",
        "own": f"IF(payload IS NULL, NULL, {payload_stats})",
    }
    stats_df = materialize(
        project(records_df, "page_id", "record_type", "record_id", **column_exprs),
        "records",
    )
    groups_df = aggregate(
        stats_df, "response", shared="max(own)", size="count(*)"
    ).where("size > 1")
    joined_df = salted_join_groups(
        stats_df, materialize(groups_df, "responses"), "response", "record_id", "left"
    )
    return project(
        joined_df,
        "page_id",
        payload_bytes="coalesce(own, shared).bytes",
        payload_digest="coalesce(own, shared).digest",
        record_type="record_type",
        refers_to="IF(own IS NULL, shared.page_id, NULL)",
    )
