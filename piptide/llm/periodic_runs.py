"""Detect and collapse periodic runs of repeated words, such as those produced by a text generator stuck in a loop.

Texts are processed independently, so no shuffle is needed. Each task handles a few megabytes of whole texts at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from piptide.errors import SettingError
from piptide.llm.batches import map_texts, sizes_to_offsets
from piptide.llm.suffix_classes import find_maximal_runs

MIN_RUN_LENGTH = 12
_RUNS_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"


def _find_and_collapse_runs(texts: pa.Array, least_length: int) -> pa.StructArray:
    # A blank text splits into a single empty token, which is never part of a run and joins back to an empty string.
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    words = tokens.values
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    start, length, period = find_maximal_runs(
        words.dictionary_encode().indices.to_numpy(), np.diff(offsets), least_length
    ).T

    relative_start = start - offsets[offsets.searchsorted(start, "right") - 1]
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    repeat_starts, repeat_ends = (
        np.bincount(pos, minlength=len(words) + 1)
        for pos in (start + period, start + length)
    )
    keep_mask = (repeat_starts - repeat_ends).cumsum()[:-1] == 0
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
        ),
        " ",
    )
    runs_by_text = pa.ListArray.from_arrays(start.searchsorted(offsets), runs)
    return pa.StructArray.from_arrays([runs_by_text, collapsed], ["runs", "collapsed"])


def find_runs(docs: DataFrame, least_length: int = MIN_RUN_LENGTH) -> DataFrame:
    """Return doc_id, the `runs` sorted by start and period, and the `collapsed` text for each row (doc_id, text).

    Words are split on ASCII whitespace and indexed from 0. A run has a `start`, a minimal `period`, and a `length` of
    at least `least_length` words and at least two periods. Runs are maximal in both directions and may overlap. The
    collapsed text drops every word that falls after the first period of a run, and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Texts are never truncated, and memory use is
    linear in text length. Rows are processed independently, so null ids and duplicates pass through, and empty input
    gives empty output. Other columns are ignored, regardless of their names.
    """
    if least_length < 2:
        raise SettingError(f"A run has at least 2 words, not {least_length}")
    result_col = map_texts(
        partial(_find_and_collapse_runs, least_length=least_length),
        _RUNS_SCHEMA,
        col("text"),
    )
    return docs.select("doc_id", result_col.alias("found")).select("doc_id", "found.*")
