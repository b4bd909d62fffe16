"""Bounded training samples for classifiers. Sampling depends only on doc_id, not on row order or partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from piptide.functions.sql import aggregate, project
from piptide.llm.joins import select_texts_with_id
from piptide.sources.workspace import materialize

SAMPLING_HASH_EXPR = "xxhash64(doc_id)"


def clean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per doc_id, dropping values other than 0 and 1. Conflicting labels resolve to 1."""
    valid_labels = project(labels, "doc_id", label=f"int({label_column})").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return aggregate(valid_labels, "doc_id", label="max(label)")


def aggregate_by_doc_id(docs: DataFrame, **columns: str) -> DataFrame:
    """Return one row per non-null doc_id, with its row count as `repeats` and any additional aggregates."""
    return aggregate(
        docs.filter("doc_id IS NOT NULL"), "doc_id", repeats="count(*)", **columns
    )


def draw(ids: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows from the output of `aggregate_by_doc_id`, ordered by a hash of doc_id."""
    return ids.orderBy(expr(SAMPLING_HASH_EXPR), "doc_id").limit(sample_size)


def with_texts(sampled_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a bounded sample of `aggregate_by_doc_id` rows, taking the max text for duplicate doc_ids."""
    sampled_ids, texts = materialize(sampled_ids, "sample-ids"), select_texts_with_id(
        docs
    )
    unique_ids, duplicate_ids = (
        sampled_ids.filter(condition).drop("repeats")
        for condition in ("repeats = 1", "repeats > 1")
    )
    sample = texts.join(broadcast(unique_ids), "doc_id")
    if duplicate_ids.isEmpty():
        return sample
    duplicate_rows = texts.join(broadcast(duplicate_ids), "doc_id")
    return sample.unionByName(
        aggregate(duplicate_rows, *duplicate_ids.columns, text="max(text)")
    )
