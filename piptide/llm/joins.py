"""Join helpers that handle skewed keys and avoid shuffling document text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, struct

from piptide.functions.sql import aggregate, extend, project

# Maximum row count for broadcasting a table with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000
# Target number of rows per salt bucket of a skewed group.
ROWS_PER_SALT = 50_000
# Only this many of the largest groups are salted. Every other group holds less than 1/10,000 of the rows.
HOT_GROUPS = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small. Otherwise its join shuffles."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_skewed_groups(groups: DataFrame, key: str) -> DataFrame:
    """Return the groups whose `size` requires salting, with their number of `salts` and a broadcast hint."""
    largest = (
        groups.filter(f"size > {ROWS_PER_SALT}")
        .orderBy(desc("size"), key)
        .limit(HOT_GROUPS)
    )
    return broadcast(extend(largest, salts=f"ceil(size / {ROWS_PER_SALT})"))


def salted_join_groups(
    df: DataFrame, groups: DataFrame, key: str, member: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's columns. `groups` must be materialized, with one row per `key` and a `size` column.

    Rows of a skewed group are salted by hashing the `member` expression, and the group's row is replicated per salt.
    """
    skewed_groups = find_skewed_groups(groups.select(key, "size"), key).drop("size")
    salted_df = extend(
        df.join(skewed_groups, key, "left"),
        salt=f"coalesce(pmod(xxhash64({member}), salts), 0)",
    )
    replicated_groups = extend(
        groups.join(skewed_groups, key, "left"),
        salt="explode(sequence(0L, coalesce(salts, 1) - 1))",
    )
    return (
        salted_df.drop("salts")
        .join(replicated_groups.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id, replacing null text with an empty string."""
    return project(docs, "doc_id", text="coalesce(text, '')").filter(
        "doc_id IS NOT NULL"
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, sort_key: Column
) -> DataFrame:
    """Filter `docs` by the materialized `decisions` (doc_id, kept, repeats), preserving all columns.

    If a kept id has several rows, the one with the smallest `sort_key` is retained. Rows without a decision are kept.
    Only dropped and repeated ids are joined, so the text isn't shuffled unless there are too many to broadcast.
    """

    def join_matching_ids(condition: str, how: str) -> DataFrame:
        ids = broadcast_if_small(
            project(decisions.filter(condition), listed_id="doc_id")
        )
        return docs.join(ids, docs["doc_id"] == ids["listed_id"], how)

    unique_docs = join_matching_ids("NOT kept OR repeats > 1", "left_anti")
    repeated_condition = "kept AND repeats > 1"
    if decisions.filter(repeated_condition).isEmpty():
        return unique_docs
    repeated_docs = join_matching_ids(repeated_condition, "left_semi").select(
        struct("*").alias("row"), sort_key.alias("preference")
    )
    return unique_docs.union(
        aggregate(
            repeated_docs, "row.doc_id", row="min_by(row, (preference, to_json(row)))"
        ).select("row.*")
    )
