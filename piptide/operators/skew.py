"""Salted inner equi-join that detects skewed keys on either side and spreads each across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from piptide.functions.sql import aggregate, extend, project

# Approximate row limit per salt bucket, for each side of the join.
MAX_ROWS_PER_SALT = 20_000
# Maximum number of keys to salt, which bounds the broadcast size. Any other key has under 0.001% of the rows.
HEAVY_KEYS = 100_000
_SIDES = ("left", "right")


def find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_salt: int = MAX_ROWS_PER_SALT,
) -> DataFrame:
    """Return the `key_hash` and salt bucket counts (`left_parts`, `right_parts`) of keys skewed on either side."""
    hash_expr = f"xxhash64({', '.join(key)})"
    union_df = project(left, key_hash=hash_expr, side="'left'").union(
        project(right, key_hash=hash_expr, side="'right'")
    )
    salt_counts = {
        f"{side}_parts": f"int(ceil(count_if(side = '{side}') / {rows_per_salt}))"
        for side in _SIDES
    }
    skewed_keys_df = aggregate(union_df, "key_hash", **salt_counts).filter(
        "greatest(left_parts, right_parts) > 1"
    )
    return skewed_keys_df.orderBy(
        expr("-(left_parts + right_parts)"), "key_hash"
    ).limit(HEAVY_KEYS)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    salt_by: tuple[str, str],
    rows_per_salt: int = MAX_ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join on `key`, salting skewed keys. Each side is scanned twice: once to count and once to join.

    Rows of a skewed key are salted by hashing their side's `salt_by` expression, then replicated for every salt of the
    other side, giving each salt combination its own join key. A skewed key missing from one side is never shuffled.
    """
    skewed_keys_df = broadcast(find_skewed_keys(left, right, key, rows_per_salt))

    def add_salts(
        df: DataFrame, salt_source: str, this_side: str, other_side: str
    ) -> DataFrame:
        joined_df = extend(df, key_hash=f"xxhash64({', '.join(key)})").join(
            skewed_keys_df, "key_hash", "left"
        )
        salt_exprs = {
            f"{this_side}_salt": f"int(pmod(xxhash64({salt_source}), greatest({this_side}_parts, 1)))",
            f"{other_side}_salt": f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1))",
        }
        return project(
            joined_df.filter(f"{other_side}_parts IS DISTINCT FROM 0"),
            *df.columns,
            **salt_exprs,
        )

    salt_cols = [f"{side}_salt" for side in _SIDES]
    return (
        add_salts(left, salt_by[0], *_SIDES)
        .join(add_salts(right, salt_by[1], *_SIDES[::-1]), [*key, *salt_cols])
        .drop(*salt_cols)
    )
