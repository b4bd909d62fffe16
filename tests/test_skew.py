from piptide.operators import skew
from tests.builders import collect_sorted


def test_salted_join_matches_plain_join_with_skew_on_either_side(tables, monkeypatch):
    row_counts_by_key = {
        "left": (40, 2),
        "right": (1, 25),
        "both": (21, 12),
        "alone": (30, 0),
        "light": (3, 3),
        None: (15, 15),
    }
    left_df, right_df = (
        tables.frame(
            f"key STRING, {column} INT",
            [
                (key, n)
                for key, counts in row_counts_by_key.items()
                for n in range(counts[side])
            ],
        )
        for side, column in enumerate("ab")
    )
    salt_counts = collect_sorted(
        skew.find_skewed_keys(left_df, right_df, ["key"], 10),
        "left_parts",
        "right_parts",
    )
    assert salt_counts == [(1, 3), (2, 2), (3, 0), (3, 2), (4, 1)]
    expected = collect_sorted(left_df.join(right_df, "key"))
    assert (
        collect_sorted(skew.salted_join(left_df, right_df, ["key"], ("a", "b"), 10))
        == expected
    )
    monkeypatch.setattr(skew, "HEAVY_KEYS", 2)
    assert (
        collect_sorted(skew.salted_join(left_df, right_df, ["key"], ("a", "b"), 10))
        == expected
    )
