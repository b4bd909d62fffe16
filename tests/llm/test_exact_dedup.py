import hashlib
import re
from collections import defaultdict

from piptide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    return sorted(
        (
            member_id,
            min(ids),
            len(ids),
            member_id == min(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for member_id in ids
    )


def test_edge_case_and_long_texts_match_brute_force(tables):
    long_text = generate_text(1, 200_000)
    whitespace_variants = ["a b", "a\tb", "a \r\n b", "a\n b", "a b ", "A b", "a b"]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *whitespace_variants,
                long_text,
                long_text + "x",
                long_text.replace(" ", "\n"),
                *EDGE_CASE_TEXTS,
            ],
            start=-3,
        )
    )
    result_df = find_exact_duplicates(
        with_conflicting_columns(tables.frame(TEXTS_SCHEMA, rows[::-1]))
    )
    assert collect_sorted(result_df, *COLUMNS) == brute_force_dedup(rows)


def test_groups_by_content_despite_hash_collisions_and_skew(tables, as_if_huge):
    rows = list(enumerate(["rare", *["hot  text"] * 40, "other", "rare", "hot text"]))
    assert collect_sorted(
        find_exact_duplicates(tables.frame(TEXTS_SCHEMA, rows), hash_bits=0), *COLUMNS
    ) == brute_force_dedup(rows)


def test_deduplicates_repeated_ids_and_preserves_null_id_rows(tables):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (None, "a"),
        (4, None),
        (5, ""),
        (6, "c"),
    ]
    docs = with_conflicting_columns(tables.frame(TEXTS_SCHEMA, rows))
    assert hashlib.sha256(b"c").digest() < hashlib.sha256(b"b").digest()
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (3, "c"),
        (4, None),
    ]
