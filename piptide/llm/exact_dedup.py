"""Exact deduplication by content hash, verified byte by byte. Runs entirely in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from piptide.errors import SettingError
from piptide.functions.sql import aggregate, extend, project
from piptide.llm.joins import (
    broadcast_if_small,
    select_texts_with_id,
    salted_join_groups,
    filter_kept_documents,
)
from piptide.sources.workspace import materialize

# Collapse each run of ASCII whitespace to one space. Single spaces, the most common case, are never matched.
_NORMALISED_TEXT_EXPR = (
    r"binary(regexp_replace(text, r'[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))', ' '))"
)
# Approximate number of text bytes compared per slice of a hash group.
COMPARED_BYTES = 16 << 20


def _hash_documents(texts: DataFrame, hash_bits: int) -> DataFrame:
    """Return one narrow row per document with its digest, hash, byte size and row count."""
    contents = project(texts, "doc_id", content=_NORMALISED_TEXT_EXPR)
    hashed = project(
        contents, "doc_id", digest="unhex(sha2(content, 256))", bytes="length(content)"
    )
    documents = aggregate(
        hashed,
        "doc_id",
        digest="min(digest)",
        bytes="sum(bytes + 16L)",
        repeats="count(*)",
    )
    return extend(documents, hash=f"substring(digest, 1, {hash_bits // 8})")


def _with_hash_groups(documents: DataFrame) -> DataFrame:
    """Add the smallest id (`keep_id`), `size` and number of comparison `slices` of each document's hash group."""
    agg_exprs = {
        "keep_id": "min(doc_id)",
        "size": "count(*)",
        "slices": f"ceil(sum(bytes) / {COMPARED_BYTES})",
    }
    groups = materialize(
        aggregate(documents, "hash", **agg_exprs).filter("size > 1"), "hash-groups"
    )
    joined = salted_join_groups(documents, groups, "hash", "doc_id", "left")
    return extend(joined, keep_id="coalesce(keep_id, doc_id)", size="coalesce(size, 1)")


def _find_hash_collisions(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the ids whose content differs from their group's canonical document. Singleton groups are skipped."""
    candidates = project(
        classes.filter("size > 1"),
        "doc_id",
        "keep_id",
        "slices",
        version="IF(repeats > 1, digest, NULL)",
    )
    members = extend(
        texts.join(broadcast_if_small(candidates), "doc_id"),
        content=_NORMALISED_TEXT_EXPR,
    )
    members = members.filter(
        "version IS NULL OR version = unhex(sha2(content, 256))"
    ).drop("text", "version")
    members = materialize(
        extend(members, slice="pmod(xxhash64(monotonically_increasing_id()), slices)"),
        "copies",
    )

    canonical = members.filter("doc_id = keep_id").dropDuplicates(["keep_id"])
    canonical = project(
        canonical,
        "keep_id",
        kept_content="content",
        slice="explode(sequence(0L, slices - 1))",
    )
    pairs = members.filter("doc_id != keep_id").join(
        canonical.hint("merge"), ["keep_id", "slice"]
    )
    return pairs.filter("content != kept_content").select("doc_id").distinct()


def find_exact_duplicates(docs: DataFrame, hash_bits: int = 128) -> DataFrame:
    """Return keep_id, group_size, kept, text_sha256 and the row count (`repeats`) for each document (doc_id, text).

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Documents
    are grouped by the first `hash_bits` of their SHA-256, the smallest id in each group is kept, and the other members
    are compared with it. Those that differ are regrouped and compared again, so a hash collision never loses data.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are omitted. Rows that share an
    id are one document; if their texts differ, the one with the smallest digest is used. Empty input gives empty
    output. Other columns are ignored, regardless of their names.
    """
    if hash_bits % 8 or not 0 <= hash_bits <= 256:
        raise SettingError(
            f"The hash must have whole bytes and at most 256 bits, not {hash_bits}"
        )
    texts = select_texts_with_id(docs)
    documents = _hash_documents(texts, hash_bits)
    while True:
        classes = materialize(
            _with_hash_groups(materialize(documents, "digests")), "classes"
        )
        collisions = materialize(_find_hash_collisions(texts, classes), "collisions")
        if collisions.isEmpty():
            break
        flagged = classes.join(extend(collisions, suffix="X'00'"), "doc_id", "left")
        documents = extend(flagged, hash="concat(hash, coalesce(suffix, X''))").select(
            *documents.columns
        )
    output_exprs = {
        "group_size": "size",
        "kept": "doc_id = keep_id",
        "text_sha256": "lower(hex(digest))",
    }
    return project(classes, "doc_id", "keep_id", **output_exprs, repeats="repeats")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one unchanged row per document kept by `find_exact_duplicates`, plus all rows with a null id.

    All input columns are preserved, regardless of their names.
    """
    digest = expr(f"sha2(coalesce({_NORMALISED_TEXT_EXPR}, X''), 256)")
    return filter_kept_documents(docs, find_exact_duplicates(docs), digest)
