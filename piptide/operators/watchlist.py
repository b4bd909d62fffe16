"""Select news for each pair by its watchlist countries and keywords, without cross-joining records and pairs.

Pairs share terms, so records are matched against the distinct terms and reduced to the top N by tone strength per
day, country and keyword before being joined to pairs. This pruning is lossless: a record in a pair's top N is also
in the top N for the country and keyword it matched on.

An Aho-Corasick automaton finds all terms in a single pass over the text, so the cost per record doesn't grow with
the number of terms. Executors need `pyahocorasick`.
"""

import math
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, concat, make_valid_utf8

from piptide.functions.dates import is_business_day
from piptide.functions.numbers import mean_tone
from piptide.functions.sql import aggregate, extend, project
from piptide.operators.news import DAILY_LIMIT, rank_by_tone_strength, apply_group_limit
from piptide.operators.partitioning import rebalance_scan, repartition_by_keys
from piptide.session import configured
from piptide.sources.workspace import materialize

# Approximate bytes of terms per automaton. Larger term sets need more passes over the records.
TERM_BYTES = 2_000_000
# The column to search for each kind of term.
_SEARCH_COLUMNS = {"country": "locations", "keyword": "lowered"}
# Broadcast threshold for (pair, country, keyword) combinations. Above it, they are replicated per salt and shuffled.
MAX_BROADCAST_COMBINATIONS = 500_000
# Target number of combinations per shard of pairs, and of candidate records per task.
_SHARE_COMBINATIONS = 25_000
_TASK_CANDIDATES = 2_000_000
# Lets a join on the terms and `cell` reuse a partitioning by `cell` alone.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_RECORD_COLUMNS = ("record_id", "file_date", "tone_value")


def _explode_watchlist(watchlist_df: DataFrame) -> DataFrame:
    """Explode the watchlist into one row per pair, country and lower-cased keyword."""
    countries_df = project(
        watchlist_df, "pair", "keywords", country="explode(array_distinct(countries))"
    )
    keyword = "explode(array_distinct(transform(keywords, listed -> lower(listed))))"
    return project(countries_df, "pair", "country", keyword=keyword).filter(
        "country != '' AND keyword != ''"
    )


def _find_terms(text_col: str, terms: Sequence[str]) -> Column:
    """Return an array column of the `terms` that occur as substrings of `text_col`."""
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_terms(texts: pa.Array) -> pa.Array:
        matches = (
            sorted({term for _, term in automaton.iter(text or "")})
            for text in texts.to_pylist()
        )
        return pa.array(matches, pa.list_(pa.string()))

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(match_terms, "ARRAY<STRING>").asNondeterministic()(
        make_valid_utf8(col(text_col))
    )


def _with_matched_terms(
    records_df: DataFrame, terms_df: DataFrame, num_passes: int
) -> DataFrame:
    """Add each record's matched terms as `country_list` and `keyword_list`. Terms are collected in bounded batches."""
    matched_df = extend(
        records_df,
        **{
            f"{kind}_list": "CAST(array() AS ARRAY<STRING>)" for kind in _SEARCH_COLUMNS
        },
    )
    for pass_index in range(num_passes):
        matched_df = (
            materialize(matched_df, "terms-found") if pass_index else matched_df
        )
        batch_df = aggregate(
            terms_df.filter(f"pmod(xxhash64(term), {num_passes}) = {pass_index}"),
            "kind",
            terms="collect_list(term)",
        )
        match_cols = {
            f"{kind}_list": _find_terms(_SEARCH_COLUMNS[kind], terms)
            for kind, terms in batch_df.collect()
        }
        matched_df = matched_df.withColumns(
            {name: concat(name, matches) for name, matches in match_cols.items()}
        )
    return matched_df


def _apply_limit_per_pair(candidates_df: DataFrame, limit: int) -> DataFrame:
    """Deduplicate candidates and apply the limit per pair and day.

    Expects input partitioned by `cell`, with all candidates for a given pair and day in the same cell.
    """
    # Sorting by a hash first is much faster than sorting by a date that many rows share.
    group_keys = ("xxhash64(file_date, pair)", "file_date", "pair", "cell")
    ranked_df = rank_by_tone_strength(
        project(candidates_df, "pair", *_RECORD_COLUMNS, "cell"), group_keys, limit + 1
    )
    return apply_group_limit(
        ranked_df.dropDuplicates([*group_keys[1:], "record_id"]), group_keys, limit
    ).drop("cell")


def _select_for_pairs(
    top_records_df: DataFrame,
    pair_terms_df: DataFrame,
    num_combinations: int,
    num_days: int,
    limit: int,
) -> DataFrame:
    """Join the top records per country and keyword to matching pairs, and keep each pair's top records per day.

    The partition key `cell` covers a few days and one shard of pairs. The task count scales with the join fan-out, so
    the sort size per task doesn't grow with the number of days or pairs, and the fanned-out rows are never shuffled.
    """
    num_shards = max(math.ceil(num_combinations / _SHARE_COMBINATIONS), 1)
    num_tasks = math.ceil(num_days * num_combinations * (limit + 1) / _TASK_CANDIDATES)
    pair_terms_df = extend(pair_terms_df, share=f"pmod(xxhash64(pair), {num_shards})")
    join_keys = ["country", "keyword", "share"]
    shard_terms_df = pair_terms_df.select(*join_keys).distinct()
    # Spark can't estimate the size of the exploded arrays, so use the combination count to decide whether to broadcast.
    if num_combinations <= MAX_BROADCAST_COMBINATIONS:
        sharded_df = extend(
            top_records_df.join(broadcast(shard_terms_df), join_keys[:2]),
            cell="xxhash64(file_date, share)",
        )
        return _apply_limit_per_pair(
            repartition_by_keys(sharded_df, "cell", at_least=num_tasks).join(
                broadcast(pair_terms_df), join_keys
            ),
            limit,
        )

    # These cells are too large to risk hash collisions, so each gets its own partition. Days hash unevenly across
    # salts, so use twice as many cells as tasks for headroom.
    parallelism = top_records_df.sparkSession.sparkContext.defaultParallelism
    num_salts = math.ceil(max(2 * num_tasks, parallelism) / num_shards)
    first_cell = f"int(share * {num_salts})"
    sharded_df = top_records_df.join(shard_terms_df.hint("merge"), join_keys[:2])
    sharded_df = extend(
        sharded_df, cell=f"{first_cell} + int(pmod(xxhash64(file_date), {num_salts}))"
    )
    replicated_df = extend(
        pair_terms_df,
        cell=f"explode(sequence({first_cell}, {first_cell} + {num_salts - 1}))",
    )
    sharded_df, replicated_df = (
        df.drop("share").repartitionById(num_shards * num_salts, "cell")
        for df in (sharded_df, replicated_df)
    )
    with configured(top_records_df.sparkSession, _COPARTITIONED_JOIN_CONF):
        candidates_df = sharded_df.join(
            replicated_df.hint("shuffle_hash"), [*join_keys[:2], "cell"]
        )
        return materialize(
            _apply_limit_per_pair(candidates_df, limit), "pair-selection"
        )


def select_news_per_pair(
    records_df: DataFrame,
    watchlist_df: DataFrame,
    limit: int = DAILY_LIMIT,
    term_bytes: int = TERM_BYTES,
) -> DataFrame:
    """Select the top records by tone strength that match each pair's watchlist, per business day."""
    pair_terms_df = _explode_watchlist(watchlist_df)
    unpivoted_df = project(
        pair_terms_df,
        "stack(2, 'country', country, 'keyword', keyword) AS (kind, term)",
    )
    terms_df = aggregate(unpivoted_df, "kind", "term", uses="count(*)")
    total_bytes, num_combinations = (
        aggregate(terms_df, size="sum(octet_length(term))", n="sum(uses) DIV 2")
        .fillna(0)
        .first()
    )

    business_day_df = records_df.filter(is_business_day("file_date"))
    num_days = business_day_df.select("file_date").distinct().count()
    rebalanced_df = rebalance_scan(
        business_day_df.select(*_RECORD_COLUMNS[:2], "tone", "locations", "themes")
    )
    texts_df = project(
        rebalanced_df,
        *_RECORD_COLUMNS[:2],
        "locations",
        lowered="lower(themes)",
        tone_value=mean_tone("tone"),
    )
    records_df = _with_matched_terms(
        texts_df, terms_df, math.ceil(total_bytes / term_bytes)
    )
    matched_df = project(
        records_df, *_RECORD_COLUMNS, "keyword_list", country="explode(country_list)"
    )
    matched_df = project(
        matched_df, *_RECORD_COLUMNS, "country", keyword="explode(keyword_list)"
    )
    top_records_df = rank_by_tone_strength(
        matched_df, ("file_date", "country", "keyword"), limit + 1
    )
    return _select_for_pairs(
        top_records_df, pair_terms_df, num_combinations, num_days, limit
    )
