"""Test the built-in queries and the pipeline against sample and edge-case tables."""

import zlib
from functools import partial

import duckdb
import pandas as pd
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from piptide.llm import queries, queries_sql
from piptide.sources.workspace import materialize
from tests.builders import TableFactory, collect_sorted, run_concurrently
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    inject_words,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
# Expected row count per query when each input table has two rows that are null except for the ID.
NULL_INPUT_ROW_COUNTS = {
    queries.sentencepiece_ids: 2,
    queries.simhash_components: 2,
    queries.warc_round_trip: 2,
    queries.formatted_chats: 2,
    queries.nearest_vectors: 0,
    queries.packed_pieces: 2,
    queries.quality_scores: 2,
    queries.predicted_languages: 2,
    queries.toxicity_scores: 2,
    queries.exact_copies: 2,
    queries.vector_clusters: 0,
    queries.secret_summary: 2,
    corpus_pipeline.run: 0,
}
REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DEDUP_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
}
MODEL_CASES = [
    (queries.predicted_languages, "documents", "lang", "lang_pred", (3, 1), 0.99),
    (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.95),
    (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.95),
]


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    input_dirs = {"sample": data_dir}
    for dataset, rows in {"empty": [], "nulls": [(0,), (1,)]}.items():
        tables = TableFactory(spark, tmp_path_factory.mktemp(dataset))
        input_dirs[dataset] = str(tables.folder)
        for name, schema in SCHEMAS.items():
            tables.land(f"{name}.parquet", StructType.fromDDL(schema), rows)

    def run_query(query, dataset):
        return query(spark, input_dirs[dataset]).toArrow()

    cases = [
        (query, dataset)
        for query in reversed(NULL_INPUT_ROW_COUNTS)
        for dataset in ("empty", "nulls")
    ]
    cases += [
        (query, "sample")
        for query in [*(model_case[0] for model_case in MODEL_CASES), *REFERENCE_SQL]
    ]
    futures = run_concurrently({key: partial(run_query, *key) for key in cases})
    return lambda *key: futures[key].result()


@pytest.mark.parametrize("query", NULL_INPUT_ROW_COUNTS)
def test_handles_empty_and_null_inputs(results, query):
    empty_result = results(query, "empty")
    null_result = results(query, "nulls")
    assert (len(empty_result), len(null_result)) == (
        0,
        NULL_INPUT_ROW_COUNTS[query],
    ) and empty_result.schema.types == null_result.schema.types


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(results, data_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert_same_rows(
            results(query, "sample"), conn.sql(REFERENCE_SQL[query]).to_arrow_table()
        )


@pytest.mark.parametrize(
    "query, table, truth, guess, fold, least_accuracy", MODEL_CASES
)
def test_held_out_accuracy(
    results, data_dir, query, table, truth, guess, fold, least_accuracy
):
    predictions = results(query, "sample").to_pandas()
    assert sorted(predictions.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % fold[0] == fold[1] for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{data_dir}/{table}.parquet")
    )
    assert (held_out[truth] == held_out[guess]).mean() >= least_accuracy


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tmp_path_factory):
    # Every fourth synthetic document contains an invented insult that can only be learned from the labels.
    rows = [
        (
            n,
            (
                inject_words(generate_text(n), ["zorbnik"], n)
                if n % 4 == 0
                else generate_text(n)
            ),
        )
        for n in range(120)
    ]

    def compute_scores(flipped_ids: set[int]) -> list[float]:
        tables = TableFactory(spark, tmp_path_factory.mktemp("labels"))
        tables.land("documents.parquet", DOCUMENTS_SCHEMA, rows)
        tables.land(
            "labels.parquet",
            LABELS_SCHEMA,
            [(n, 1, int((n % 4 == 0) != (n in flipped_ids))) for n, _ in rows],
        )
        scores_df = queries.toxicity_scores(spark, str(tables.folder))
        return [score for _, score in collect_sorted(scores_df, "doc_id", "score")]

    baseline_scores = compute_scores(set())
    assert [score >= 0.5 for score in baseline_scores] == [n % 4 == 0 for n, _ in rows]
    assert compute_scores(
        {n for n, _ in rows if zlib.crc32(str(n).encode()) % 5 == 0}
    ) == pytest.approx(baseline_scores)


def test_each_stage_drops_only_expected_documents(spark, tables):
    # Synthetic documents: clean texts, toxic texts, texts without letters, exact duplicates and a near-duplicate.
    clean = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["ka", "el"] * 50)
    ]
    clean.append((100, generate_text(0, 30_000), "ka"))
    toxic = [
        (
            200 + n,
            inject_words(generate_text(200 + n), ["idiot", "scum", "loser"], n),
            "ka",
        )
        for n in range(12)
    ]
    duplicates = [
        (400, clean[3][1].replace(" ", "\n")),
        clean[4],
        (500, clean[5][1].upper()),
    ]
    rows = [
        *clean,
        *toxic,
        (300, None),
        (301, "1234 !!"),
        *duplicates,
        (None, generate_text(999)),
    ]
    tables.land("documents.parquet", DOCUMENTS_SCHEMA, rows)
    tables.land(
        "labels.parquet",
        LABELS_SCHEMA,
        [(row[0], 1, int(row in toxic)) for row in (clean + toxic)[::2]],
    )

    docs, dropped_ids = (
        with_conflicting_columns(tables.frame(DOCUMENTS_SCHEMA, rows)),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(
            stage(spark, docs, str(tables.folder)), name
        )
        assert docs.columns == input_docs.columns
        dropped_ids.append(
            [
                n
                for (n,) in collect_sorted(
                    input_docs.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [[300, 301], list(range(200, 212)), [4, 400], [500]]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tables.folder))
    assert collect_sorted(packed_df.where("piece = 0"), "doc_id") == [
        (None,),
        *((n,) for n in range(101)),
    ]
