"""Ready-made queries that run each corpus operator on a directory of tables."""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from piptide.errors import SettingError
from piptide.functions.sql import extend, literal, project
from piptide.llm.chat import format_chats
from piptide.llm.clustering import cluster_vectors, with_inertia
from piptide.llm.exact_dedup import find_exact_duplicates
from piptide.llm.language import LanguageIdentifier, identify_languages
from piptide.llm.packing import pack
from piptide.llm.periodic_runs import find_runs
from piptide.llm.quality import (
    TextClassifier,
    extract_host,
    extract_first_path_segment,
    score_quality,
)
from piptide.llm.search import top_inner_products
from piptide.llm.secrets import SECRET_RULES, find_secrets
from piptide.llm.simhash import find_near_duplicates
from piptide.llm.tokens import tokenize_into_pieces
from piptide.llm.toxicity import ToxicityModel, score_toxicity
from piptide.llm.unigram import encode_documents, load_unigram_model
from piptide.llm.warc import summarise_payloads, read_archive, write_archive
from piptide.operators.partitioning import rebalance_scan
from piptide.sources.checks import require_columns, require_path
from piptide.sources.tables import table_path
from piptide.sources.workspace import new_workspace_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"

# Holdout sets: these documents' labels are excluded from training so they can be used to measure accuracy.
LANGUAGE_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 3 = 1"
LABELS_HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 5 = 0"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table in `data_dir`, or all columns if none are given."""
    path = table_path(data_dir, table_name)
    require_path(spark, path)
    df = spark.read.parquet(path)
    require_columns(df.columns, columns, path)
    return df.select(*columns) if columns else df


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return f"{directory.rstrip('/')}/{filename}"


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", *extra_columns
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels", "doc_id", label_column).filter(
        f"NOT {LABELS_HOLDOUT_FILTER}"
    )


def train_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    """Train a language identifier on the documents in `data_dir`, excluding the held-out third."""
    return LanguageIdentifier.fit(
        _read_documents(spark, data_dir, "lang").filter(
            f"NOT {LANGUAGE_HOLDOUT_FILTER}"
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on all texts in `data_dir`, using only the labels outside the held-out fifth."""
    return ToxicityModel.fit(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as its most probable pieces and report whether they decode back to the original text."""
    model = load_unigram_model(
        spark, resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return extend(
        encode_documents(rebalance_scan(_read_documents(spark, data_dir)), model),
        pieces="array_size(ids)",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component (Hamming radius 2)."""
    components_df = find_near_duplicates(
        rebalance_scan(_read_documents(spark, data_dir))
    )
    return project(
        components_df,
        "doc_id",
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
        component_id="component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarise each record."""
    pages_df = read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    archive_dir = new_workspace_path(spark, "archive")
    write_archive(pages_df.withColumnRenamed("html", "payload"), archive_dir)
    return summarise_payloads(read_archive(spark, archive_dir))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and format it as ChatML."""
    return format_chats(
        read_corpus_table(
            spark, data_dir, "conversations", "conv_id", "turn", "role", "text"
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by inner product for each vector whose id is divisible by 50."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions, with a checksum replacing the ids."""
    pieces_df = tokenize_into_pieces(
        rebalance_scan(_read_documents(spark, data_dir)),
        resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir),
    )
    return pack(extend(pieces_df, ids_crc32="crc32(ids)").drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Host and path come from `source`; a missing path falls back to the language."""
    docs_df = _read_documents(spark, data_dir, "lang", "source")
    classifier = TextClassifier.fit(
        docs_df, _read_training_labels(spark, data_dir, "quality")
    )
    path = coalesce(
        nullif(extract_first_path_segment(col("source")), lit("")), col("lang")
    )
    scores_df = score_quality(
        rebalance_scan(docs_df), classifier, extract_host(col("source")), path
    )
    scores_df = extend(scores_df, held_out=LABELS_HOLDOUT_FILTER, kept="predicted = 1")
    return scores_df.select(
        "doc_id",
        "held_out",
        "score",
        "predicted",
        "kept",
        "text_score",
        "host_prior",
        "path_prior",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    predictions_df = identify_languages(
        rebalance_scan(_read_documents(spark, data_dir)),
        train_language_identifier(spark, data_dir),
    )
    return extend(predictions_df, held_out=LANGUAGE_HOLDOUT_FILTER).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its text alone."""
    scores_df = score_toxicity(
        rebalance_scan(_read_documents(spark, data_dir)),
        train_toxicity_model(spark, data_dir),
    )
    return extend(scores_df, held_out=LABELS_HOLDOUT_FILTER).select(
        "doc_id", "held_out", "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that exact deduplication keeps."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("repeats")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional vectors to 40 clusters in five iterations, and add inertias and a centroid digest."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    clustering = cluster_vectors(
        vectors_df, dimensions=64, clusters=40, rounds=5, seed=2
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.history[-1]
    ]
    columns = "vec_id", "cluster", "distance", "cluster_inertia", "inertia"
    return project(
        with_inertia(clustering.assignments),
        *columns,
        centroid_sha256=f"string({literal(digests)}[cluster])",
    )


def secret_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind, a digest of the plaintext spans, and all spans."""

    def format_spans(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    secrets_df = find_secrets(rebalance_scan(_read_documents(spark, data_dir)))
    secrets_df = extend(
        secrets_df, plain="filter(spans, span -> size(span.encodings) = 0)"
    )
    count_exprs = {
        f"n_{rule.kind}": f"bigint(size(filter(plain, span -> span.kind = '{rule.kind}')))"
        for rule in SECRET_RULES
    }
    return project(
        secrets_df,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({format_spans('plain')}, 256)",
        spans=format_spans("spans"),
    )


def summarise_periodic_runs(docs_df: DataFrame) -> DataFrame:
    """Return each document's periodic run count, first longest run, and digests of all runs and the collapsed text."""
    runs_df = extend(
        find_runs(docs_df),
        longest="get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)",
    )
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return project(
        runs_df,
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        exponent_milli="1000 * longest.length DIV longest.period",
        runs_sha256=f"sha2(array_join({run_lines_expr}, ''), 256)",
        collapsed_sha256="sha2(collapsed, 256)",
    )
