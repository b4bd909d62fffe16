"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is materialized.

Every stage takes the session, the previous stage's output, and the table directory. The two filter stages train
their models on that directory's labelled rows, and all but the last stage preserve their input's columns,
whatever their names. Only the first stage repartitions a small input across cores; the others inherit its file layout.
"""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.sql import extend
from piptide.llm import queries
from piptide.llm.exact_dedup import drop_exact_duplicates
from piptide.llm.language import drop_unidentified
from piptide.llm.packing import pack
from piptide.llm.simhash import drop_near_duplicates
from piptide.llm.tokens import tokenize_into_pieces
from piptide.llm.toxicity import drop_toxic
from piptide.operators.partitioning import rebalance_scan
from piptide.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no trained language by score or spelling.

    Texts are never truncated. Duplicates are kept or dropped together, and empty input gives empty output.
    """
    return drop_unidentified(
        rebalance_scan(docs), queries.train_language_identifier(spark, sf_dir)
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, treating null text as empty.

    Texts are never truncated. Duplicates are kept or dropped together, and empty input gives empty output.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id. Rows with a null id are kept.

    Null text is treated as empty, and texts are never truncated. Duplicate rows are kept once, and empty input
    gives empty output.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates. Rows with a null id are kept.

    Texts are linked when their SimHash fingerprints are within Hamming distance 2. Null and empty texts are linked
    to each other, and texts are never truncated. Duplicate rows are kept once, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a sequence and an offset.

    Use `piptide.llm.packing.sequences` to concatenate the pieces. A null or empty text yields one piece holding only
    the end token, and a long text is split into as many pieces as needed. Ties in piece length are broken by id.
    Duplicate rows and rows with a null id are packed too, and empty input gives empty output.
    """
    pieces = tokenize_into_pieces(
        docs, queries.resolve_vocabulary_path(queries.WORD_VOCABULARY)
    )
    packed = pack(extend(pieces, ids_crc32="crc32(ids)"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_civil),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
