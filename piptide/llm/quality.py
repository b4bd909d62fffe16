"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A logistic model predicts the probability that each text is high quality. Aggregating these over the corpus estimates
the variance between hosts, and between paths within a host. Each host's rate is shrunk towards the corpus rate and each
path's towards its host's, with stronger shrinkage for smaller groups (Jewell, 1975). The path rate then replaces the
corpus rate as the prior for its documents. Priors are leave-one-out: a document is excluded from its own prior.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract

from piptide.functions.sql import aggregate, extend, literal, project
from piptide.llm.batches import map_texts
from piptide.llm.joins import salted_join_groups
from piptide.llm.logistic import SparseFeatures, fit_logistic
from piptide.llm.training_samples import (
    aggregate_by_doc_id,
    draw,
    clean_labels,
    with_texts,
)
from piptide.sources.workspace import materialize

TRAINING_ROWS = 20_000
# Byte classes whose relative frequencies are used as text features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"|<>[]{}/\\=_",
    b"#$%&*+@^`~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 5
# Lower and upper bounds on prior strength, in pseudo-documents.
_WEAKEST, _STRONGEST = 2.0, 1e6
# Clamp priors away from 0 and 1 so that no site is treated as entirely good or entirely bad.
_MIN_PRIOR = 0.005


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercased host without 'www.'. The scheme is optional, so bare hostnames are accepted."""
    return regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )


def extract_first_path_segment(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string if there is none."""
    return regexp_extract(url, r"^(?:[^/?#]*://)?+[^/?#]*/([^/?#]*)/", 1)


def _extract_text_features(text: bytes) -> np.ndarray:
    words, lines = text.split(), text.splitlines()
    byte_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(text), 1)
    )
    duplicate_ratios = [
        (len(parts) - len(set(parts))) / max(len(parts), 1) for parts in (words, lines)
    ]
    length_stats = [
        len(words),
        len(text) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    ]
    return np.concatenate(
        [np.sqrt(byte_ratios), duplicate_ratios, np.log1p(length_stats) / 10]
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build one row per text: intercept, byte class ratios, duplicate word and line ratios, and length statistics."""
    features = np.reshape(
        [_extract_text_features(text or b"") for text in texts.to_pylist()],
        (-1, _NUM_FEATURES),
    )
    return np.column_stack([np.ones(len(texts)), features])


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression quality classifier over language-agnostic, document-level features."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
    ) -> Self:
        """Train on at most `training_rows` of the docs (doc_id, text) that have labels (doc_id, quality).

        If no docs are labelled, the model predicts 0.5 for every text.
        """
        sampled = draw(
            aggregate_by_doc_id(docs).join(clean_labels(labels, "quality"), "doc_id"),
            training_rows,
        )
        text = col("text").cast("binary")
        features_col = map_texts(
            lambda texts: pa.array(list(_build_feature_matrix(texts))),
            "ARRAY<DOUBLE>",
            text,
        )
        sample = (
            with_texts(sampled, docs)
            .select("doc_id", "label", features_col.alias("x"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            sample["x"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_FEATURES + 1)
        )
        return cls(
            fit_logistic(
                SparseFeatures.of(features),
                sample["label"].to_numpy(),
                np.zeros(_NUM_FEATURES + 1),
                penalty=0.01,
            )
        )

    def log_odds(self, text: Column) -> Column:
        return map_texts(
            lambda texts: pa.array(_build_feature_matrix(texts) @ self.weights),
            "DOUBLE",
            text.cast("binary"),
        )


@dataclass(frozen=True)
class HierarchicalPrior:
    """The corpus-wide `rate` of high-quality documents, and the host and path prior strengths in pseudo-documents."""

    rate: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, path_stats: DataFrame) -> Self:
        """Estimate the prior by nested ANOVA (method of moments) from each path's `size`, `total` and `squares`."""
        sum_exprs = {name: f"sum({name})" for name in ("size", "total", "squares")}
        path_exprs = {
            "paths": "count(*)",
            "by_path": "sum(total * total / size)",
            "crowding": "sum(pow(size, 2))",
        }
        host_stats = aggregate(path_stats, "host", **sum_exprs, **path_exprs)
        corpus = aggregate(
            host_stats,
            **{name: f"sum({name})" for name in (*sum_exprs, *path_exprs)},
            hosts="count(*)",
            by_host="sum(total * total / size)",
            host_crowding="sum(pow(size, 2))",
            inner_crowding="sum(crowding / size)",
        ).first()
        if not corpus.hosts:
            return cls(0.5, _STRONGEST, _STRONGEST)

        def estimate_variance(excess: float, denominator: float) -> float:
            return max(excess, 0.0) / denominator if denominator > 0.5 else 0.0

        n = corpus.size
        within_var = estimate_variance(
            corpus.squares - corpus.by_path, n - corpus.paths
        )
        path_excess = (
            corpus.by_path - corpus.by_host - (corpus.paths - corpus.hosts) * within_var
        )
        path_var = estimate_variance(path_excess, n - corpus.inner_crowding)
        host_excess = (
            corpus.by_host - corpus.total**2 / n - (corpus.hosts - 1) * within_var
        )
        host_excess -= (corpus.inner_crowding - corpus.crowding / n) * path_var
        host_var = estimate_variance(host_excess, n - corpus.host_crowding / n)
        strengths = (
            within_var / var if var > 1e-12 else _STRONGEST
            for var in (host_var, path_var)
        )
        return cls(
            corpus.total / n,
            *(min(max(strength, _WEAKEST), _STRONGEST) for strength in strengths),
        )


def _log_odds(rate_expr: str) -> str:
    return (
        f"(-ln(1 / least(greatest({rate_expr}, {_MIN_PRIOR}D), {1 - _MIN_PRIOR}D) - 1))"
    )


def with_site_priors(text_scores: DataFrame) -> DataFrame:
    """Return doc_id, text_score, host_prior, path_prior and the final `score` per row (doc_id, host, path, log_odds).

    `host_prior` is estimated from the host's other paths, and `path_prior` from `host_prior` and the path's other
    documents. A null host or path is treated as an empty string.
    """
    site_keys = {
        "host": "xxhash64(coalesce(host, ''))",
        "path": "xxhash64(coalesce(host, ''), coalesce(path, ''))",
    }
    rows = materialize(
        project(
            text_scores,
            "doc_id",
            "log_odds",
            **site_keys,
            text_score="1 / (1 + exp(-log_odds))",
        ),
        "texts",
    )
    agg_exprs = {
        "size": "count(*)",
        "total": "sum(text_score)",
        "squares": "sum(text_score * text_score)",
    }
    paths = materialize(aggregate(rows, "host", "path", **agg_exprs), "paths")
    rate, host_strength, path_strength = map(
        literal, vars(HierarchicalPrior.estimate(paths)).values()
    )

    # A path's weight in its host's estimate saturates at `path_strength` documents, however large the path is.
    paths = extend(
        paths,
        weight=f"size * {path_strength} / (size + {path_strength})",
        good="weight * total / size",
    )
    hosts = aggregate(
        paths, "host", size="count(*)", host_weight="sum(weight)", host_good="sum(good)"
    )
    paths = salted_join_groups(
        paths.withColumnRenamed("size", "members"),
        materialize(hosts, "hosts"),
        "host",
        "path",
    )
    host_precision = f"({host_strength} + host_weight - weight)"
    host_prior = f"({host_strength} * {rate} + host_good - good) / {host_precision}"
    # The between-path variance and the variance of the leave-one-out host estimate are additive.
    prior_exprs = {
        "host_prior": host_prior,
        "strength": f"1 / (1 / {path_strength} + 1 / {host_precision})",
    }
    paths = materialize(
        project(paths, "path", "total", size="members", **prior_exprs), "path-priors"
    )

    path_prior = "(strength * host_prior + total - text_score) / (strength + size - 1)"
    rows = extend(
        salted_join_groups(rows, paths, "path", "doc_id, log_odds"),
        path_prior=path_prior,
    )
    score = f"1 / (1 + exp({_log_odds(rate)} - {_log_odds('path_prior')} - log_odds))"
    return project(
        rows, "doc_id", "text_score", "host_prior", "path_prior", score=score
    )


def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Score each row (doc_id, text), returning the columns of `with_site_priors` plus `predicted` (1 for high quality).

    Null texts are treated as empty, and texts are never truncated. A score of exactly 0.5 counts as high quality. Rows
    with a null id are scored normally. Duplicate rows are each scored and each count towards their site's priors. Empty
    input gives empty output. Other columns are ignored, regardless of their names, unless `host` or `path` uses them.
    """
    site_cols = (host.cast("string").alias("host"), path.cast("string").alias("path"))
    text_scores = docs.select(
        "doc_id", *site_cols, classifier.log_odds(col("text")).alias("log_odds")
    )
    return extend(with_site_priors(text_scores), predicted="int(score >= 0.5)")
