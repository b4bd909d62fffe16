import numpy as np
import pytest
from pyspark.sql.functions import col

from piptide.llm.logistic import SparseFeatures, fit_logistic, sigmoid
from piptide.llm.quality import (
    HierarchicalPrior,
    TextClassifier,
    extract_host,
    extract_first_path_segment,
    score_quality,
    with_site_priors,
)
from piptide.llm.queries import quality_scores
from tests.builders import collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(300, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    weights = fit_logistic(
        SparseFeatures.of(features), sigmoid(features @ true_weights), np.ones(3), 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=1e-4)


def test_extracts_host_and_first_path_segment(tables):
    urls = [
        "HTTPS://me@WWW.A.example:80/news/1?x=/y/",
        "b.example/en/",
        "http://c.example/page",
        "src7",
        None,
    ]
    urls_df = tables.frame("n INT, url STRING", list(enumerate(urls)))
    assert [
        row[1:]
        for row in collect_sorted(
            urls_df.select(
                "n", extract_host(urls_df.url), extract_first_path_segment(urls_df.url)
            )
        )
    ] == [
        ("a.example", "news"),
        ("b.example", "en"),
        ("c.example", ""),
        ("src7", ""),
        (None, None),
    ]


def test_recovers_prior_strengths_from_simulated_hierarchy(tables):
    rng, rows = np.random.default_rng(0), []
    for host, host_rate in enumerate(rng.beta(7, 3, 1500)):
        for path_rate in rng.beta(
            20 * host_rate, 20 * (1 - host_rate), rng.integers(1, 8)
        ):
            size = int(rng.integers(1, 40))
            rows.append((host, size, *[float(rng.binomial(size, path_rate))] * 2))
    prior = HierarchicalPrior.estimate(
        tables.frame("host BIGINT, size BIGINT, total DOUBLE, squares DOUBLE", rows)
    )
    assert prior.rate == pytest.approx(0.7, abs=0.02)
    assert (prior.host_strength, prior.path_strength) == pytest.approx(
        (10 * 20 / 21, 20), rel=0.15
    )


def test_site_priors_resolve_ambiguous_texts_with_shrinkage_for_sparse_sites(
    tables, as_if_huge
):
    # Host, path, and counts of clearly good and clearly bad documents. Each site also has one ambiguous document.
    sites = [
        ("good", "a", 40, 2),
        ("good", "b", 35, 1),
        ("good", "ads", 5, 25),
        ("good", "new", 0, 0),
    ]
    sites += [("spam", "a", 2, 40), ("spam", "b", 1, 35), ("spam", "new", 0, 0)]
    sites += [("tiny", "a", 0, 1), (None, None, 0, 0)]
    rows = [(n, host, path, 0.0) for n, (host, path, _, _) in enumerate(sites)]
    rows += [
        (None, host, path, log_odds)
        for host, path, num_good, num_bad in sites
        for log_odds in [9.0] * num_good + [-9.0] * num_bad
    ]
    scored_rows = with_site_priors(
        tables.frame("doc_id BIGINT, host STRING, path STRING, log_odds DOUBLE", rows)
    ).collect()
    site_scores = {
        sites[row.doc_id][:2]: row.score
        for row in scored_rows
        if row.doc_id is not None
    }
    assert len(scored_rows) == len(rows) and site_scores[None, None] == pytest.approx(
        0.5
    )
    assert (
        site_scores["good", "a"]
        > site_scores["good", "new"]
        > 0.5
        > site_scores["spam", "new"]
        > site_scores["spam", "a"]
    )
    assert (
        0.5
        > site_scores["tiny", "a"]
        > site_scores["good", "ads"]
        > site_scores["spam", "a"]
    )
    assert all(
        (row.score > 0.5) == (row.text_score > 0.5)
        for row in scored_rows
        if row.doc_id is None
    )


def test_quality_scores_match_leave_one_out_reference(spark, tables, monkeypatch):
    # Synthetic sites where the fraction of deliberately corrupted texts depends on host and path.
    rng = np.random.default_rng(2)
    rows = []
    labels = []
    captured_priors = []
    original_estimate = HierarchicalPrior.estimate
    sites = [
        (host, path)
        for host in range(8)
        for path in range(1 + host % 4)
        for _ in range(rng.integers(1, 30))
    ]
    for n, (host, path) in enumerate(sites):
        good = rng.random() < 0.1 + 0.07 * host + 0.4 * (path % 2)
        text = generate_text(n).replace(" ", " " if good else "$$$ ")
        rows.append((n, text, "ka", f"https://www.h{host}.example/p{path}/{n}"))
        labels.append((n, int(good) if n % 9 else 1 - int(good)))
    tables.land("documents.parquet", DOCUMENTS_SCHEMA, rows)
    tables.land("labels.parquet", LABELS_SCHEMA, labels)
    monkeypatch.setattr(
        HierarchicalPrior,
        "estimate",
        lambda paths: captured_priors.append(original_estimate(paths))
        or captured_priors[0],
    )
    scores_pdf = (
        quality_scores(spark, str(tables.folder))
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )

    # Compute the best linear predictor from the document covariance matrix, in units of the within-path variance.
    (rate, host_strength, path_strength), (host, path) = (
        vars(captured_priors[0]).values(),
        np.array(sites).T,
    )
    host_covariance = (host[:, None] == host) / host_strength
    site_covariance = (
        host_covariance
        + ((host[:, None] == host) & (path[:, None] == path)) / path_strength
    )
    covariance = site_covariance + np.eye(len(sites))
    deviations = scores_pdf.text_score.to_numpy() - rate

    def predict_prior(cross_covariance: np.ndarray, observed: np.ndarray) -> float:
        return rate + cross_covariance[observed] @ np.linalg.solve(
            covariance[np.ix_(observed, observed)], deviations[observed]
        )

    assert host_strength < 100 and path_strength < 100
    for n, row in scores_pdf.iterrows():
        prior = predict_prior(
            site_covariance[n], (host == host[n]) & (np.arange(len(sites)) != n)
        )
        good = row.text_score * prior / rate
        bad = (1 - row.text_score) * (1 - prior) / (1 - rate)
        expected = (
            predict_prior(host_covariance[n], (host == host[n]) & (path != path[n])),
            prior,
            good / (good + bad),
        )
        assert (row.host_prior, row.path_prior, row.score) == pytest.approx(expected)


def test_rejects_unseen_low_quality_texts_and_scores_edge_case_rows(tables):
    # Every fourth text is deliberately corrupted.
    texts = [
        generate_text(n, 20 + n).replace(
            " ", " " if n % 4 else ("$$$ ", " | ", "!! ")[n % 3]
        )
        for n in range(200)
    ]
    rows = [(n, text, "ka", f"site{n % 5}") for n, text in enumerate(texts)]
    rows += [
        (300 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ] + [(None, "x"), rows[1]]
    labels = tables.frame(
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(120)]
        + [(None, 1), (1, 1), (2, None), (3, 7)],
    )
    docs = with_conflicting_columns(tables.frame(DOCUMENTS_SCHEMA, rows))
    classifier = TextClassifier.fit(
        docs, with_conflicting_columns(labels), training_rows=100
    )
    scored_rows = score_quality(docs, classifier, col("source"), col("lang")).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[n].predicted for n in range(120, 200)] == [
        int(n % 4 > 0) for n in range(120, 200)
    ]
    assert rows_by_id[300].score == rows_by_id[301].score
