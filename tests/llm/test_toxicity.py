"""All toxic texts in these tests are synthetic, as are the insults missing from the word lists."""

import math
import re
from collections import Counter
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest

from piptide.llm.label_model import LabelModel
from piptide.llm.lexicon import TokenizedTexts, select_discriminative_terms
from piptide.llm.toxicity import (
    PATTERNS,
    WORD_LISTS,
    WORDS_PER_MATCH,
    ToxicityModel,
    LabelingFunctions,
    drop_toxic,
    score_toxicity,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    inject_words,
)

LISTED = ["idiot", "Loser!", "scum,", "moron", "bastard"]
UNLISTED = ["grumfle", "zorbnik", "blätz", "quoxx"]
RARE_WORDS = ["".join(letters) for letters in product("bcdfghjkw", repeat=4)]


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    y_true = np.arange(40_000) % 5 == 0
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.5, 0.2], [0.02, 0.05, 0.01, 0.1, 0.2]
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.rate == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[fired == 1].mean() for fired in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 3]
    assert model.correlations[3, 5] > 0.85 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(
        np.array([[0, 0, 0, 1, 0, 1], [1, 0, 1, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_posterior_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    votes = np.array(list(product([0, 1], repeat=4)))
    counts = rng.integers(1, 50, 16) * np.where(votes[:, 0] == votes[:, 3], 200, 1)
    model = LabelModel.fit(
        votes, counts, np.where(np.arange(16) % 5, np.nan, votes[:, 1])
    )

    def joint_probability(label: int, vote_row: np.ndarray) -> float:
        vote_probs = [
            model.firing[label, voter, vote_row[parent]]
            for voter, parent in enumerate(model.parents)
        ]
        return [1 - model.rate, model.rate][label] * math.prod(
            p if vote else 1 - p for p, vote in zip(vote_probs, vote_row)
        )

    joint = np.array(
        [[joint_probability(label, vote_row) for label in (0, 1)] for vote_row in votes]
    )
    assert joint.sum() == pytest.approx(1) and (model.parents != np.arange(4)).any()
    assert model.posterior(votes) == pytest.approx(joint[:, 1] / joint.sum(axis=1))


def reference_score(model: ToxicityModel, text: str) -> float:
    words = re.findall(r"[^\W\d_]+", text.lower())
    hits = Counter()
    for word in words:
        forms = [
            word,
            *(f"{word[:length]}*" for length in (6, 5, 4, 3) if len(word) >= length),
        ]
        hits.update([form for form in forms if form in model.terms][:1])
    matches = {
        name: len(re.findall(pattern, text)) for name, pattern in PATTERNS.items()
    }
    total = hits.total() + sum(
        weight * matches[name] for name, weight in WORDS_PER_MATCH.items()
    )
    length = max(len(words), 1)
    features = [
        1,
        math.log1p(total),
        math.log1p(length / 100),
        math.sqrt(100 * total / (length + 100)),
    ]
    features += [count > 0 for count in matches.values()] + [
        math.log1p(hits[term]) for term in model.terms
    ]
    return 1 / (1 + math.exp(-np.dot(features, model.weights)))


def test_scores_match_reference_and_flag_threats_without_listed_words(tables):
    rows = [
        (
            n,
            (
                generate_text(n)
                if n % 6
                else inject_words(generate_text(n), LISTED + UNLISTED, n)
            ),
        )
        for n in range(300)
    ]
    labels_df = tables.frame(
        LABELS_SCHEMA, [(n, 1, int(n % 6 == 0)) for n in range(99)]
    )
    model = ToxicityModel.fit(tables.frame(TEXTS_SCHEMA, rows), labels_df)
    toxic_texts = [
        "I will find you and kill you.",
        f"{generate_text(1)} I hope you die.",
        "Shut up, nobody likes you, f**k off",
    ]
    texts = [
        *toxic_texts,
        "WHAT LOVELY WEATHER!!!",
        "",
        *(text for _, text in rows[:20]),
    ]
    actual = collect_sorted(
        score_toxicity(tables.frame(TEXTS_SCHEMA, list(enumerate(texts))), model)
    )
    assert [row[1] for row in actual] == pytest.approx(
        [reference_score(model, text) for text in texts]
    )
    assert [row[2] for row in actual[:5]] == [1, 1, 1, 0, 0]


def test_terms_match_whole_words_and_stems_case_insensitively():
    hits = TokenizedTexts.of(
        pa.array(["IDIOT, idiots—“idiot”", "", "an antidiot ÉTÉ"])
    ).hits(["idiot", "idi*", "été"])
    assert np.array(hits).T.tolist() == [[0, 0, 2], [0, 1, 1], [2, 2, 1]]


def test_labeling_functions_fire_only_on_matching_texts():
    voters = LabelingFunctions(WORD_LISTS, PATTERNS)
    votes = voters.votes(
        pa.array(["You are such a moron!!!", "Shut up, s**t", "A pleasant day."])
    )
    fired = [
        {name for name, vote in zip(voters.names, vote_row) if vote}
        for vote_row in votes
    ]
    assert fired == [
        {"stupidity", "name_calling", "outburst"},
        {"dismissal", "masked_word"},
        set(),
    ]


def test_tirade_requires_distinct_listed_words_at_high_density():
    voters = LabelingFunctions(WORD_LISTS, {})
    low_density_text = f"idiot {generate_text(1, 5000)} moron"
    votes = voters.votes(
        pa.array(
            [
                "idiot, you scum",
                "idiot idiot idiot",
                low_density_text,
                "",
                "scum " * 900 + "moron",
            ]
        )
    )
    assert votes[:, voters.names.index("tirade")].tolist() == [1, 0, 0, 0, 1]


def test_selects_stem_despite_single_hits_in_equally_many_clean_texts(tables):
    insults = iter(f"zorbni{a}{b}" for a in "abcdefgh" for b in "abcdefgh")
    rows = [(generate_text(n), 0.0) for n in range(100)] + [
        (f"{generate_text(n)} {next(insults)}", 0.0) for n in range(6)
    ]
    rows += [(" ".join([generate_text(n), *islice(insults, 6)]), 1.0) for n in range(6)]
    assert select_discriminative_terms(
        tables.frame("text STRING, label DOUBLE", rows)
    ) == ("zorbni*",)


def test_exact_duplicates_contribute_no_terms(tables):
    duplicate_text = " ".join(a + b + "x" for a in "bcdfg" for b in "aeiou")
    rows = [(generate_text(n), 0.0) for n in range(200)] + [(duplicate_text, 1.0)] * 30
    rows += [(inject_words(generate_text(n), ["zq"], n), 0.9) for n in range(8)]
    assert select_discriminative_terms(
        tables.frame("text STRING, label DOUBLE", rows)
    ) == ("zq",)


def test_terms_from_near_duplicates_are_capped_unless_limit_is_disabled(tables):
    duplicate_text = " ".join(a + b + "x" for a in "bcdfg" for b in "aeiou")
    rows = [(generate_text(n), 0.0) for n in range(200)] + [
        (f"{duplicate_text} {n}", 1.0) for n in range(30)
    ]
    rows += [(inject_words(generate_text(n), ["zq"], n), 0.9) for n in range(8)]
    terms = select_discriminative_terms(tables.frame("text STRING, label DOUBLE", rows))
    assert len(terms) == 9 and terms[-1] == "zq"
    assert select_discriminative_terms(
        tables.frame("text STRING, label DOUBLE", rows), None
    ) == (*duplicate_text.split(), "zq")


def test_selects_all_discriminative_terms_in_large_vocabulary(tables):
    rows = [(generate_text(n, 2000), 0.0) for n in range(200)]
    rows += [
        (f"{' '.join(RARE_WORDS[start : start + 8])} {n}", 1.0)
        for start in range(0, 4800, 8)
        for n in range(4)
    ]
    terms = select_discriminative_terms(tables.frame("text STRING, label DOUBLE", rows))
    assert len(terms) == 4800 and list(terms) == RARE_WORDS[:4800]


@pytest.mark.parametrize("endings", [[""] * 30, range(30)], ids=["exact", "near"])
def test_learns_rare_insults_despite_duplicates_of_long_toxic_text(tables, endings):
    texts = [generate_text(n, 500) for n in range(600)] + [
        f"{' '.join(RARE_WORDS[:4500])} {ending}" for ending in endings
    ]
    texts += [f"{generate_text(n)} {' '.join(UNLISTED * 2)}" for n in range(20)]
    labels_df = tables.frame(
        LABELS_SCHEMA, [(n, None, int(n >= 600)) for n in range(len(texts))]
    )
    model = ToxicityModel.fit(
        tables.frame(TEXTS_SCHEMA, list(enumerate(texts))), labels_df
    )
    assert set(UNLISTED) <= set(model.voters.terms) & set(model.terms)
    unseen_rows = [
        (1, f"{generate_text(900)} {' '.join(UNLISTED * 2)}"),
        (2, generate_text(901)),
    ]
    assert collect_sorted(
        score_toxicity(tables.frame(TEXTS_SCHEMA, unseen_rows), model),
        "doc_id",
        "predicted",
    ) == [(1, 1), (2, 0)]


def test_learns_insults_cooccurring_with_listed_words_without_labels(tables):
    rows = [
        (
            n,
            (
                generate_text(n)
                if n % 6
                else inject_words(generate_text(n), LISTED + UNLISTED, n, 6)
            ),
        )
        for n in range(600)
    ]
    model = ToxicityModel.fit(
        tables.frame(TEXTS_SCHEMA, rows), tables.frame(LABELS_SCHEMA, [])
    )
    unseen_rows = [
        (1, inject_words(generate_text(900), UNLISTED, 1, 6)),
        (2, generate_text(901)),
    ]
    assert collect_sorted(
        score_toxicity(tables.frame(TEXTS_SCHEMA, unseen_rows), model),
        "doc_id",
        "predicted",
    ) == [(1, 1), (2, 0)]


def test_learns_unlisted_language_from_labels_and_scores_edge_case_rows(tables):
    insults = {0: LISTED, 1: UNLISTED}
    rows = [
        (
            n,
            (
                inject_words(generate_text(n), insults[n % 10], n)
                if n % 10 < 2
                else generate_text(n)
            ),
        )
        for n in range(600)
    ]
    toxic_tail_text = (
        generate_text(1, 100_000)
        + " "
        + inject_words(generate_text(2), LISTED, 0, 1500)
    )
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], start=700),
        (800, toxic_tail_text),
        (None, "x"),
        rows[0],
        rows[5],
    ]
    labels = [(n, None, int(n % 10 < 2)) for n in range(250)] + [
        (None, 1, 1),
        (0, 1, 1),
        (7, 1, None),
    ]
    docs_df = with_conflicting_columns(tables.frame(TEXTS_SCHEMA, rows))
    model = ToxicityModel.fit(
        docs_df,
        with_conflicting_columns(tables.frame(LABELS_SCHEMA, labels)),
        training_rows=200,
    )
    actual = collect_sorted(score_toxicity(docs_df, model))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    assert [n for n, _, toxic in actual if toxic] == [
        0,
        *(n for n in range(600) if n % 10 < 2),
        800,
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(n,) for n, _, toxic in actual if not toxic]
