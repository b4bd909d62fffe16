"""Weakly supervised toxicity scoring with noisy labeling functions (voters), a label model and a linear classifier.

1. Word lists and regex patterns vote on every text. If labels are available, additional lists are learned from them,
   which provides voters for languages without a built-in list.
2. Spark counts the vote patterns over the whole corpus. The label model uses these counts to estimate each voter's
   accuracy and the correlations between voters.
3. The label model assigns posterior labels to a sample of the corpus, and a logistic classifier is trained on them. Its
   features are the voters' terms and patterns, plus terms that no voter covers. Only the classifier scores texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from piptide.errors import SettingError
from piptide.functions.sql import extend
from piptide.llm.batches import map_texts, sizes_to_offsets
from piptide.llm.label_model import LabelModel
from piptide.llm.lexicon import (
    TERMS_PER_TEXT,
    TermCounts,
    TokenizedTexts,
    select_discriminative_terms,
)
from piptide.llm.logistic import SparseFeatures, fit_logistic, sigmoid
from piptide.llm.training_samples import (
    aggregate_by_doc_id,
    draw,
    clean_labels,
    with_texts,
)
from piptide.operators.partitioning import rebalance_scan
from piptide.sources.workspace import materialize

TRAINING_ROWS, THRESHOLD = 10_000, 0.5
# The vote pattern table has at most 3 * 2 ** MAX_VOTERS rows, regardless of corpus size.
MAX_VOTERS = 20

# Common abusive words, by category and language.
WORD_LISTS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin dimwit halfwit stupid brainless dumbass".split(),
    "contempt": "loser losers pathetic worthless clown clowns jerk creep coward lowlife".split(),
    "disgust": "scum scumbag trash garbage filth vermin disgusting vile repulsive".split(),
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead".split(),
    "german": "dummkopf vollidiot trottel arschloch abschaum mistkerl versager widerlich".split(),
    "french": "abruti crétin imbécile connard salaud ordure minable débile".split(),
    "spanish": "idiota imbécil estúpido gilipollas cabrón escoria asqueroso pendejo".split(),
}
# RE2 patterns for hostile phrases and writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such|nothing but|just) an? ",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) you(?:rself)?|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody likes you)\b",
    "masked_word": r"[A-Za-z][*#@$]{2,3}[A-Za-z]",
    "shouting": r"[A-Z]{4}!* [A-Z]{3,}!* [A-Z]{4}",
    "outburst": r"[!?]{3}",
}
# The classifier counts each match as this many abusive words, even if the pattern never matched in the corpus.
WORDS_PER_MATCH = {"threat": 4, "name_calling": 2, "dismissal": 2, "masked_word": 1}
_NUM_LEARNED_WORD_LISTS = 4
# Long texts contain listed words by chance, so the 'tirade' voter requires both a minimum count of them and a minimum
# fraction of the text's distinct words.
_TIRADE_WORDS, _TIRADE_SHARE = 2, 0.01

# The classifier's first features are an intercept and three pooled over all terms: log hit count, log text length and
# hit density. With the prior weights alone, two hits make a text toxic. Each pattern and each term also has its own
# feature, which adjusts its pooled contribution.
_POOLED_PRIOR = np.array([-4.0, 4.0, 0.0, 0.0])
_POOLED_PENALTY, _TERM_PENALTY = 0.05, 8.0
_DENSITY_SMOOTHING = 100


def _sanitise_text(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


@dataclass(frozen=True)
class LabelingFunctions:
    """Named term lists and regex patterns. Each is a voter that fires on any text it matches.

    An additional voter, 'tirade', combines all lists and fires on texts with a high density of listed words.
    """

    lists: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if not 1 <= (num_voters := len(self.lists) + len(self.patterns)) < MAX_VOTERS:
            raise SettingError(
                f"Need 1 to {MAX_VOTERS - 1} lists and patterns, learned ones included, not {num_voters}"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lists, *self.patterns, "tirade"]

    @property
    def terms(self) -> list[str]:
        return list(
            dict.fromkeys(term for terms in self.lists.values() for term in terms)
        )

    def with_learned(self, terms: Sequence[str]) -> Self:
        """Return a copy with voters for the learned terms.

        Stems share one voter. Words are distributed round-robin over several, so their agreement counts as evidence.
        """
        words = [term for term in terms if not term.endswith("*")]
        learned_lists = {
            f"learned_words_{n}": words[n::_NUM_LEARNED_WORD_LISTS]
            for n in range(_NUM_LEARNED_WORD_LISTS)
        }
        learned_lists["learned_stems"] = [term for term in terms if term.endswith("*")]
        return type(self)(
            {
                **self.lists,
                **{
                    name: term_list
                    for name, term_list in learned_lists.items()
                    if term_list
                },
            },
            self.patterns,
        )

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of match counts, with one row per text and one column per pattern."""
        counts = [
            pc.count_substring_regex(texts, pattern).to_numpy()
            for pattern in self.patterns.values()
        ]
        return np.array(counts, np.int32).reshape(len(counts), len(texts)).T

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a binary vote matrix, with one row per text and a 1 for each voter that fires."""
        terms = self.terms
        votes = np.zeros((len(texts), len(self.names)), np.int64)
        distinct_words = TokenizedTexts.of(texts).without_repeats()
        hits = distinct_words.hits(terms)
        for voter_index, term_list in enumerate(self.lists.values()):
            votes[hits.text[np.isin(terms, term_list)[hits.term]], voter_index] = 1
        votes[:, len(self.lists) : -1] = self.matches(texts) > 0
        hit_counts = np.bincount(hits.text, hits.times, len(texts))
        votes[:, -1] = hit_counts >= np.maximum(
            _TIRADE_WORDS, _TIRADE_SHARE * distinct_words.counts
        )
        return votes


def fit_label_model(
    docs: DataFrame, known_labels: DataFrame, voters: LabelingFunctions
) -> LabelModel:
    """Fit the label model on the votes for all docs (doc_id, text), using `known_labels` where available."""
    bit_positions = np.arange(len(voters.names))
    vote_pattern = map_texts(
        lambda texts: pa.array(voters.votes(texts) @ (1 << bit_positions)),
        "BIGINT",
        _sanitise_text(col("text")),
    )
    texts = rebalance_scan(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    doc_votes = texts.select("doc_id", vote_pattern.alias("pattern")).join(
        known_labels, "doc_id", "left"
    )
    pattern_counts = doc_votes.groupBy("pattern", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return LabelModel.fit(
        patterns[:, None] >> bit_positions & 1, counts, labels.astype(np.float64)
    )


def _build_features(
    lengths: np.ndarray,
    hits: TermCounts,
    num_terms: int,
    matches: np.ndarray,
    voters: LabelingFunctions,
) -> SparseFeatures:
    match_weights = np.array([WORDS_PER_MATCH.get(name, 0) for name in voters.patterns])
    total_hits = (
        np.bincount(hits.text, hits.times, len(lengths)) + matches @ match_weights
    )
    density = np.sqrt(_DENSITY_SMOOTHING * total_hits / (lengths + _DENSITY_SMOOTHING))
    pooled = [
        np.ones(len(lengths)),
        np.log1p(total_hits),
        np.log1p(lengths / _DENSITY_SMOOTHING),
        density,
    ]
    dense = SparseFeatures.of(np.column_stack([*pooled, matches > 0]))
    return dense.beside(
        SparseFeatures(
            hits.text, hits.term, np.log1p(hits.times), (len(lengths), num_terms)
        )
    )


def _fit_classifier(
    sample: DataFrame, terms: Sequence[str], voters: LabelingFunctions
) -> np.ndarray:
    """Fit weights on a bounded sample (doc_id, text, label), collecting term and match counts instead of the texts."""

    def count_hits(texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.of(texts)
        hits = words.hits(terms)
        offsets = sizes_to_offsets(np.bincount(hits.text, minlength=len(texts)))
        hit_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (hits.term, hits.times)
        ]
        matches = pa.array(list(voters.matches(texts).copy()), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [words.counts, *hit_arrays, matches], ["words", "term", "times", "matches"]
        )

    counts = map_texts(
        count_hits,
        "words INT, term ARRAY<INT>, times ARRAY<INT>, matches ARRAY<INT>",
        col("text"),
    )
    rows = (
        sample.withColumn("counts", counts)
        .select("doc_id", "label", "counts.*")
        .toArrow()
        .sort_by("doc_id")
    )
    term_ids, term_counts, matches = (
        rows[name].combine_chunks() for name in ("term", "times", "matches")
    )
    hits = TermCounts(
        *(
            array.to_numpy()
            for array in (
                term_ids.value_parent_indices(),
                term_ids.flatten(),
                term_counts.flatten(),
            )
        )
    )
    matches = matches.flatten().to_numpy().reshape(len(rows), len(voters.patterns))
    features = _build_features(
        rows["words"].to_numpy(), hits, len(terms), matches, voters
    )
    num_unpooled = len(voters.patterns) + len(terms)
    prior = np.concatenate([_POOLED_PRIOR, np.zeros(num_unpooled)])
    penalty = np.repeat(
        [_POOLED_PENALTY, _TERM_PENALTY], [len(_POOLED_PRIOR), num_unpooled]
    )
    return fit_logistic(features, rows["label"].to_numpy(), prior, penalty)


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's terms and weights, along with the voters and label model used to train it."""

    terms: tuple[str, ...]
    weights: np.ndarray
    voters: LabelingFunctions
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        voters: LabelingFunctions = LabelingFunctions(WORD_LISTS, PATTERNS),
        training_rows: int = TRAINING_ROWS,
        terms_per_text: int | None = TERMS_PER_TEXT,
    ) -> Self:
        """Fit on docs (doc_id, text) with a non-null id, using labels (doc_id, toxic) that may be partial or empty.

        Terms and weights are fitted on at most `training_rows` labelled documents and as many unlabelled ones. The
        label model is fitted on all documents. A known label is used as its document's posterior. With no documents,
        scoring falls back to the word lists. `terms_per_text` is passed to `select_discriminative_terms`.
        """
        known_labels = clean_labels(labels, "toxic")
        ids = aggregate_by_doc_id(docs).join(known_labels, "doc_id", "left")
        sampled_ids = draw(ids.filter("label IS NULL"), training_rows).union(
            draw(ids.dropna(), training_rows)
        )
        sample = materialize(
            extend(with_texts(sampled_ids, docs), text="make_valid_utf8(text)"),
            "toxicity-sample",
        )

        voters = voters.with_learned(
            select_discriminative_terms(
                sample.filter("label IS NOT NULL"), terms_per_text
            )
        )
        label_model = fit_label_model(docs, known_labels, voters)

        posterior = map_texts(
            lambda texts: pa.array(label_model.posterior(voters.votes(texts))),
            "DOUBLE",
            sample.text,
        )
        soft_labels = sample.filter("label IS NULL").select(
            "doc_id", posterior.alias("guess")
        )
        soft_labels = broadcast(materialize(soft_labels, "posteriors"))
        training_set = extend(
            sample.join(soft_labels, "doc_id", "left"), label="coalesce(label, guess)"
        )
        terms = tuple(
            dict.fromkeys(
                [
                    *select_discriminative_terms(training_set, terms_per_text),
                    *voters.terms,
                ]
            )
        )
        return cls(
            terms, _fit_classifier(training_set, terms, voters), voters, label_model
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        hits = words.hits(self.terms)
        matches = self.voters.matches(texts)
        features = _build_features(
            words.counts, hits, len(self.terms), matches, self.voters
        )
        return pa.array(sigmoid(features.times(self.weights)))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based on the full text. Null text is treated as empty."""
        return map_texts(self._scores, "DOUBLE", _sanitise_text(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row (doc_id, text), returning doc_id, `score`, and `predicted` (1 if score >= threshold, else 0).

    Null text is treated as empty, and texts are never truncated. Rows are processed independently, so null and
    duplicate doc_ids pass through, and empty input gives empty output. Other columns are ignored, regardless of name.
    """
    scored = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose `text` scores below the threshold. All columns are preserved, regardless of name."""
    return docs.filter(model.score(col("text")) < threshold)
