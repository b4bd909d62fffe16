"""Match lexicon terms in texts, and learn a lexicon from labelled texts.

A word is a lowercased sequence of letters. A term is either a word or a stem such as 'idio*', which matches by prefix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from piptide.functions.sql import aggregate, array, extend, literal
from piptide.llm.batches import (
    to_byte_buffer,
    from_bytes,
    segment_ids,
    split_text_batches,
)
from piptide.llm.joins import broadcast_if_small
from piptide.sources.workspace import materialize

STEM_LENGTHS = (6, 5, 4, 3)
TERMS_PER_TEXT = 8
# A term is selected if more than this fraction of its occurrences are in positive texts ...
_MIN_PRECISION = 0.6
# ... its log-likelihood ratio against the base rate is at least this ...
_MIN_EVIDENCE = 6.0
# ... and more than one positive text supports it.
_MIN_SUPPORT = 1.5

_ASCII_LETTERS_ONLY = np.array(
    [b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)


def normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and replace each non-letter with a space. Return the byte buffer and offsets."""
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
    )
    return _ASCII_LETTERS_ONLY[data], offsets


class TermCounts(NamedTuple):
    """Sparse term frequencies: one entry per (text, term) pair that occurs, sorted by text and term."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _count_term_pairs(text_ids: np.ndarray, term_ids: np.ndarray) -> TermCounts:
    matched = term_ids >= 0
    pairs, counts = np.unique(
        text_ids[matched] << 32 | term_ids[matched], return_counts=True
    )
    return TermCounts(pairs >> 32, pairs & 0xFFFFFFFF, counts)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: the word `counts` per text, and `codes` that index into the `distinct` vocabulary."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        normalised = from_bytes(*normalise_letters(texts)).view(pa.string())
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))
        encoded = tokens.values.dictionary_encode()
        return cls(
            tokens.value_lengths().to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def without_repeats(self) -> Self:
        """Deduplicate the words within each text."""
        text_ids, codes, _ = _count_term_pairs(segment_ids(self.counts), self.codes)
        return type(self)(
            np.bincount(text_ids, minlength=len(self.counts)), codes, self.distinct
        )

    def forms(self) -> Iterator[pa.StringArray]:
        """Yield the vocabulary, then its stems from longest to shortest, with null where a word is too short."""
        yield self.distinct
        word_lengths = pc.utf8_length(self.distinct).to_numpy()
        for stem_length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.distinct, 0, stem_length), "*", ""
            )
            yield pc.if_else(word_lengths >= stem_length, stems, None)

    def hits(self, terms: Sequence[str]) -> TermCounts:
        """Count term occurrences per text. Each word counts only towards the most specific term it matches."""
        lexicon = pa.array(terms, pa.string())
        term_ids = (
            pc.coalesce(*(pc.index_in(form, lexicon) for form in self.forms()))
            .fill_null(-1)
            .to_numpy()
        )
        return _count_term_pairs(segment_ids(self.counts), term_ids[self.codes])


def _explode_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per distinct `word`, keeping the other columns."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"]).without_repeats()
        rows = batch.drop_columns("text").take(segment_ids(words.counts))
        yield rows.append_column("word", words.distinct.take(words.codes))


def _select_candidate_terms(words: DataFrame, base_rate: float) -> DataFrame:
    """Map each `word` to its most specific term significantly above the base rate, if any, with its `evidence`."""
    stems = (
        f"if(length(word) >= {length}, concat(left(word, {length}), '*'), NULL)"
        for length in STEM_LENGTHS
    )
    counts = materialize(
        aggregate(words, "word", positive="sum(label)", uses="count(*)"), "word-counts"
    )
    forms = counts.selectExpr(
        "*", f"posexplode({array(['word', *stems])}) AS (form, term)"
    ).filter("term IS NOT NULL")
    term_stats = aggregate(
        forms, "term", share="least(sum(positive) / sum(uses), 1 - 1e-9)", n="sum(uses)"
    )
    p = literal(base_rate)
    evidence_expr = f"round(n * (share * ln(share / {p}) + (1 - share) * ln((1 - share) / (1 - {p}))), 6)"
    scored = extend(
        term_stats.filter(f"share > greatest({_MIN_PRECISION}D, {p})"),
        evidence=evidence_expr,
    )
    candidates = materialize(
        scored.filter(f"evidence >= {_MIN_EVIDENCE}").select("term", "evidence"),
        "candidate-terms",
    )
    matched = forms.join(broadcast_if_small(candidates), "term")
    return aggregate(
        matched, "word", term="min_by(term, form)", evidence="min_by(evidence, form)"
    )


def select_discriminative_terms(
    sample: DataFrame, terms_per_text: int | None = TERMS_PER_TEXT
) -> tuple[str, ...]:
    """Return the terms that predict positive texts in a sample (text, `label` from 0 to 1), strongest first.

    Texts are deduplicated with their labels averaged, and each word counts once per text. The base rate is the
    length-weighted fraction of positive texts. Candidates significantly above it are then validated jointly, with each
    stem evaluated excluding the words that are terms themselves. Only terms that pass are collected to the driver.

    Every rare word in a text with many near-duplicates looks significant, so each text supports only its
    `terms_per_text` strongest terms, or all of them if None. The total number of terms is not capped in either case.
    """
    deduplicated = aggregate(sample, "text", label="avg(double(label))")
    texts = materialize(
        extend(deduplicated, text_id="monotonically_increasing_id()"), "distinct-texts"
    )
    base_rate = (
        aggregate(
            texts,
            p="try_divide(sum(label * octet_length(text)), sum(octet_length(text)))",
        )
        .first()
        .p
    )
    if not 0 < (base_rate or 0) < 1:
        return ()
    exploded = texts.mapInArrow(
        _explode_distinct_words, "label DOUBLE, text_id BIGINT, word STRING"
    ).filter("word != ''")
    words = materialize(exploded, "words")
    candidates = broadcast_if_small(
        materialize(_select_candidate_terms(words, base_rate), "candidate-words")
    )

    matches = aggregate(
        words.join(candidates, "word"),
        "text_id",
        "label",
        "term",
        "evidence",
        uses="count(*)",
    )
    rank_expr = "row_number() OVER (PARTITION BY text_id ORDER BY evidence DESC, term)"
    matches = extend(
        matches,
        backs="true" if terms_per_text is None else f"{rank_expr} <= {terms_per_text}",
    )
    agg_exprs = {
        "share": "sum(label * uses) / sum(uses)",
        "backing": "sum(label) FILTER (WHERE backs)",
    }
    term_stats = aggregate(matches, "term", "evidence", **agg_exprs)
    selected = term_stats.filter(
        f"share > {_MIN_PRECISION} AND backing >= {_MIN_SUPPORT}"
    )
    return tuple(
        row.term
        for row in sorted(selected.collect(), key=lambda row: (-row.evidence, row.term))
    )
