"""Small test corpora. All texts, languages and toxic terms are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

SYLLABLES = {
    "ka": ["ka", "ki", "ro", "mu", "ta", "no", "shi", "ya"],
    "el": ["el", "wen", "dil", "lor", "ith", "ae", "fin", "gal"],
    "zh": ["ж", "ук", "да", "про", "ст", "ов", "ми", "ло"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    " two  words ",
    "NUL\x00inside \x01 and\x01 \x1c",
    "no break　wide line",
    "İ ß ΟΔΟΣ é ́ 中文 🙂",
    "a ▁marker▁ and <|endoftext|> <|ENDOFTEXT|> <s>",
    "it's 12,5% ... 'll",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bin bucket bytes content count counts digest fingerprint found group_id hash held_out host item keep_id kept key
    label listed_id mask node original part path place predicted preference rank repeats row salt score shard size v
    cell cluster collapsed distance distances effort inertia longest plain rounds runs spans
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def generate_text(seed: int, num_words: int = 40, lang: str = "ka") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(num_words)
        )
        + "."
    )


def inject_words(text: str, words: Sequence[str], seed: int, count: int = 3) -> str:
    rng, tokens = random.Random(seed), text.split()
    for word in rng.choices(words, k=count):
        tokens.insert(rng.randint(0, len(tokens)), word)
    return " ".join(tokens)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
