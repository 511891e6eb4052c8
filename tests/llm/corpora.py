"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "de": "sch ein ver ung keit lich ü ä ß pf ach ge".split(),
    "en": "th he ing wh ed sh ly ou an or the ea".split(),
    "es": "ción ñ os as ado que ll rr í ez ja mente".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    count row kind value start end offset length size shingle digest fingerprint chunk key learn features score
    trusted declared host language accepted kept keep_id component_id item_id ids n_tokens running_total _slice
    weight rank n_words bucket piece group sequence_id vector code error
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\x00",
    "é",
    "😀 𝒳 \u00a0\u2003 İ ß",
    "12345",
    "one",
    "one two three",
]


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate sentences of random synthetic words."""

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", "."]) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    """Return the text with randomly chosen words replaced."""
    words = text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = generate_prose(rng, 1)
    return " ".join(words)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of documents, using each text's list index as its ID."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build IDs 0 to 11 with unusual, identical and very long texts, nulls, duplicate rows and conflicting columns."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 60)
    rows = [
        (doc_id, text, "en", "a.example.com")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (9, duplicate_text, None, None),
        (10, duplicate_text, "en", ""),
        (11, generate_prose(rng, 60_000), "en", "b"),
    ]
    rows += [
        rows[9],
        rows[0],
        (10, "shorter", "en", ""),
        (None, duplicate_text, "en", "b"),
        (None, None, None, None),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    ).coalesce(2)
    return docs.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
