"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rotorwear.session import create_local_relation

# Names that the operators use for intermediate columns.
CLASHING_COLUMNS = [
    "document",
    "variant",
    "digest",
    "score",
    "kept",
    "words",
    "label",
    "other",
    "key",
    "n_words",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ta", "mo", "ri", "né", "ku", "sel", "an"),
) -> str:
    """Generate random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{mark}x{position}"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null and extreme ids, and duplicate rows and ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Solo"),
        (9005, "ÄB c\x00d e \U0001f600 \x1c\x85"),
        (9006, generate_text(9006, 60_000)),
        (9007, "x" * 40_000),
        (None, generate_text(9008, 70)),
        (None, None),
        (9009, generate_text(9009, 70)),
        (9009, generate_text(9009, 70)),
        (9010, generate_text(9010, 70)),
        (9010, generate_text(9011, 90)),
        (2**63 - 1, generate_text(9012, 70)),
        (-(2**63), generate_text(9013, 70)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    df = create_local_relation(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def make_labelled_rows() -> tuple[list[tuple], list[tuple]]:
    """Return documents and their quality labels, with 30% of the documents deliberately corrupted."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper(),
        lambda text: " ".join(random.Random(text).choices(text.split()[:9], k=120)),
    ]
    rows, labels = [], []
    for doc_id in range(400):
        text, bucket = generate_text(doc_id, 40 + doc_id % 97), doc_id % 10
        rows.append((doc_id, corruptions[bucket](text) if bucket < 3 else text))
        labels.append((doc_id, int(bucket >= 3)))
    return rows, labels
