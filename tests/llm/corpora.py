"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formwide.scale.small import create_local_df

Row = tuple[int | None, str | None]

MAX_INT64 = 2**63 - 1


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words. A smaller vocabulary makes repeats more likely."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


EDGE_CASE_ROWS: list[Row] = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\v\f "),
    (1004, "Élan ÉLAN élan vital \U0001f600 \x00 \x1c  " + "x" * 100),
    (1005, generate_text(1005, 30)),
    (1005, generate_text(1005, 30)),
    (1006, generate_text(1006, 30)),
    (1006, generate_text(1007, 30)),
    (None, generate_text(1006, 30)),
    (None, generate_text(1008, 30)),
    (None, None),
    (-7, generate_text(1005, 30).upper()),
    (1009, generate_text(1009, 40_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return create_local_df(spark, rows, schema).repartition(3)


def rank(doc_id: int | None) -> int:
    """Return the sort key that decides which duplicate is kept: lowest ID first, nulls last."""
    return MAX_INT64 if doc_id is None else doc_id


def split_words(text: str | None, fold_case: bool = False) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    encoded = (text or "").encode()
    return (encoded.lower() if fold_case else encoded).split()


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    """Return all word n-grams of length ``n``."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))
