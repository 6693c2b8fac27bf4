"""Synthetic documents and helpers for the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate words of varying length with a long-tailed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [f"{'wé' * (word_id % 6)}{word_id}" for word_id in word_ids]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
