"""Test source mixing against hand-computed budgets and a sort-based reference."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tailback.llm.mixing import cycling_weights, mix_sources, plan_mix
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id bigint, source string, text string"


def weights(spark, *source_weights):
    return make_df(spark, "source string, weight double", list(source_weights))


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["B", "a", "\uffff", "😀", None]
    docs = make_df(
        spark, "source string", [(source,) for source in reversed(sources * 2)]
    )
    weight_cycle = [5.0, 2.0, 1.0]
    assert_same_rows(
        cycling_weights(docs, weight_cycle), list(zip(sources, weight_cycle * 2))
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 50, "c": 100, None: 120, "empty": 0, "unweighted": 20}
    docs = make_df(
        spark, SCHEMA, [(1, source, "w " * size) for source, size in sizes.items()]
    )
    weights_df = weights(spark, ("a", 5), ("b", 2), ("c", 1), (None, 1), ("empty", 9))
    plan_df = plan_mix(docs, weights_df, volume=1.25, max_epochs=2)
    assert_same_rows(
        plan_df.select("source", "source_size", "target", "taken"),
        [
            ("a", 10, 20.0, 20),
            ("b", 50, 100.0, 100),
            ("c", 100, 127.5, 128),
            (None, 120, 127.5, 128),
            ("empty", 0, 0.0, 0),
            ("unweighted", 20, 0.0, 0),
        ],
    )


def test_sampling_cutoff_matches_per_source_sort(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice("aaabc"), "w\xa0w\v" * rng.randint(0, 30)) for n in range(900)
    ]
    docs = make_df(spark, SCHEMA, [*rows, *rows[:50], (None, "b", None)]).repartition(5)
    plan_df = plan_mix(
        docs, weights(spark, ("a", 1), ("b", 1), ("c", 2)), volume=1.1, seed=7
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 2)
    plan_rows = plan_df.orderBy(sort_key, F.desc("taken")).collect()

    for source in "abc":
        source_rows = [row for row in plan_rows if row.source == source]
        remaining, expected_counts, row_index = (
            int(source_rows[0].target + 0.5),
            Counter(),
            0,
        )
        while remaining:
            num_words = min(remaining, (source_rows[row_index].text or "").count("\v"))
            expected_counts[row_index] += num_words
            remaining = remaining - num_words
            row_index = (row_index + 1) % len(source_rows)
        assert [row.taken for row in source_rows] == [
            expected_counts[i] for i in range(len(source_rows))
        ]


def test_mix_repeats_documents_and_truncates_last_copy(spark):
    docs = make_df(spark, SCHEMA, [(1, "a", " one\ttwo\nthree four "), (2, "a", None)])
    mixed_df = mix_sources(docs, weights(spark, ("a", 1)), volume=2.5)
    full_text = docs.first().text
    assert_same_rows(
        mixed_df,
        [(1, "a", full_text, 0), (1, "a", full_text, 1), (1, "a", " one\ttwo", 2)],
    )
