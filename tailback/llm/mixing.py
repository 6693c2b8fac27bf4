"""Mix the sources of a corpus so that each contributes a target proportion of the words.

Every document gets a pseudo-random sort key, and each source is read in key order, epoch after
epoch, until its word budget is reached. The keys are uniform, so equal-width key ranges hold about
the same number of documents. Ranges are sorted in parallel, and a document's word offset is the
total of the preceding ranges plus the running total within its own range. With sqrt(n) ranges for
n documents, neither window covers more than about sqrt(n) rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.llm.frames import unique_column_name, with_lookup_fields
from tailback.llm.texts import SPACE, WORD, text_or_empty
from tailback.operators.joins import lookup_join
from tailback.operators.ordered import SlicedWindow, row_number
from tailback.workspace import materialize, release

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")


def cycling_weights(docs: DataFrame, cycle: list[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sources = materialize(
        sources.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("source")})
    )
    window = SlicedWindow(sources, ["corpus"], ["unnamed", "source"])
    weight = F.get(F.lit(cycle), ((F.col("turn") - 1) % len(cycle)).cast("int"))
    return window.apply(sources, turn=row_number()).select(
        "source", weight.alias("weight")
    )


def _target_word_count(sources: DataFrame, volume: float, max_epochs: float) -> Column:
    """Allocate the word budget by weight, redistributing any excess over a source's limit."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    target, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = limit <= target
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            return F.least(target, limit)
        target = (volume * total_words - capped_words) * weight / uncapped_weight
        prev_num_capped = num_capped


def _plan_ranges(
    totals: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Return, per range ``key``, its source's size and target and the word count ``before`` it."""
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = totals.select("*", "key.source")
    sizes = totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        lookup_join(sizes, weights, ["source"]).fillna({"weight": 0.0})
    )
    targets = sources.withColumn(
        "target", _target_word_count(sources, volume, max_epochs)
    )

    window = (
        Window.partitionBy("source").orderBy("key.range").rowsBetween(*_PRECEDING_ROWS)
    )
    ranges = lookup_join(
        totals.withColumn("before", F.sum("words").over(window)), targets, ["source"]
    )
    plan = materialize(ranges.select("key", "before", "source_size", "target"))
    release(sources)
    return plan


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its ``source_size`` and ``target``, and words ``taken``.

    A budget of ``volume`` times the corpus word count is allocated by the ``(source, weight)``
    rows, with each source capped at ``max_epochs`` epochs. A source's sampled words sum to its
    rounded target, so one of its documents may be partially sampled. The same seed gives the same
    mix on any cluster.

    A null source is treated like any other, and a source without a valid weight contributes
    nothing. If a source has several weights, the largest is used. Duplicate rows count separately.
    """
    num_ranges = math.isqrt(docs.count()) + 1
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)
    range_id = F.call_function("div", sort_key, F.lit(2**62 // num_ranges + 1))
    key_col, sort_col, offset_col = (
        unique_column_name(docs, name) for name in ("range", "ticket", "before")
    )
    keyed = docs.withColumns(
        {
            "size": word_count(),
            sort_col: sort_key,
            key_col: F.struct("source", range_id.alias("range")),
        }
    )
    totals = materialize(
        keyed.groupBy(F.col(key_col).alias("key")).agg(F.sum("size").alias("words"))
    )
    ranges = _plan_ranges(totals, weights, volume, max_epochs)
    release(totals)

    def allocate_words(plan: Column) -> Column:
        budget = F.round(plan["target"]).cast("bigint")
        size = F.col("size")
        epoch_size = F.greatest(plan["source_size"], F.lit(1))
        word_offset = F.coalesce(plan["before"], F.lit(0)) + F.coalesce(
            offset_col, F.lit(0)
        )
        last_epoch_words = F.greatest(
            F.least(budget % epoch_size - word_offset, size), F.lit(0)
        )
        sampled_words = (
            F.call_function("div", budget, epoch_size) * size + last_epoch_words
        )
        return plan.dropFields("before").withField("taken", sampled_words)

    window = (
        Window.partitionBy(key_col)
        .orderBy(sort_col, "doc_id")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    with_offsets = keyed.withColumn(offset_col, F.sum("size").over(window))
    return with_lookup_fields(
        with_offsets, F.col(key_col), ranges, allocate_words
    ).drop(key_col, sort_col, offset_col)


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Return one row per document and ``epoch`` in which ``plan_mix`` samples it.

    A partially sampled document is truncated after its last sampled word. Documents with no words
    are never sampled.
    """
    metadata = F.struct("*").withField("text", F.lit(None).cast("string")).alias("rest")
    plan = plan_mix(
        docs.select("doc_id", "source", "text", metadata), weights, **options
    )
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) div size").cast("int"))
    copies = plan.withColumn("epoch", F.explode(F.when(F.col("taken") > 0, epochs)))

    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    spaced_words = F.regexp_extract_all("text", F.lit(rf"\G{SPACE}*+{WORD}"), 0)
    truncated_text = F.array_join(
        F.slice(spaced_words, 1, remaining_words.cast("int")), ""
    )
    text = F.when(remaining_words < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    row = F.col("rest").withField("text", text).withField("epoch", F.col("epoch"))
    return copies.select(row.alias("row")).select("row.*")
