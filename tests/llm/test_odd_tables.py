"""Test every document operator on nulls, duplicate rows, column name collisions and empty input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailback.llm import bpe, jobs, language, mixing, near_duplicates, quality
from tailback.llm.fingerprints import fingerprint_documents
from tailback.llm.license_scan import scan_licenses
from tailback.llm.lines import remove_repeated_lines
from tailback.llm.secret_scan import find_secrets
from tests.support import make_df

ROWS = [
    (1, "one two three", "a"),
    (1, "one two three", "a"),
    (1, "another text", None),
    (None, "four " * 100_000, "a"),
    (-(2**63), "", "b"),
    (2**63 - 1, None, "b"),
]
# Column names that the operators use internally, plus some that require quoting.
EXTRA_COLUMNS = """
    key _key Match fields range ticket before row rest leader first line doc number group node
    bucket strength features data names _lookup weight a.b `
""".split()


def identify(docs):
    codewords = language.hadamard_codewords(2)
    model = language.LanguageModel(
        ("a", "b"), codewords, np.ones((2, 4)), np.ones((16, 4)), 4
    )
    return language.identify_languages(docs, model)


def drop_poor(docs):
    return quality.drop_low_quality_documents(
        docs, quality.Ranker(np.ones(quality.NUM_FEATURES), 9.0)
    )


def make_mixer(operator):
    return lambda docs: operator(
        docs, mixing.cycling_weights(docs, [1.0]), max_epochs=1
    )


@pytest.mark.parametrize(
    ("operator", "result_column", "rows"),
    [
        (make_mixer(mixing.plan_mix), "size", 6),
        (make_mixer(mixing.mix_sources), "epoch", 4),
        (drop_poor, None, 6),
        (identify, "score", 6),
        (scan_licenses, "licenses", 6),
        (fingerprint_documents, "tree", 6),
        (remove_repeated_lines, "lines_removed", 6),
        (lambda docs: bpe.encode_texts(docs, jobs.load_vocabulary()), "token_ids", 6),
        (near_duplicates.group_near_duplicates, "group_id", 6),
        (near_duplicates.drop_near_duplicates, None, 4),
        (find_secrets, "secrets", 6),
    ],
)
def test_extra_columns_pass_through(spark, operator, result_column, rows):
    column_names = [*EXTRA_COLUMNS, result_column or "unused"]
    base_df = make_df(spark, "doc_id bigint, text string, source string", ROWS)
    docs = base_df.select("*", *(F.lit("kept").alias(name) for name in column_names))
    result = operator(docs).toArrow()
    assert len(result) == rows and len(set(result.column_names)) == result.num_columns
    assert [
        name for name in column_names if result[name].to_pylist() != ["kept"] * rows
    ] == ([result_column] if result_column else [])
    empty_result = operator(docs.filter("length(source) > 1")).toArrow()
    assert len(empty_result) == 0 and empty_result.column_names == result.column_names
