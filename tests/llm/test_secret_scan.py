"""Test the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import trigrams
from tailback.llm.secret_scan import RULES, Rule, find_secrets
from tailback.llm.trigrams import MATCH_ALL, build_index, search_index, trigram_query
from tests.llm.support import collect_by_doc_id, documents, uses_python_udf
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n=:'\"😀İ",
    *(
        "Password",
        "TOKEN=",
        "api_key",
        "apiKey: ",
        "ſecret=",
        "abcde",
        "AKIA",
        "0123456789ab",
    ),
    "AKIA" + "EXAMPLE0" * 2,
    "-----BEGIN TEST PRIVATE KEY-----",
    " ghp_" + "x" * 36,
    " xoxb-" + "0" * 10,
    " AIza" + "x" * 35,
    " sk_live_" + "x" * 16,
    " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    " https://user:made-up@host.example",
]


def brute_force(text, rules=RULES):
    spans = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [
        {"kind": rules[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in spans
    ]


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "(?i)colou?r",
        "(abc|de)f+ghi",
        "a(bc){2,}d",
        "[ab][cd]e[f-h]{0,2}ijk",
        "abc(é|xyz)?.*de$",
    ],
)
@settings(max_examples=25, deadline=None, database=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    query = trigram_query(pattern)
    assert satisfies(query, data.draw(st.from_regex(re.compile(pattern, re.ASCII))))
    assert not satisfies(query, "other words")


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24}", "ab", "abc|d", "(abc)*", r"\Qabc\E", "[a[b]cde]"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_index_prunes_candidate_documents(spark, monkeypatch):
    monkeypatch.setattr(trigrams, "WINDOW_CHARS", 4)
    texts = ["😀 a TOKEN", "tok oke", "ken oke tok", "ab", None]
    index_df = build_index(documents(spark, texts))
    expected_trigrams = [
        {text[i : i + 3].lower() for i in range(len(text) - 2)} for text in texts[:4]
    ]
    postings = [
        (trigram,)
        for doc_trigrams in expected_trigrams
        for trigram in doc_trigrams
        if trigram.isascii()
    ]
    assert_same_rows(index_df.select("trigram"), postings)
    assert search_index(index_df, {"token": trigram_query("token")}).count() == 2

    rules = [Rule("word", "TOKEN")]
    actual = collect_by_doc_id(
        find_secrets(documents(spark, texts), rules, index_df), "secrets"
    )
    assert actual == [brute_force(text, rules) for text in texts]


def test_spans_match_full_scan(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(400)]
    texts += [
        None,
        "token=token = abcdefgh",
        "f" * 23,
        "f" * 24,
        "é passwd=123456 " * 20_000,
    ]
    scanned_df = find_secrets(documents(spark, texts))
    expected = [*map(brute_force, texts)]
    assert collect_by_doc_id(scanned_df, "secrets") == expected and not uses_python_udf(
        scanned_df
    )
    assert {span["kind"] for spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }


def test_applies_rules_without_indexable_trigrams(spark):
    scanned_df = find_secrets(documents(spark, ["a 12"]), [Rule("number", r"\d+")])
    assert collect_by_doc_id(scanned_df, "secrets") == [
        [{"kind": "number", "start": 2, "end": 4}]
    ]
