"""Test that Merkle fingerprints match a reference implementation and locate edits."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tailback.llm.fingerprints import (
    changed_paragraphs,
    changed_phrases,
    fingerprint_documents,
    likeness,
    merkle_tree,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_words,
    uses_python_udf,
)
from tests.support import make_df


def merkle_root(text):
    def sha256_hex(content):
        return sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += sha256_hex("p" + paragraph)
        if not paragraph or sections[-1][-1] < "4":
            sections.append("")
    return sha256_hex(
        "r" + "".join(sha256_hex("s" + section) for section in sections if section)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    long_text = "\n".join(random_words(random.Random(1), 30_000))
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a\r\nb",
        "a\n\nb",
        "😀",
        long_text,
    ]
    fingerprinted_df = fingerprint_documents(documents(spark, texts))
    roots = collect_by_doc_id(fingerprinted_df, "fingerprint")
    assert roots == [merkle_root(text) for text in texts]
    assert len(set(roots)) == len(texts) - 1 and not uses_python_udf(fingerprinted_df)


def test_tree_diff_locates_changed_paragraphs(spark):
    old = [f"😀 paragraph {i}" for i in range(20_000)]
    new = ["inserted", *old[:700], "replaced", *old[701:]]
    pairs = [
        ("\n".join(old), "\n".join(new)),
        ("abc\nd", "abc\nxyzzy"),
        ("a\nb", "b\na\na"),
        ("a", "b"),
        (None, ""),
    ]
    trees_df = make_df(spark, "old string, new string", pairs).select(
        merkle_tree(F.col("old")).alias("old"), merkle_tree(F.col("new")).alias("new")
    )
    diffs = trees_df.select(
        changed_paragraphs(trees_df.old, trees_df.new).alias("lost"),
        changed_paragraphs(trees_df.new, trees_df.old).alias("gained"),
        likeness(trees_df.old, trees_df.new).alias("likeness"),
        F.size(F.array_except("new.sections.hash", "old.sections.hash")).alias(
            "sections"
        ),
    ).collect()

    assert [pairs[0][0][leaf.start : leaf.end] for leaf in diffs[0].lost] == [old[700]]
    assert [pairs[0][1][leaf.start : leaf.end] for leaf in diffs[0].gained] == [
        new[0],
        new[701],
    ]
    assert diffs[0].sections <= 3
    assert [row.likeness for row in diffs] == pytest.approx([1, 0.5, 1, 0, 1], abs=1e-4)


def test_phrases_cover_every_paragraph(spark):
    random_text = "".join(random.Random(2).choices("ab😀。.,  \t\r\u2028\n", k=20_000))
    texts = [
        None,
        "",
        " ",
        "." * 500,
        "x" * 1000,
        "a" + " " * 1000,
        "word " * 300,
        random_text,
    ]
    trees_df = fingerprint_documents(documents(spark, texts))
    for leaf in trees_df.select(
        F.inline(F.flatten("tree.sections.paragraphs"))
    ).collect():
        lengths = [phrase.length for phrase in leaf.phrases]
        assert sum(lengths) == leaf.end - leaf.start and all(lengths)


def test_tree_diff_locates_changed_phrases_within_paragraph(spark):
    sentences = [f"😀 sentence {i}. " for i in range(20_000)]
    edited = ["Inserted, ", *sentences[:700], "Replaced! ", *sentences[701:]]
    unpunctuated = " ".join(f"word{i}" for i in range(1000, 3000))
    pairs = [
        ("title\n" + "".join(sentences), "title\n" + "".join(edited)),
        (unpunctuated, unpunctuated[:9000] + unpunctuated[9000:].upper()),
        ("One. Two.", "One.\nTwo."),
        ("雨です。晴れです。", "雨です。曇りです。"),
        ("same", "same"),
        (None, "new"),
    ]
    trees_df = make_df(spark, "old string, new string", pairs).select(
        merkle_tree(F.col("old")).alias("old"), merkle_tree(F.col("new")).alias("new")
    )
    diffs_df = trees_df.select(
        changed_phrases(trees_df.new, trees_df.old),
        likeness(trees_df.old, trees_df.new),
    )
    spans, similarities = zip(*diffs_df.collect())

    added_phrases = [
        [new[span.start : span.end] for span in row]
        for (_, new), row in zip(pairs, spans)
    ]
    assert added_phrases[0] == ["Inserted, ", "Replaced! "]
    assert 9000 - 60 < spans[1][0].start <= 9000
    assert added_phrases[2:] == [[], ["曇りです。"], [], ["new"]]
    assert similarities == pytest.approx([1, 0.5, 17 / 20, 8 / 20, 1, 0], abs=0.005)
