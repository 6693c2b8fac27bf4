"""Test the corpus jobs and pipeline on the sample data."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tailback.llm import jobs
from tailback.llm.bpe import BpeCodec
from tailback.workspace import materialize
from tests.llm.support import split_words
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_secret_scan import brute_force
from tests.support import assert_same_rows, sorted_rows, write_rows


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


def column(data_dir, table_name, column_name):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_embedding_neighbours_meet_recall_target(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = jobs.embedding_neighbours(spark, str(samples / "sf0.1"))
    assert compute_recall(result_df, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_source_mix_meets_per_source_targets(spark, data_dir):
    plan = jobs.source_mix(spark, data_dir).toPandas()
    texts = column(data_dir, "documents", "text")
    assert list(plan["size"]) == [
        len(split_words(texts[doc_id])) for doc_id in plan.doc_id
    ]
    source_totals = plan.groupby("source").agg({"taken": "sum", "target": "first"})
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), abs=0.5
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (plan.taken <= 2 * plan["size"]).all()


def test_quality_predictions_meet_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores_df = jobs.quality_scores(spark, data_dir)
    labels = column(data_dir, "labels", "quality")
    rows = scores_df.collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    write_rows(tmp_path / "labels.parquet", jobs.LABELS.schema, flipped_labels)
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores_df)


def test_language_predictions_meet_held_out_accuracy(spark, data_dir):
    labels = column(data_dir, "documents", "lang")
    held_out_rows = jobs.document_languages(spark, data_dir).where("held_out").collect()
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) >= 0.98
    )


def test_detects_all_license_notices(spark, data_dir):
    notices = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "General Public License": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id for notice, license_id in notices.items() if notice in text
            ),
        )
        for doc_id, text in column(data_dir, "documents", "text").items()
    ]
    assert_same_rows(
        jobs.document_licenses(spark, data_dir).select("doc_id", "licenses"), expected
    )


def test_token_digests_match_tokenizers_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.VOCABULARY_FILE}"
    )
    expected = []
    for doc_id, text in column(data_dir, "documents", "text").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(token_ids),
                digest(",".join(map(str, token_ids))),
                digest(text),
            )
        )
    assert_same_rows(jobs.token_digests(spark, data_dir), expected)


def test_secret_spans_match_full_scan(spark, data_dir):
    expected = []
    for doc_id, text in column(data_dir, "documents", "text").items():
        spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in brute_force(text)
        )
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append((doc_id, *counts, digest(spans), spans))
    assert_same_rows(jobs.secret_spans(spark, data_dir), expected)


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    docs = jobs.DOCUMENTS.read(spark, data_dir)
    stage_outputs = []
    input_columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.toArrow().to_pydict())
    filtered, cleaned, deduplicated, mixed, encoded = stage_outputs

    retained_ids = set(filtered["doc_id"])
    labels = column(data_dir, "labels", "quality")
    assert (
        np.mean([(doc_id in retained_ids) == label for doc_id, label in labels.items()])
        >= 0.99
    )
    lines = [line for text in cleaned["text"] for line in text.split("\n") if line]
    assert set(cleaned["doc_id"]) == retained_ids and len(lines) == len(set(lines))
    assert (
        len(set(deduplicated["text"]))
        == len(deduplicated["text"])
        < len(cleaned["text"])
    )
    words_before, words_after = (
        len(split_words(" ".join(output["text"]))) for output in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=20)
    assert mixed["n_chars"] == [len(text) for text in mixed["text"]]
    decoded = (
        BpeCodec(jobs.load_vocabulary())
        .decode(pa.array(encoded["token_ids"]))
        .to_pylist()
    )
    assert Counter(zip(encoded["doc_id"], decoded)) == Counter(
        zip(mixed["doc_id"], mixed["text"])
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table in (jobs.DOCUMENTS, jobs.LABELS):
        write_rows(tmp_path / f"{table.name}.parquet", table.schema, [])
    assert sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
