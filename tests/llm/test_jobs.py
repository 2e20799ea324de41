import zlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    FOOTER,
    ITEM,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support.comparison import assert_matches_sql, assert_same_rows, rows_of
from tillwise.llm import jobs, jobs_sql, tokenization
from tillwise.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.contamination_audit, jobs_sql.CONTAMINATION_AUDIT),
        (jobs.substring_dedup_audit, jobs_sql.SUBSTRING_DEDUP_AUDIT),
        (jobs.line_dedup_audit, jobs_sql.LINE_DEDUP_AUDIT),
    ],
    ids=["contamination", "substrings", "lines"],
)
def test_audits_match_reference_sql(spark, sample, job, sql):
    sf_dir = sample("sf0.01")
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_shard_manifest_reports_sizes_and_checksums(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "é"), (2, None), (3, "a")])
    assert sorted(rows_of(jobs.shard_manifest(spark, corpus_dir, n_shards=2))) == [
        (1, 3, zlib.crc32("é".encode()), "bytes", 0, 0, None),
        (2, 1, 0, "bytes", 1, 0, None),
        (3, 2, zlib.crc32(b"a"), "bytes", 1, 1, None),
    ]


def test_job_runs_from_cli(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "b")])
    output_dir = str(tmp_path / "out")
    main(["shard_manifest", corpus_dir, "--n-shards", "2", "--output", output_dir])
    assert sorted(
        rows_of(spark.read.parquet(output_dir).select("doc_id", "shard"))
    ) == [(1, 0), (2, 1)]


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 120)) for i in range(40)] + [
        (None, generate_text("long", 50_000))
    ]
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_rows]
    rows += [
        rows[0],
        (50, replace_words(generate_text(1, 120), 7)),
        (51, f"{generate_text(51, 99)} {ITEM}\n{FOOTER}"),
    ]
    rows += [
        (52, generate_text(52, 99).replace(" ", " ## ")),
        *enumerate(EDGE_CASE_TEXTS, start=60),
    ]
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert_same_rows(
        rows_of(tokenization.decode(tokens_df, tokenization.load_vocabulary())),
        clean_rows,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(spark, tmp_path, [])
    docs = jobs.read_table(spark, corpus_dir, "documents")
    result_df = stage(spark, docs, corpus_dir)
    assert result_df.collect() == []
    assert name == "tokenization" or result_df.dtypes == docs.dtypes
