"""Test that jobs return the same rows after shuffle output is lost, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import corpus_pipeline
from tests.llm.corpus import (
    FOOTER,
    ITEM,
    create_documents_df,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm import tokenization
from tillwise.llm.sharding import assign_shards
from tillwise.llm.substring_dedup import remove_duplicate_spans


@contextmanager
def losing_shuffle_output(spark, every):
    """Unregister all shuffle output at the start of each Nth job, where N is ``every``."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def inject_shuffle_loss():
        job_ids, n_losses = set(), 0
        while not stop_event.wait(0.005):
            job_ids.update(tracker.getActiveJobsIds())
            if len(job_ids) // every > n_losses:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                n_losses = len(job_ids) // every
        return job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    stage_ids = [
        stage_id
        for job_id in future.result()
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    attempt_ids = [
        info.currentAttemptId for info in map(tracker.getStageInfo, stage_ids) if info
    ]
    assert max(attempt_ids) > 0, "no stage had to be run again"


def test_pipeline_recovers_from_shuffle_loss(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 120)) for i in range(40)]
    rows = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_rows]
    rows += [(50 + i, replace_words(generate_text(1, 120), i)) for i in range(5)]
    rows += [(60, "too short"), (61, f"{generate_text(61, 99)} {ITEM}\n{FOOTER}")]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    with losing_shuffle_output(spark, every=5):
        tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        rows_of(tokenization.decode(tokens_df, tokenization.load_vocabulary())),
        clean_rows,
    )


def test_substring_dedup_recovers_from_shuffle_loss(spark):
    docs = create_documents_df(
        spark, [(i, f"{generate_text(i, 30)} end{i} {ITEM}") for i in range(50)]
    )
    with losing_shuffle_output(spark, every=3):
        removed_counts = rows_of(
            remove_duplicate_spans(docs).select("doc_id", "n_removed")
        )
    assert sorted(removed_counts) == [(i, 20 if i else 0) for i in range(50)]


def test_sharding_recovers_from_shuffle_loss(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = create_documents_df(spark, [(i, "text") for i in range(400)])
    with losing_shuffle_output(spark, every=2):
        assignments = rows_of(assign_shards(docs, 4).select("doc_id", "shard", "slot"))
    assert sorted(assignments) == [(i, *divmod(i, 100)) for i in range(400)]
