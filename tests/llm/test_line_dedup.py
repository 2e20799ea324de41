from tests.llm.corpus import create_documents_df
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm.line_dedup import deduplicate_lines, drop_shared_lines

FOOTER = "All rights reserved by the café's owners"


def test_line_shared_by_five_documents_is_kept_only_in_max_doc_id(spark):
    assert len(FOOTER) == 40
    rows = [
        (1, f"a\n{FOOTER}\n\nb\n"),
        (2, f" \t{FOOTER.replace('rights', 'RIGHTS')}\r"),
        (3, f"{FOOTER}\nc\n{FOOTER}"),
        (4, f"{FOOTER}\n{FOOTER.upper()}\n {FOOTER}"),
        (5, f"{FOOTER}\n{FOOTER}"),
    ]
    assert sorted(rows_of(deduplicate_lines(create_documents_df(spark, rows)))) == [
        (1, 5, [1], "a\n\nb\n"),
        (2, 1, [0], ""),
        (3, 3, [0, 2], "c"),
        (4, 3, [0], f"{FOOTER.upper()}\n {FOOTER}"),
        (5, 2, [], f"{FOOTER}\n{FOOTER}"),
    ]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(i, f"{FOOTER}\n{FOOTER}") for i in (1, 2, 3, 4, 4, 4)]
    rows += [(i, f"  {FOOTER[:39]}  ") for i in range(10, 20)]
    assert_same_rows(
        rows_of(
            deduplicate_lines(create_documents_df(spark, rows)).select("doc_id", "text")
        ),
        rows,
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{FOOTER}\nx\n" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, "y"),
        (4, long_text),
    ]
    deduped_df = deduplicate_lines(
        create_documents_df(spark, [*rows, (5, FOOTER)]), min_documents=4
    )
    expected = [
        (1, 1, ""),
        (2, 1, ""),
        (None, 1, ""),
        (3, 1, ""),
        (3, 1, ""),
        (3, 1, "y"),
    ]
    expected += [(4, 100_001, "x\n" * 50_000), (5, 1, FOOTER)]
    assert_same_rows(rows_of(deduped_df.drop("dropped")), expected)


def test_drop_shared_lines_updates_only_text_and_n_chars(spark):
    docs = create_documents_df(spark, [(1, None), (2, f"né\n{FOOTER}"), (3, FOOTER)])
    deduped_df = drop_shared_lines(docs, min_documents=2)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        rows_of(deduped_df),
        rows_of(create_documents_df(spark, [(1, None), (2, "né"), (3, FOOTER)])),
    )


def test_empty_table(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
