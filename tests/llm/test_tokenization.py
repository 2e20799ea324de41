import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm import pieces
from tillwise.llm.tokenization import DEFAULT_MODEL, decode, encode, load_vocabulary

TEXTS = [
    generate_text(1, 400),
    "The   quick fox,\n\tÉtienne 日本語 🙂",
    "a" * 300,
    " " * 99 + "x",
    "=-" * 80,
    "",
]
KEYS = np.arange(len(TEXTS))
text_strategy = st.text(
    st.sampled_from("the in  \n") | st.characters(codec="utf-8"), max_size=60
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@settings(deadline=None, database=None)
@given(text_strategy)
def test_token_ids_match_sentencepiece_without_dropout(vocabulary, model, text):
    texts = [text.replace(pieces.SPACE_MARK, ""), *TEXTS[1:]]
    assert vocabulary.encode(texts, KEYS, 0).to_pylist() == model.encode(texts)


@settings(deadline=None, database=None)
@given(text_strategy, st.floats(0, 1))
def test_vocabulary_and_sentencepiece_decode_losslessly_at_any_dropout(
    vocabulary, model, text, dropout
):
    texts = [text, f"{pieces.SPACE_MARK}<s> <0x41>{text}"]
    token_ids = vocabulary.encode(texts, KEYS[:2], dropout)
    assert vocabulary.decode(token_ids) == texts == model.decode(token_ids.to_pylist())


def test_token_count_increases_with_dropout_up_to_character_level(vocabulary):
    token_counts = [
        len(vocabulary.encode(TEXTS[:1], KEYS[:1], p)[0]) for p in (0, 0.1, 0.5, 1)
    ]
    assert (
        token_counts == sorted(set(token_counts))
        and token_counts[-1] == len(TEXTS[0]) + 1
    )


@pytest.mark.parametrize("dropout", [0, 0.1, 0.6])
def test_scan_and_heap_merges_produce_same_tokens(vocabulary, monkeypatch, dropout):
    results = []
    for max_scan_length in (1, 1000):
        monkeypatch.setattr(pieces, "_LONGEST_SCAN", max_scan_length)
        results.append(vocabulary.encode(TEXTS, KEYS, dropout).to_pylist())
    assert results[0] == results[1]


def test_encoding_depends_on_seed_and_document_but_not_partitioning(spark, vocabulary):
    docs = create_documents_df(spark, [(i, TEXTS[0]) for i in range(6)])
    baseline, repartitioned, reseeded = (
        [
            tuple(row.token_ids)
            for row in sorted(encode(df, vocabulary, seed=seed).collect())
        ]
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned and len({*baseline, *reseeded}) == 12


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (9, "twice"),
        (9, "twice"),
        (10, generate_text(2, 200_000)),
    ]
    encoded_df = encode(create_documents_df(spark, rows), vocabulary)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert all(
        r.is_lossless and r.n_tokens == len(r.token_ids) for r in encoded_df.collect()
    )
    assert_same_rows(
        rows_of(decode(encoded_df, vocabulary)),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_handles_edge_case_token_ids(spark, vocabulary, model):
    def decode_ids(*token_id_lists):
        tokens_df = spark.createDataFrame(
            enumerate(token_id_lists), "doc_id int, token_ids array<bigint>"
        )
        return [row.text for row in sorted(decode(tokens_df, vocabulary).collect())]

    word_id, lead_byte_id = model.piece_to_id(["▁the", "<0xC3>"])
    assert decode_ids(None, [], [model.bos_id(), word_id, None], [lead_byte_id]) == [
        "",
        "",
        "the",
        "�",
    ]
    with pytest.raises(Exception, match="token ids must lie"):
        decode_ids([vocabulary.size])
