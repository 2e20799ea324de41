"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Dropping merges exposes a model to multiple segmentations of the same word. Each drop is decided by
a hash of the seed, document, position and pair, so tokens are deterministic across task retries
and repartitioning, and a new epoch only needs a new seed. No shuffle is required.
"""

import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import map_chunks
from tillwise.llm.documents import select_keyed_texts
from tillwise.llm.pieces import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
# The merge queue uses about 50 bytes per character and should fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece BPE model, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file; the vocabulary is serialized with the tasks.
    """
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR")
        model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return Vocabulary(sentencepiece.SentencePieceProcessor(model_file=model_file))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``is_lossless``.

    ``is_lossless`` is checked by a round-trip decode. A dropout of 0 matches SentencePiece's ids,
    and 1 yields single characters. The only exception is a literal U+2581, which is byte-encoded
    because SentencePiece would turn it into a space. Null and empty texts have no tokens, and
    duplicate rows get identical tokens. See the ``documents`` module for other input edge cases.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].to_pylist()
        ids = vocabulary.encode(texts, chunk["key"].to_numpy(), dropout)
        is_lossless = [
            a == b for a, b in zip(vocabulary.decode(ids), texts, strict=True)
        ]
        return [chunk["doc_id"], ids, ids.value_lengths(), is_lossless]

    dropout_key = F.xxhash64("document", F.lit(seed).cast("bigint")).alias("key")
    keyed_texts = select_keyed_texts(docs).select(
        "document.doc_id", dropout_key, "text"
    )
    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, is_lossless boolean"
    return map_chunks(keyed_texts, encode_chunk, schema, _CHUNK_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``(doc_id, token_ids)`` rows into ``(doc_id, text)``.

    A null list decodes to an empty string. Null and special ids are skipped, and invalid UTF-8
    becomes U+FFFD. An out-of-vocabulary id fails the job, since it indicates a tokenizer mismatch.
    """
    return map_chunks(
        encoded.select(
            F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")
        ),
        lambda chunk: [chunk["doc_id"], vocabulary.decode(chunk["token_ids"])],
        "doc_id bigint, text string",
    )
