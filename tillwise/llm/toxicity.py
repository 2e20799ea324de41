"""Multi-label toxicity classification with a logistic classifier chain (Read et al., 2011).

Each classifier uses a document's terms and the probabilities of the preceding categories. Training
uses out-of-fold probabilities, from models that never saw the document, so their weights reflect
how well the preceding classifiers perform on unseen text.

Spark counts words and stems in the labelled sample for feature selection. Only the selected terms'
counts are collected for fitting. Scoring is a single pass over full texts, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    to_list_array,
    map_chunks,
    mix64,
    counts_to_run_ids,
    find_runs,
)
from tillwise.llm.documents import select_keyed_texts
from tillwise.llm.optimize import minimize, sigmoid
from tillwise.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from tillwise.sources.scratch import materialize, release

MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
N_FOLDS = 4
# A term is a word or a word prefix, hashed to 48 bits to leave the high bits for a row index.
_STEM_BYTES = range(4, 11)
_TERM_BITS = 48
# Term rates are per this many words, smoothed by adding the same number to the document length.
_RATE_WORDS = 100
# A term must raise a category's odds by more than this factor, or it may only signal a language
# or topic.
_MIN_ODDS_RATIO = 3
_PENALTY = 0.1


class _TermCounts(NamedTuple):
    """A sparse document-term count matrix."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def rates(self) -> np.ndarray:
        return np.log1p(
            _RATE_WORDS * self.counts / (self.n_words[self.rows] + _RATE_WORDS)
        )


class _CategoryClassifier(NamedTuple):
    """One category's weights for term presence, term rate and preceding category probabilities."""

    presence: np.ndarray
    rate: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def log_odds(self, counts: _TermCounts, earlier: np.ndarray) -> np.ndarray:
        scores = self.presence[counts.terms] + self.rate[counts.terms] * counts.rates()
        return (
            np.bincount(counts.rows, scores, len(earlier))
            + earlier @ self.earlier
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain: sorted term hashes and one classifier per category."""

    terms: np.ndarray
    links: dict[str, _CategoryClassifier]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        counts = _count_terms(texts, self.terms)
        probs = np.empty((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack(
                [probs, sigmoid(classifier.log_odds(counts, probs))]
            )
        return probs


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_folds: int = N_FOLDS,
) -> ClassifierChain:
    """Fit one classifier per category, in order. List the most general category last.

    ``labels`` has ``doc_id`` and a 0/1 or boolean column for each category. Training uses at most
    ``max_examples`` labelled documents, sampled by id hash, and at most ``max_terms`` terms.
    A null label excludes the document from that category's fit, conflicting labels count as
    positive, and rows with a null id are ignored. A category with no training examples is never
    predicted.
    """
    if not categories or n_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    examples = materialize(
        _sample_training_examples(docs, labels, categories, max_examples)
    )
    terms = _select_informative_terms(examples, len(categories), max_terms)
    counts, targets = _collect_training_data(examples, terms, len(categories))
    release(examples)

    folds = np.arange(len(targets)) % n_folds
    classifiers = {}
    prev_probs = np.empty((len(targets), 0))
    for category, target in zip(categories, targets.T, strict=True):
        classifiers[category] = _fit(counts, len(terms), prev_probs, target)
        if category != categories[-1]:
            oof_probs = np.empty(len(target))
            for fold in range(n_folds):
                model = _fit(
                    counts,
                    len(terms),
                    prev_probs,
                    np.where(folds == fold, np.nan, target),
                )
                oof_probs[folds == fold] = sigmoid(model.log_odds(counts, prev_probs))[
                    folds == fold
                ]
            prev_probs = np.column_stack([prev_probs, oof_probs])
    return ClassifierChain(terms, classifiers)


def score(docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5) -> DataFrame:
    """Score each row, returning ``doc_id``, ``toxic``, ``toxicity`` and category ``probabilities``.

    ``toxicity`` is the last category's probability, and ``toxic`` is true if it exceeds the
    threshold. Null and empty texts are scored as texts with no known terms. See the ``documents``
    module for other input edge cases.
    """

    def predict(chunk: pa.RecordBatch) -> list:
        probs = chain.probabilities(chunk["text"])
        return [
            chunk["doc_id"],
            to_list_array(probs.ravel(), np.full(len(chunk), len(chain.links))),
        ]

    texts = select_keyed_texts(docs).select("document.doc_id", "text")
    category_probs = [
        F.col("predicted")[i].alias(name) for i, name in enumerate(chain.links)
    ]
    toxicity = F.element_at("predicted", -1)
    return map_chunks(texts, predict, "doc_id bigint, predicted array<double>").select(
        "doc_id",
        (toxicity > threshold).alias("toxic"),
        toxicity.alias("toxicity"),
        F.struct(*category_probs).alias("probabilities"),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_examples: int
) -> DataFrame:
    targets = F.array(
        *[F.max(F.col(name).cast("boolean")).cast("double") for name in categories]
    )
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(targets.alias("targets"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .filter(F.exists("targets", F.isnotnull))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        select_keyed_texts(docs)
        .select("document.doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "targets")
        .agg(F.min("text").alias("text"))
    )


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    word_rows = counts_to_run_ids(words.counts)
    rows = [word_rows]
    hashes = [words.hashes]
    eligible = np.arange(len(word_rows))
    for n_bytes in _STEM_BYTES:
        eligible = eligible[np.flatnonzero(words.lengths[eligible] >= n_bytes)]
        starts = words.starts[eligible]
        stems = mix64(words.read(starts, n_bytes))
        rows.append(word_rows[eligible])
        hashes.append(
            stems
            if n_bytes <= 8
            else mix64(stems + words.read(starts + 8, n_bytes - 8))
        )
    return np.concatenate(rows), (np.concatenate(hashes) >> 64 - _TERM_BITS).view(
        np.int64
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), LETTERS_AND_DIGITS)


def _count_row_term_pairs(
    rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(row, term)`` pairs and their counts, sorted by row."""
    pairs = np.sort(rows << _TERM_BITS | terms)
    run_starts, counts = find_runs(pairs)
    return (
        pairs[run_starts] >> _TERM_BITS,
        pairs[run_starts] & (1 << _TERM_BITS) - 1,
        counts,
    )


def _count_terms(texts: pa.Array, vocabulary: np.ndarray) -> _TermCounts:
    words = _tokenize(texts)
    rows, hashes = _extract_terms(words)
    bloom_filter = np.zeros(1 << 18, bool)
    bloom_filter[vocabulary & len(bloom_filter) - 1] = True
    candidates = np.flatnonzero(bloom_filter[hashes & len(bloom_filter) - 1])
    term_ids = np.searchsorted(vocabulary[:-1], hashes[candidates])
    is_known = vocabulary[term_ids] == hashes[candidates]
    return _TermCounts(
        *_count_row_term_pairs(rows[candidates][is_known], term_ids[is_known]),
        words.counts,
    )


def _build_target_matrix(targets: pa.ListArray, n_categories: int) -> np.ndarray:
    """Return a label matrix with one row per example and NaN for missing labels."""
    return targets.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_categories)


def _select_informative_terms(
    examples: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    """Select the terms most associated with any positive label, by log-likelihood ratio."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> list:
        rows, hashes, _ = _count_row_term_pairs(
            *_extract_terms(_tokenize(chunk["text"]))
        )
        terms, term_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        positive_masks = _build_target_matrix(chunk["targets"], n_categories).T == 1
        n_positive = [
            np.bincount(term_ids[mask[rows]], minlength=len(terms))
            for mask in positive_masks
        ]
        return [terms, doc_freqs, *n_positive]

    def compute_llr(category: int, base_rate: float) -> Column:
        observed = F.col(f"positives_{category}")
        expected = F.col("n_holders") * _min_positive_rate(base_rate)
        return F.when(
            observed > expected,
            observed * F.log(observed / expected) - observed + expected,
        )

    is_positive = [
        F.col("targets")[i].eqNullSafe(1).cast("int") for i in range(n_categories)
    ]
    base_rates = [
        rate or 0.0 for rate in examples.agg(*map(F.avg, is_positive)).first()
    ]
    columns = ["term", "n_holders", *[f"positives_{i}" for i in range(n_categories)]]
    top_terms = (
        map_chunks(
            examples,
            count_doc_frequencies,
            ", ".join(f"{name} bigint" for name in columns),
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in columns[1:]])
        .withColumn(
            "surprise",
            F.greatest(F.lit(0), *starmap(compute_llr, enumerate(base_rates))),
        )
        .filter("surprise > 0")
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray, n_categories: int
) -> tuple[_TermCounts, np.ndarray]:
    """Collect term counts and targets to the driver, in an order independent of partitioning."""

    def vectorize_chunk(chunk: pa.RecordBatch) -> list:
        matrix = _count_terms(chunk["text"], terms)
        terms_per_row = np.bincount(matrix.rows, minlength=len(chunk))
        sparse = [
            to_list_array(column, terms_per_row)
            for column in (matrix.terms, matrix.counts)
        ]
        return [chunk["doc_id"], chunk["targets"], matrix.n_words, *sparse]

    schema = """
        doc_id bigint, targets array<double>, n_words int, terms array<int>, counts array<int>"""
    table = (
        map_chunks(examples, vectorize_chunk, schema)
        .withColumn("order", F.xxhash64("doc_id"))
        .toArrow()
    )
    _, targets, n_words, term_ids, counts, _ = (
        column.combine_chunks() for column in table.sort_by("order").columns
    )
    rows = counts_to_run_ids(term_ids.value_lengths().to_numpy())
    sparse = [list_array.flatten().to_numpy() for list_array in (term_ids, counts)]
    return _TermCounts(rows, *sparse, n_words.to_numpy()), _build_target_matrix(
        targets, n_categories
    )


def _fit(
    counts: _TermCounts, n_terms: int, earlier: np.ndarray, target: np.ndarray
) -> _CategoryClassifier:
    """Fit an L2-regularised logistic regression on the rows whose target is not NaN.

    Feature selection is repeated on those rows alone to avoid leaking held-out labels.
    """
    is_labelled = ~np.isnan(target)
    is_positive = target == 1
    counts = _filter_terms_by_bic(counts, is_labelled, is_positive)
    rates = counts.rates()
    bounds = np.cumsum([n_terms, n_terms, earlier.shape[1]])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _CategoryClassifier(*np.split(weights, bounds)).log_odds(
            counts, earlier
        )
        loss = is_labelled @ (np.logaddexp(0, log_odds) - is_positive * log_odds)
        errors = is_labelled * (sigmoid(log_odds) - is_positive)
        entry_errors = errors[counts.rows]
        term_gradients = [
            np.bincount(counts.terms, entry_errors * x, n_terms) for x in (1, rates)
        ]
        gradient = np.concatenate([*term_gradients, errors @ earlier, [errors.sum()]])
        return loss + _PENALTY / 2 * weights @ weights, gradient + _PENALTY * weights

    return _CategoryClassifier(
        *np.split(minimize(loss_and_gradient, bounds[-1] + 1), bounds)
    )


def _filter_terms_by_bic(
    counts: _TermCounts, is_labelled: np.ndarray, is_positive: np.ndarray
) -> _TermCounts:
    """Keep the terms whose log-likelihood ratio exceeds the BIC penalty for one parameter."""
    n_labelled = max(is_labelled.sum(), 1)
    observed = np.bincount(counts.terms, is_positive[counts.rows])
    doc_freqs = np.bincount(counts.terms, is_labelled[counts.rows])
    expected = doc_freqs * _min_positive_rate(is_positive.sum() / n_labelled)
    ratio = np.divide(
        observed, expected, out=np.ones(len(observed)), where=observed > expected
    )
    llr = expected * (ratio * np.log(ratio) - ratio + 1)
    mask = (llr > np.log(n_labelled) / 2)[counts.terms]
    return _TermCounts(
        counts.rows[mask], counts.terms[mask], counts.counts[mask], counts.n_words
    )


def _min_positive_rate(base_rate: float) -> float:
    return _MIN_ODDS_RATIO * base_rate / (1 + (_MIN_ODDS_RATIO - 1) * base_rate)
