"""Cluster near-duplicate documents using BagMinHash LSH and exact verification of candidate pairs.

Exact duplicates are collapsed first. Texts with the same band hash share a bucket, and each is
compared with the bucket's representative, so even a very large group of duplicates takes linear
work. Buckets of three or more may also contain matches between their other members. Rather than
truncating these buckets or generating all pairs, exact bounds prune the candidates with no false
negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.bag_minhash import Bags, compute_band_hashes, compute_signatures
from tillwise.llm.batches import to_list_array, map_chunks
from tillwise.llm.components import find_components
from tillwise.llm.documents import (
    KEY_TYPE,
    replace_key_with_doc_id,
    join_results,
    pack_keyed_rows,
    select_keyed_texts,
    document_sort_key,
)
from tillwise.skew import aggregate_for_skew_join
from tillwise.sources.scratch import materialize, release

_ROUNDING_TOLERANCE = 1e-6
_PARITY_WORDS = [f"parity_{word}" for word in range(8)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With the defaults, the probability that two texts share no bucket is 1 in 67,000 at exactly the
    threshold, and 1 in 13 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 28
    slots_per_band: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.n_bands, self.slots_per_band) < 1:
            raise ValueError("shingles and bands cannot be empty")


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster id (``class_id``) and ``is_duplicate`` flag.

    Two texts match if the weighted Jaccard similarity of their word shingle multisets meets the
    threshold. Clusters are the connected components of these matches. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than one shingle only matches texts with the
    same words, so all null and empty texts form one cluster.

    The document with the smallest id is canonical and supplies the cluster id; the others are
    duplicates. Null ids sort last and ties are broken by text hash. See ``documents`` for other
    edge cases.
    """
    return replace_key_with_doc_id(
        _assign_canonical_documents(docs, config).select(
            "document",
            F.col("keeper.doc_id").alias("class_id"),
            (F.col("document") != F.col("keeper")).alias("is_duplicate"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, even if the canonical document has duplicate rows."""
    canonical_docs = _assign_canonical_documents(docs, config).filter(
        F.col("document") == F.col("keeper")
    )
    rows = join_results(pack_keyed_rows(docs), canonical_docs, "left_semi")
    return rows.dropDuplicates(["document"]).select("row.*")


def _assign_canonical_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(document, keeper)`` for every row, where ``keeper`` is its canonical document."""
    sketches = materialize(_compute_sketches(docs, config))
    first_doc = F.min(
        F.struct(document_sort_key().alias("seniority"), "document", "node", "buckets")
    )
    unique_sketches = materialize(
        sketches.groupBy("digest")
        .agg(first_doc.alias("first"))
        .select("digest", "first.*")
    )
    members = materialize(_get_bucket_members(unique_sketches))
    candidates = members.groupBy("node").agg((F.max("n") > 2).alias("is_crowded"))
    texts = materialize(
        select_keyed_texts(docs)
        .join(unique_sketches.join(candidates, "node"), "document")
        .select("document", "node", "is_crowded", "text")
        .dropDuplicates(["document"])
    )
    clusters = _cluster_duplicates(members, texts, config)
    release(members, texts)
    clustered = unique_sketches.join(clusters, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_key = F.min(F.struct("seniority", "document"))["document"].alias("keeper")
    assignments = clustered.join(
        aggregate_for_skew_join(clustered, ["component"], canonical_key), "component"
    )
    return sketches.join(assignments.select("digest", "keeper"), "digest").select(
        "document", "keeper"
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute ``(document, digest, buckets, node)`` for every row."""
    shingle_words = config.shingle_words
    n_bands = config.n_bands
    n_slots = n_bands * config.slots_per_band

    def compute_buckets(chunk: pa.RecordBatch) -> list:
        hashes = compute_band_hashes(
            compute_signatures(Bags.of(chunk["text"], shingle_words), n_slots), n_bands
        )
        buckets = to_list_array(hashes.ravel(), np.full(len(chunk), n_bands))
        return [chunk["document"], chunk["digest"], buckets]

    texts = select_keyed_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    sketches = map_chunks(
        texts,
        compute_buckets,
        f"document {KEY_TYPE}, digest binary, buckets array<bigint>",
    )
    return sketches.withColumn("node", F.monotonically_increasing_id())


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, n, node, standing)`` for members of buckets with size ``n`` > 1.

    ``standing`` ranks nodes by the total size of their shared buckets. An original text shares the
    most buckets with its edited copies, so it ranks highest.
    """
    memberships = sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = aggregate_for_skew_join(
        memberships, ["bucket"], F.count("*").alias("n")
    ).filter("n > 1")
    total_bucket_size = F.sum("n").over(Window.partitionBy("node")).alias("company")
    return memberships.join(shared_buckets, "bucket").select(
        "bucket", "n", "node", F.struct(total_bucket_size, "node").alias("standing")
    )


def _cluster_duplicates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for texts with at least one verified match."""
    representatives = aggregate_for_skew_join(
        members, ["bucket"], F.max("standing").alias("leader")
    )
    representative_pairs = (
        members.join(representatives, "bucket")
        .filter(F.col("standing") != F.col("leader"))
        .select("node", F.col("leader.node").alias("other"))
    )
    representative_edges = materialize(
        _verify_candidate_pairs(representative_pairs, texts, config)
    )

    large_bucket_texts = texts.filter("is_crowded").select("node", "text")
    prefixes = materialize(
        _build_prefix_index(large_bucket_texts, config)
        .join(_compute_parity_bits(large_bucket_texts, config), "node")
        .join(find_components(representative_edges), "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )
    cross_component_pairs = _find_cross_component_pairs(prefixes, config.threshold)
    cross_component_edges = materialize(
        _verify_candidate_pairs(cross_component_pairs, texts, config)
    )
    clusters = find_components(representative_edges.union(cross_component_edges))
    release(representative_edges, prefixes, cross_component_edges)
    return clusters


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``(node, other)`` pairs whose exact similarity meets the threshold."""
    shingle_words = config.shingle_words
    threshold = config.threshold

    def verify_chunk(chunk: pa.RecordBatch) -> list:
        bags, other_bags = (
            Bags.of(chunk[column], shingle_words) for column in ("text", "other_text")
        )
        is_match = bags.similarities(other_bags) >= threshold
        return [chunk["node"].filter(is_match), chunk["other"].filter(is_match)]

    node_texts = texts.select("node", "text")
    text_pairs = (
        pairs.distinct()
        .join(node_texts, "node")
        .join(node_texts.toDF("other", "other_text"), "other")
    )
    return map_chunks(text_pairs, verify_chunk, "node bigint, other bigint")


def _build_prefix_index(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each text's rarest shingles for prefix filtering; similar texts must share one.

    The overlap of two texts is at most the weight of their rarest shared shingle plus that of all
    more frequent ones. ``reach`` is the largest size of the other text for which this overlap meets
    the threshold. Texts that share only boilerplate produce no rows.
    """
    shingle_words = config.shingle_words
    threshold = config.threshold

    def explode_shingles(chunk: pa.RecordBatch) -> list:
        bags = Bags.of(chunk["text"], shingle_words)
        nodes = chunk["node"].take(bags.rows)
        return [
            nodes,
            bags.sizes[bags.rows],
            bags.shingles.view(np.int64),
            bags.weights,
        ]

    schema = "node bigint, size bigint, shingle bigint, weight bigint"
    shingles = map_chunks(texts, explode_shingles, schema)
    shared_shingles = aggregate_for_skew_join(
        shingles, ["shingle"], F.count("*").alias("n_texts")
    ).filter("n_texts > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_texts"), "shingle")
    max_overlap = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        shingles.join(shared_shingles, "shingle")
        .withColumn(
            "reach",
            max_overlap * (1 + 1 / threshold) - F.col("size") + _ROUNDING_TOLERANCE,
        )
        .filter(F.col("reach") >= threshold * F.col("size"))
        .select("shingle", "node", "size", "reach")
    )


def _compute_parity_bits(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_words = config.shingle_words

    def compute_parities(chunk: pa.RecordBatch) -> list:
        parity_words = Bags.of(chunk["text"], shingle_words).parities(
            len(_PARITY_WORDS)
        )
        return [chunk["node"], *parity_words.T]

    schema = ", ".join(f"{name} bigint" for name in ("node", *_PARITY_WORDS))
    return map_chunks(texts, compute_parities, schema)


def _find_cross_component_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return candidate ``(node, other)`` pairs from different connected components.

    Each text's size must be within the other's ``reach`` for a shared shingle, and the Hamming
    distance between their parity bits must be small enough. Each text is first compared with a
    best-case summary of each component, so pairs within a component are never generated. The size
    bound uses the shortest member and the parity bound uses the longest, as these are the most
    permissive. Pairs are generated from the longer text, so the other never exceeds ``size``.
    """

    def aggregate_bounds(*keys: str) -> DataFrame:
        shorter_side = prefixes.filter("reach >= size")
        return aggregate_for_skew_join(
            shorter_side.withColumnsRenamed({"node": "other", "group": "other_group"}),
            keys,
            F.min("size").alias("shortest"),
            F.max("size").alias("longest"),
            F.max("reach").alias("other_reach"),
            *[F.bit_and(word).alias(f"all_{word}") for word in _PARITY_WORDS],
            *[F.bit_or(word).alias(f"any_{word}") for word in _PARITY_WORDS],
        )

    def min_hamming_distance(word: str) -> Column:
        nearest = (
            F.col(word).bitwiseAND(F.col(f"any_{word}")).bitwiseOR(F.col(f"all_{word}"))
        )
        return F.bit_count(F.col(word).bitwiseXOR(nearest))

    size = F.col("size")
    other_size = F.least("size", "longest")
    max_distance = (size + other_size) * (1 - threshold) / (
        1 + threshold
    ) + _ROUNDING_TOLERANCE
    is_candidate = (
        (F.col("shortest") <= F.least(size, "reach"))
        & (size <= F.col("other_reach"))
        & (sum(map(min_hamming_distance, _PARITY_WORDS)) <= max_distance)
    )
    return (
        prefixes.join(aggregate_bounds("shingle", "other_group"), "shingle")
        .filter((F.col("group") != F.col("other_group")) & is_candidate)
        .select(*prefixes.columns, "other_group")
        .join(
            aggregate_bounds("shingle", "other_group", "other"),
            ["shingle", "other_group"],
        )
        .filter(is_candidate)
        .select(
            F.least("node", "other").alias("node"),
            F.greatest("node", "other").alias("other"),
        )
    )
