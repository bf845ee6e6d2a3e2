"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch every document and deduplicate identical shingle sets, keeping the lowest `doc_id`.
2. Split the sketches into LSH bands. Documents that match on a whole band share a bucket.
3. Compare each bucket member with the bucket's first document, using the full sets. This is
   linear in the bucket size and resolves nearly all buckets.
4. If a bucket's other members are still in different components, find all remaining matches among
   them by exact prefix filtering on their rarest shingles. No bucket is capped or expanded into
   all pairs.

With the default bands, the false negative rate at similarity 0.8 is below 1 in 2 million.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    min_by,
    row_number,
    struct,
    to_json,
)

from streamtables.llm.arrays import to_binary_array, mix64, segment_sums
from streamtables.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    with_computed_columns,
)
from streamtables.llm.sketches import build_shingle_sets, compute_similarity_sketches
from streamtables.operators.components import connected_components
from streamtables.session import materialize


@dataclass(frozen=True)
class Similarity:
    """Shingling and LSH settings. Documents match if their Jaccard similarity reaches `percent`."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_width: int = 6

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return 100 * overlap.cast("bigint") >= self.percent * (
            size + other_size - overlap
        )


def group_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the lowest id in the document's connected component. Shingles are compared by
    64-bit hashes. Text that is null or has no words never matches, and text shorter than a shingle
    counts as one shingle. Rows that share a `doc_id` are treated as one document that can match on
    any of their texts, and each gets an output row. Rows with a null id never match and are kept.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    valid = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicates = materialize(
        _match_to_first_document(valid.select("doc_id", "digest"), "digest"), "copies"
    )
    distinct = valid.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
    )
    bucketed = distinct.select("doc_id", explode("buckets").alias("bucket"))
    bucket_matches = materialize(
        _match_to_first_document(bucketed, "bucket"), "buckets"
    )

    pairs = materialize(_to_candidate_pairs(bucket_matches).distinct(), "pairs")
    sets = _candidate_shingle_sets(texts, _distinct_pair_ids(pairs), similarity)
    components = connected_components(
        _verify_pairs(pairs, sets, similarity).union(_to_candidate_pairs(duplicates))
    )

    unresolved = materialize(
        _find_unresolved_documents(bucket_matches, components), "undecided"
    )
    if not unresolved.isEmpty():
        unresolved_sets = sets.join(broadcast_if_small(unresolved), "doc_id")
        candidates = _prefix_filter_pairs(unresolved_sets, similarity)
        candidate_sets = sets.join(
            broadcast_if_small(_distinct_pair_ids(candidates)), "doc_id", "left_semi"
        )
        edges = materialize(
            _verify_pairs(candidates, candidate_sets, similarity), "links"
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components))

    component_id = coalesce("component", "doc_id")
    return sketches.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each group, unchanged.

    If several rows share that id, keep the one whose JSON representation sorts first.
    """
    row_counts = (
        group_near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    )
    duplicates = materialize(
        row_counts.dropna().filter(~col("kept") | (col("count") > 1)), "verdicts"
    )
    unique_docs = documents.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    unique_docs = unique_docs.select(
        *(unique_docs[f"`{name}`"] for name in documents.columns)
    )
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = documents.select("doc_id", struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = rows.agg(min_by("row", to_json("row")).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest and LSH bucket in each band."""
    shingle_size = similarity.shingle_words
    bands = similarity.bands
    width = similarity.band_width

    def sketch_batch(batch: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        sets = build_shingle_sets(batch, shingle_size)
        row_offsets = np.arange(len(batch) + 1)
        hash_arrays = sets.values, mix64(sets.values)
        digest_parts = [
            segment_sums(hashes.view(np.int64), sets.offsets) for hashes in hash_arrays
        ]
        band_values = (
            mix64(compute_similarity_sketches(sets, bands * width))
            .view(np.int64)
            .reshape(-1, width)
        )
        return {
            "n_shingles": np.diff(sets.offsets),
            "digest": to_binary_array(
                np.stack(digest_parts, axis=1).ravel(), 2 * row_offsets
            ),
            "buckets": pa.ListArray.from_arrays(
                bands * row_offsets, band_values.sum(axis=1)
            ),
        }

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return with_computed_columns(texts, "text", sketch_batch, schema, keep_input=False)


def _candidate_shingle_sets(
    texts: DataFrame, doc_ids: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize shingle sets for candidates only, since the sets are larger than the texts."""
    shingle_size = similarity.shingle_words

    def shingle_batch(batch: pa.Array) -> dict[str, pa.Array]:
        sets = build_shingle_sets(batch, shingle_size)
        return {
            "shingles": pa.ListArray.from_arrays(
                sets.offsets, sets.values.view(np.int64)
            )
        }

    candidates = texts.join(
        broadcast_if_small(doc_ids), "doc_id", "left_semi"
    ).distinct()
    sets = with_computed_columns(
        candidates, "text", shingle_batch, "shingles array<bigint>", keep_input=False
    )
    return materialize(sets, "sets")


def _match_to_first_document(df: DataFrame, key: str) -> DataFrame:
    """Add each key's lowest `doc_id` as `first`, and drop that document's rows for the key."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_keys = materialize(
        id_ranges.filter(col("first") < col("last")).drop("last"), "shared"
    )
    return df.join(broadcast_if_small(shared_keys), key).filter(
        col("doc_id") != col("first")
    )


def _to_candidate_pairs(matches: DataFrame) -> DataFrame:
    return matches.select(col("first").alias("a"), col("doc_id").alias("b"))


def _distinct_pair_ids(pairs: DataFrame) -> DataFrame:
    doc_ids = pairs.select(explode(array("a", "b")).alias("doc_id"))
    return materialize(doc_ids.distinct(), "ends")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    left_size, right_size = (F.size(side).cast("bigint") for side in ("left", "right"))
    overlap = F.size(array_intersect("left", "right"))
    return joined.filter(similarity.reached(overlap, left_size, right_size)).select(
        "a", "b"
    )


def _find_unresolved_documents(
    bucket_matches: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `doc_id` and `component` for the matches in buckets that span multiple components.

    Each bucket's first document is not considered.
    """
    component_lookup = broadcast_if_small(components.toDF("doc_id", "component"))
    members = bucket_matches.join(component_lookup, "doc_id", "left")
    members = members.withColumn("component", coalesce("component", "doc_id"))
    buckets = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = members.join(buckets.filter("mixed").hint("rebalance"), "bucket")
    return unresolved.select("doc_id", "component").distinct()


def _prefix_filter_pairs(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    Shingles are ordered from rarest to most common. The overlap of two sets is at most the number
    of shingles either has remaining (`left`) from their rarest shared shingle onward. This prunes
    pairs that share only a frequent passage without comparing them.
    """
    size, remaining = col("size"), col("left")
    postings = sets.select(
        "doc_id",
        "component",
        F.hash("shingles").alias("variant"),
        F.size("shingles").cast("bigint").alias("size"),
        "shingles",
    )
    postings = postings.select(
        *postings.columns[:-1], explode("shingles").alias("shingle")
    )
    counts = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1), "shingles"
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "shingle"
    )
    prefixes = materialize(
        postings.join(broadcast_if_small(counts), "shingle")
        .withColumn("left", row_number().over(frequency_window))
        .filter(similarity.reached(remaining, size, remaining))
        .select("shingle", "doc_id", "component", "size", "left"),
        "rarest",
    )

    # Every cross-component pair has a document outside the shingle's most frequent component.
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("uses"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("uses", "component"))["component"].alias("usual"),
        F.min("size").alias("smallest"),
    )
    probes = prefixes.join(shingle_stats.hint("rebalance"), "shingle").filter(
        (col("component") != col("usual"))
        & similarity.reached(remaining, size, col("smallest"))
    )
    joined = probes.hint("rebalance").alias("x").join(prefixes.alias("y"), "shingle")
    max_overlap = least("x.left", "y.left")
    id_cols = ("x.doc_id", "y.doc_id")
    candidates = joined.filter(col("x.component") != col("y.component")).filter(
        similarity.reached(max_overlap, col("x.size"), col("y.size"))
    )
    pairs = candidates.select(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"))
    return materialize(pairs.distinct(), "pairs")
