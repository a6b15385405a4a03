"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

Shingles are ordered globally, rarest first, and that order is partitioned into fragments. Each shingle set is split
into one segment per fragment. The overlap of two sets is computed per fragment and summed per pair.

Four filters prune the candidate pairs without introducing false negatives:

* Exact deduplication: identical sets are represented by their smallest ``doc_id``.
* Shared-shingle filter: the fraction of a set's shingles that occur elsewhere must reach the threshold.
  This eliminates most documents.
* Prefix filter: two sets must share a shingle early enough in the order that the required overlap is still possible.
* Signature filter: the Hamming distance between signatures, a lower bound on the number of differing shingles,
  must be small enough.

Shingles are word n-grams, split on ASCII whitespace with A to Z lowercased, and are compared by 64-bit hashes.
A text shorter than the shingle size yields one shingle. A null or blank text yields none and matches nothing.
Rows with a null ``doc_id`` are dropped. Rows sharing one count as one document, using the text with the most shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rollcall.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    find_run_starts,
    struct_array,
    to_utf8_bytes,
)
from rollcall.llm.components import connected_components
from rollcall.llm.frames import (
    Stage,
    select_keyed_texts,
    lookup,
    staging,
    with_struct_fields,
)
from rollcall.llm.postings import count_shared_postings
from rollcall.llm.words import TokenizedTexts
from rollcall.operators.joins import prefilter_by_keys
from rollcall.storage.scratch import materialize

# A shingle's global sort key is the log2 of its frequency, followed by this many hash bits.
_HASH_BITS = 58
# Dropping this many low bits of the sort key gives the fragment id, so each frequency band has four fragments.
_FRAGMENT_BITS = 56
_SETS_PER_BLOCK = 256
# Number of 64-bit words in a signature. Each shingle flips one signature bit.
_SIGNATURE_WORDS = 8


@dataclass(frozen=True)
class SimilarPairs:
    """Result of a similarity join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest ``doc_id`` with the same shingle set).
    ``links`` has one row per pair of similar sets, with ``left_id`` < ``right_id`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. For groups, use ``find_similarity_groups``, which needs far fewer."""
    with staging() as stage:
        join = _JaccardJoin(docs, threshold, shingle_words, stage)
        singleton_prefixes = join.prefixes.withColumn("component", col("set_id"))
        return SimilarPairs(
            materialize(join.members),
            materialize(join.links(join.pairs_across(singleton_prefixes))),
        )


def find_similarity_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    The first pass compares each set only with the most representative set for each of its prefix shingles, which
    connects a cluster of near-duplicates with about one comparison per member. The second pass compares all
    candidates still in different components, so only pairs that cannot affect the result are skipped.
    """
    with staging() as stage:
        join = _JaccardJoin(docs, threshold, shingle_words, stage)
        initial_components = connected_components(
            join.links(join.pairs_with_centers()).drop("similarity"), stage
        )
        cross_component_edges = join.links(
            join.pairs_across(_with_component(join.prefixes, initial_components))
        )
        components = connected_components(
            cross_component_edges.drop("similarity").union(initial_components), stage
        )
        labelled = _with_component(join.members, components)
        return materialize(
            labelled.select(
                "doc_id", "n_shingles", col("component").alias("component_id")
            )
        )


def _hash_shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with a parallel array of text indices."""
    words = TokenizedTexts(texts, fold_case=True)
    ngram_hashes = words.run_hashes(size)
    sets = [
        (
            np.sort(ngram_hashes[start : start + count - size + 1])
            if count >= size
            else np.array(
                [xxh3_64_intdigest(words.phrase(start, count))] if count else [],
                np.uint64,
            )
        )
        for start, count in zip(words.first.tolist(), words.counts.tolist())
    ]
    hashes = np.concatenate(sets)
    text_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    distinct_indices = find_run_starts(hashes, text_indices)
    return hashes[distinct_indices], text_indices[distinct_indices]


def _build_shingle_lists(texts: pa.Array, size: int) -> pa.ListArray:
    hashes, text_indices = _hash_shingles(to_utf8_bytes(texts), size)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        hashes.view(np.int64),
    )


def _summarize_shingle_sets(texts: pa.Array, size: int) -> pa.StructArray:
    sets = _build_shingle_lists(texts, size)
    hashes = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().astype(np.int64)
    digests = [xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)]
    return struct_array(
        n_shingles=np.diff(offsets), digest=pa.array(digests, pa.binary())
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        lookup(components.withColumnRenamed("node", "set_id")), "set_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _get_candidate_pairs(prefix_matches: DataFrame) -> DataFrame:
    """Return the distinct pairs of matched sets ``a`` and ``b`` where neither size exceeds the other's ``reach``."""
    a, b = col("a.set_id"), col("b.set_id")
    sizes_compatible = (col("a.size") <= col("b.reach")) & (
        col("b.size") <= col("a.reach")
    )
    total_size = col("a.size") + col("b.size")
    pair_columns = (
        least(a, b).alias("left_id"),
        greatest(a, b).alias("right_id"),
        total_size.alias("sizes"),
    )
    return (
        prefix_matches.filter((a != b) & sizes_compatible)
        .select(*pair_columns)
        .distinct()
    )


class _JaccardJoin:
    """Holds the staged DataFrames used to generate and verify the candidate pairs of one join."""

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, stage: Stage
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )
        self._numerator, self._denominator = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._size = shingle_words
        self._stage = stage
        self._texts = select_keyed_texts(docs)

        documents = stage(self._documents())
        canonical_doc = F.min(
            struct(
                col("doc_id").alias("set_id"),
                "text_hash",
                col("n_shingles").alias("size"),
            )
        )
        sets = (
            documents.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(canonical_doc.alias("first"))
        )
        sets = stage(sets.select("digest", "first.*"))
        self.members = documents.join(
            lookup(sets.select("digest", "set_id")), "digest", "left"
        ).select("doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id"))
        candidate_sets = stage(self._contenders(sets))
        self._segments = stage(self._cut_into_segments(candidate_sets))
        self.prefixes = stage(self._prefixes(candidate_sets))

    def _reaches_threshold(self, part: Column, total: Column) -> Column:
        return part * self._denominator >= total * self._numerator

    def _documents(self) -> DataFrame:
        summary = apply_arrow_udf(
            partial(_summarize_shingle_sets, size=self._size),
            "n_shingles long, digest binary",
            "text",
        )
        largest_set = F.max(struct("n_shingles", "digest", "text_hash")).alias("row")
        return (
            with_struct_fields(self._texts, summary)
            .groupBy("doc_id")
            .agg(largest_set)
            .select("doc_id", "row.*")
        )

    def _contenders(self, sets: DataFrame) -> DataFrame:
        """Return the sets with enough shared shingles to reach the threshold."""
        shared_counts = count_shared_postings(
            self._texts, partial(_hash_shingles, size=self._size)
        )
        joined = sets.join(
            shared_counts.withColumnRenamed("doc_id", "set_id"), "set_id"
        )
        return joined.filter(
            self._reaches_threshold(col("n_shared"), col("size"))
        ).drop("digest", "n_shared")

    def _cut_into_segments(self, candidate_sets: DataFrame) -> DataFrame:
        """Collect the global sort keys (``places``) of shared shingles for each set and fragment."""
        texts = prefilter_by_keys(
            self._texts.withColumnRenamed("doc_id", "set_id"), candidate_sets, "set_id"
        )
        texts = texts.join(
            lookup(candidate_sets), ["set_id", "text_hash"], "left_semi"
        ).dropDuplicates(["set_id"])
        shingles = apply_arrow_udf(
            partial(_build_shingle_lists, size=self._size), "array<long>", "text"
        )
        postings = self._stage(texts).select(
            "set_id", explode_outer(shingles).alias("shingle")
        )
        shared = postings.groupBy("shingle").count().filter(col("count") > 1)
        frequency_bands = self._stage(
            shared.select("shingle", least(floor(log2("count")), lit(31)).alias("band"))
        )
        sort_key = shiftleft("band", _HASH_BITS) + shiftrightunsigned(
            "shingle", 64 - _HASH_BITS
        )
        return (
            postings.join(lookup(frequency_bands), "shingle")
            .groupBy("set_id", shiftright(sort_key, _FRAGMENT_BITS).alias("fragment"))
            .agg(collect_list(sort_key).alias("places"))
        )

    def _prefixes(self, candidate_sets: DataFrame) -> DataFrame:
        """Return each set's prefix: the shingles that could be the first it shares with a similar set.

        ``reach`` is the largest size of the other set for which the shingles from that position on give enough overlap.
        """
        ordered = self._segments.groupBy("set_id").agg(
            sort_array(flatten(collect_list("places"))).alias("all")
        )
        shingles = ordered.join(candidate_sets, "set_id").select(
            "set_id",
            "size",
            F.size("all").cast("long").alias("shared"),
            posexplode("all").alias("before", "place"),
        )
        remaining = col("shared") - col("before")
        max_match_size = floor(
            remaining * (self._numerator + self._denominator) / self._numerator
        ) - col("size")
        prefixes = shingles.filter(self._reaches_threshold(remaining, col("size")))
        return prefixes.select("place", "set_id", "size", max_match_size.alias("reach"))

    def pairs_with_centers(self) -> DataFrame:
        """Pair the sets sharing a prefix shingle with their center, the set with the lowest share of rarer shingles."""
        center_rank = struct(
            (col("size") / col("reach")).alias("oddness"), "set_id", "size", "reach"
        )
        centers = self.prefixes.groupBy("place").agg(
            F.min(center_rank).alias("center"), F.count("*").alias("holders")
        )
        centers = self._stage(
            centers.filter(col("holders") > 1)
            .select("place", "center.*")
            .drop("oddness")
        )
        return _get_candidate_pairs(
            self.prefixes.alias("a").join(lookup(centers).alias("b"), "place")
        )

    def pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs whose ``component`` differs.

        Each shingle's postings are hash-partitioned into blocks. Only postings outside its largest component are
        replicated to probe the blocks, which avoids a self-join within a large cluster.
        """
        component_counts = prefixes.groupBy("place", "component").count()
        shingle_stats = component_counts.groupBy("place").agg(
            F.count("*").alias("components"),
            max_by("component", "count").alias("largest"),
            ceil(F.sum("count") / _SETS_PER_BLOCK).alias("blocks"),
        )
        postings = self._stage(
            prefixes.join(
                lookup(self._stage(shingle_stats.filter(col("components") > 1))),
                "place",
            )
        )
        postings = postings.join(
            lookup(self._stage(self._signatures(postings))), "set_id"
        )
        blocked_postings = postings.withColumn(
            "block", pmod(xxhash64("set_id"), col("blocks"))
        )
        probes = postings.filter(col("component") != col("largest"))
        probes = probes.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        is_canonical_pair = (col("b.component") == col("b.largest")) | (
            col("a.component") < col("b.component")
        )
        prefix_matches = probes.alias("a").join(
            blocked_postings.alias("b"), ["place", "block"]
        )
        return _get_candidate_pairs(
            prefix_matches.filter(is_canonical_pair & self._signatures_are_close())
        )

    def _signatures(self, sets: DataFrame) -> DataFrame:
        """Compute the count (``shared``) and bit signature of the shingles each set shares with any other."""
        sort_keys = prefilter_by_keys(self._segments, sets, "set_id").select(
            "set_id", explode("places").alias("place")
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), (col("place") % 64).cast("int")
        )
        word_index = shiftright("place", 6) % _SIGNATURE_WORDS
        words = (
            bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(f"bits_{i}")
            for i in range(_SIGNATURE_WORDS)
        )
        return sort_keys.groupBy("set_id").agg(F.count("*").alias("shared"), *words)

    def _signatures_are_close(self) -> Column:
        xor_words = (
            col(f"a.bits_{i}").bitwiseXOR(col(f"b.bits_{i}"))
            for i in range(_SIGNATURE_WORDS)
        )
        twice_overlap = (
            col("a.shared") + col("b.shared") - sum(map(bit_count, xor_words))
        )
        return self._reaches_threshold(
            twice_overlap, 2 * (col("a.size") + col("b.size")) - twice_overlap
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps and return the candidate pairs whose similarity reaches the threshold."""
        candidates = self._stage(candidates)
        left, right = (
            prefilter_by_keys(
                self._segments.toDF(f"{side}_id", "fragment", f"{side}_places"),
                candidates,
                f"{side}_id",
            )
            for side in ("left", "right")
        )
        overlaps = (
            left.join(lookup(candidates), "left_id")
            .join(right, ["right_id", "fragment"])
            .groupBy("left_id", "right_id", "sizes")
            .agg(
                F.sum(F.size(array_intersect("left_places", "right_places"))).alias(
                    "overlap"
                )
            )
        )
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        similar_pairs = overlaps.filter(self._reaches_threshold(overlap, union))
        return similar_pairs.select(
            "left_id", "right_id", (overlap / union).alias("similarity")
        )
