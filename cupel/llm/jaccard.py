"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With all
sets sorted by ascending shingle frequency, two similar sets must share a shingle within a short
prefix of each. Documents are joined on prefix shingles only; length, positional and suffix filters
prune pairs inside the join, and each remaining candidate is verified once on its full sets.

Identical texts are deduplicated before the join. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.execution import (
    Materializer,
    scratch,
    use_small_batches,
    checkpoint_to_parquet,
)
from cupel.llm.documents import get_texts_by_id
from cupel.llm.shingles import BLOCK_BYTES, SIGNATURE_WORDS, build_ordered_sets
from cupel.operators.components import connected_components
from cupel.operators.joins import id_join, lookup_join

# A shingle is hot when more than this many documents outside its largest component contain it.
HOT_SHINGLE_THRESHOLD = 8
# Pivot rounds continue while each round leaves at most this fraction of the hot shingles' pairs.
PROGRESS_RATIO = 0.7


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Two documents match when their sets of ``shingle_words``-word shingles have a similarity of at
    least ``threshold``. A task processes ``block_bytes`` of text at a time, and compares a document
    with at most about ``salt_postings`` others per shingle; neither limit affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    salt_postings: int = 512


def find_similarity_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Pairs that are already connected are skipped. Where many documents share a prefix shingle, they
    are first compared with one pivot, which connects a cluster of near duplicates in linear time.
    All pairs that are still in different components are then joined, so the result is exact.

    Texts are compared in full, with A to Z lower-cased. A text with too few words forms a single
    shingle; one that is null or has no words matches nothing. The threshold is inclusive. Empty
    input returns no rows. For null and duplicate ids see ``deduplicate_by_id``.
    """
    with _prepare_prefix_join(documents, settings) as join:
        roots = join.components().toDF("representative", "root")
        component = F.coalesce("root", "representative").alias("component_id")
        members = id_join(join.members(), roots, "representative")
        return checkpoint_to_parquet(
            members.select("doc_id", "n_shingles", component), "similarity-groups"
        )


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a document-to-representative mapping.

    The pairs have ``left``, ``right``, ``n_common`` and ``n_union``; the mapping has ``doc_id``,
    ``n_shingles`` and ``representative``. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer ``find_similarity_groups`` when only the clusters are needed.
    Both functions handle edge cases the same way.
    """
    with _prepare_prefix_join(documents, settings) as join:
        return checkpoint_to_parquet(join.all_links(), "links"), checkpoint_to_parquet(
            join.members(), "members"
        )


@contextmanager
def _prepare_prefix_join(
    documents: DataFrame, settings: JoinSettings
) -> Iterator[_PrefixJoin]:
    threshold = Fraction(str(settings.threshold)).limit_denominator(1_000_000)
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    spark = documents.sparkSession
    texts = get_texts_by_id(documents)
    with scratch(spark, "jaccard") as materialize, use_small_batches(spark):
        digest = F.unhex(F.sha2("text", 256))
        n_bytes = F.octet_length("text")
        digests = materialize(
            texts.select("doc_id", digest.alias("digest"), n_bytes.alias("n_bytes"))
        )
        representatives = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        members = materialize(
            lookup_join(digests, representatives, ["digest"]).select(
                "doc_id", "representative"
            )
        )
        sets = build_ordered_sets(
            texts,
            members.where("doc_id != representative"),
            digests.agg(F.sum("n_bytes")).first()[0] or 0,
            settings.shingle_words,
            threshold,
            settings.block_bytes,
        )
        yield _PrefixJoin(
            members, materialize(sets), threshold, settings.salt_postings, materialize
        )


class _PrefixJoin:
    """A prefix-filtered self-join of the distinct texts' shingle sets that tracks verified pairs."""

    def __init__(
        self,
        members: DataFrame,
        sets: DataFrame,
        threshold: Fraction,
        postings_per_salt: int,
        materialize: Materializer,
    ) -> None:
        self._members = members
        self._sets = sets
        self._threshold = threshold
        self._per_salt = postings_per_salt
        self._store = materialize
        columns = (
            F.col("id").alias(name) for name in ("left", "right", "n_common", "n_union")
        )
        self._verified = sets.sparkSession.range(0).select(*columns)

    def members(self) -> DataFrame:
        """Return each document's shingle count and representative (itself if it has no shingles)."""
        sizes = self._sets.select(F.col("doc_id").alias("representative"), "n_shingles")
        id_if_empty = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        return id_join(self._members, sizes, "representative").select(
            "doc_id",
            "n_shingles",
            F.coalesce(id_if_empty, "representative").alias("representative"),
        )

    def all_links(self) -> DataFrame:
        """Verify all candidate pairs and return those that meet the threshold."""
        postings = self._postings()
        self._verify(
            self._open_pairs(
                postings, self._store(_find_cross_component_shingles(postings))
            )
        )
        return self._links()

    def components(self) -> DataFrame:
        """Map each non-root representative to its root, the smallest id in its component."""
        postings = self._postings()
        prev_n_pairs = math.inf
        for attempt in count():
            shingles = self._store(_find_cross_component_shingles(postings))
            hot_shingles = shingles.where(F.col("n_outside") > HOT_SHINGLE_THRESHOLD)
            n_pairs = hot_shingles.agg(
                F.sum(F.col("n_outside") * F.col("n").cast("double"))
            ).first()[0]
            if not n_pairs or n_pairs > PROGRESS_RATIO * prev_n_pairs:
                break
            self._verify(self._pivot_pairs(postings, hot_shingles, attempt))
            postings = self._postings(self._roots())
            prev_n_pairs = n_pairs
        self._verify(self._open_pairs(postings, shingles))
        return self._roots()

    def _links(self) -> DataFrame:
        numerator, denominator = self._threshold.as_integer_ratio()
        return self._verified.where(
            F.col("n_common") * denominator >= F.col("n_union") * numerator
        )

    def _roots(self) -> DataFrame:
        return connected_components(self._links(), "left", "right")

    def _postings(self, roots: DataFrame | None = None) -> DataFrame:
        """Return one row per shared shingle in each prefix, with its document's ``component``."""
        prefix_length = (F.size("signatures") / SIGNATURE_WORDS).cast("int")
        prefixes = self._sets.where(prefix_length > 0).select(
            "doc_id",
            "n_shingles",
            "signatures",
            (F.col("n_shingles") - F.size("shared")).alias("n_own"),
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )
        component = F.col("doc_id")
        if roots is not None:
            prefixes = prefixes.join(roots.toDF("doc_id", "root"), "doc_id", "left")
            component = F.coalesce("root", "doc_id")
        signature_columns = (
            F.get("signatures", F.col("at") * SIGNATURE_WORDS + word).alias(
                f"suffix_{word}"
            )
            for word in range(SIGNATURE_WORDS)
        )
        return prefixes.select(
            "*", F.posexplode("prefix").alias("at", "shingle")
        ).select(
            "shingle",
            "doc_id",
            component.alias("component"),
            "n_shingles",
            (F.col("n_own") + F.col("at")).alias("position"),
            *signature_columns,
        )

    def _pivot_pairs(
        self, postings: DataFrame, hot_shingles: DataFrame, attempt: int
    ) -> DataFrame:
        """Pair the documents containing each hot shingle with a single pivot document.

        The first pivot is the document with the fewest rarer shingles, most likely the original
        that the others were copied from. Later pivots are chosen pseudo-randomly by hash.
        """
        hot_postings = self._store(id_join(postings, hot_shingles, "shingle", "semi"))
        random_key = F.xxhash64("doc_id", F.lit(attempt))
        sort_key = F.struct(F.lit(0) if attempt else "position", random_key, "doc_id")
        pivots = hot_postings.groupBy("shingle").agg(
            F.min_by(F.struct("*"), sort_key).alias("pivot")
        )
        return self._candidates(
            hot_postings, pivots.select("pivot.*"), ["shingle"], F.lit(True)
        )

    def _open_pairs(self, postings: DataFrame, shingles: DataFrame) -> DataFrame:
        """Pair each shingle's postings outside its largest component with all of its postings.

        Frequent shingles are salted to limit skew; the outside postings are replicated per salt.
        """
        n_salts = F.ceil(F.col("n") / self._per_salt)
        matched = id_join(postings, shingles, "shingle", "inner")
        matched = self._store(
            matched.withColumn("outside", F.col("component") != F.col("largest"))
        )
        salted = matched.withColumn("salt", F.pmod(F.xxhash64("doc_id"), n_salts))
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        replicated = matched.where("outside").withColumn("salt", all_salts)
        is_canonical_pair = ~F.col("b.outside") | (
            F.col("a.doc_id") < F.col("b.doc_id")
        )
        return self._candidates(
            replicated, salted, ["shingle", "salt"], is_canonical_pair
        )

    def _candidates(
        self, a: DataFrame, b: DataFrame, join_keys: list[str], condition: Column
    ) -> DataFrame:
        """Return distinct cross-component pairs that match on ``join_keys`` and pass the filters."""
        key_conditions = [
            F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")) for key in join_keys
        ]
        is_cross_component = F.col("a.component") != F.col("b.component")
        pairs = a.alias("a").join(
            b.alias("b"),
            [*key_conditions, is_cross_component, condition, *self._filters()],
        )
        ordered_ids = F.least("a.doc_id", "b.doc_id"), F.greatest(
            "a.doc_id", "b.doc_id"
        )
        return pairs.select(*ordered_ids).toDF("left", "right").distinct()

    def _filters(self) -> list[Column]:
        """Build the length, positional and suffix filters.

        Each checks a lower bound on the size of a pair's symmetric difference against the
        threshold. Shingles before the join shingle are assumed to differ. That holds at a pair's
        first common shingle, so a similar pair always passes there.
        """
        a_size = F.col("a.n_shingles")
        b_size = F.col("b.n_shingles")
        a_position = F.col("a.position")
        b_position = F.col("b.position")
        length_bound = F.abs(a_size - b_size)
        position_bound = (
            a_position + b_position + F.abs(a_size - a_position - b_size + b_position)
        )
        suffix_bound = a_position + b_position
        for name in (f"suffix_{word}" for word in range(SIGNATURE_WORDS)):
            suffix_bound += F.bit_count(
                F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))
            )
        numerator, denominator = self._threshold.as_integer_ratio()
        limit = (a_size + b_size) * (denominator - numerator)
        return [
            bound * (denominator + numerator) <= limit
            for bound in (length_bound, position_bound, suffix_bound)
        ]

    def _verify(self, candidates: DataFrame) -> None:
        """Record the intersection and union sizes of candidates that are not yet verified."""
        pairs = self._store(
            candidates.join(self._verified, ["left", "right"], "left_anti")
        )
        if pairs.isEmpty():
            return
        sets = self._sets.where(F.size("shared") > 0).select(
            "doc_id", "n_shingles", "shared"
        )
        for side in ("right", "left"):
            pairs = id_join(
                pairs, sets.toDF(side, f"n_{side}", f"{side}_set"), side, "inner"
            )
        n_common = F.size(F.array_intersect("left_set", "right_set")).cast("long")
        n_union = (F.col("n_left") + F.col("n_right") - F.col("n_common")).alias(
            "n_union"
        )
        overlaps = pairs.withColumn("n_common", n_common).select(
            "left", "right", "n_common", n_union
        )
        self._verified = self._verified.unionByName(self._store(overlaps))


def _find_cross_component_shingles(postings: DataFrame) -> DataFrame:
    """Return the shingles that occur in more than one component.

    ``n`` counts a shingle's postings, and ``n_outside`` those outside its ``largest`` component.
    """
    component_counts = postings.groupBy("shingle", "component").count()
    shingles = component_counts.groupBy("shingle").agg(
        F.sum("count").alias("n"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
        F.max_by("component", "count").alias("largest"),
    )
    return shingles.where("n_outside > 0")
