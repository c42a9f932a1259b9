"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Documents with identical shingle sets form an equivalence class, and only classes are compared.
``jaccard_tiles`` generates candidate pairs, which are verified by intersecting the sorted sets. Full
sets are built only for classes in a candidate pair; the rest are shuffled as compact signatures.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size uses its
whole word sequence as a single shingle. Null text or text without words has an empty set and never
matches anything, including its exact duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.llm.arrays import from_binary_array
from shiftgauge.llm.components import connected_components
from shiftgauge.llm.documents import join_annotations
from shiftgauge.llm.jaccard_prefixes import (
    explode_blocks,
    shared_prefixes,
    shingle_blocks,
)
from shiftgauge.llm.jaccard_tiles import (
    Similarity,
    find_central_pairs,
    find_candidate_pairs,
    assign_tiles,
)
from shiftgauge.llm.shingles import overlap, shingle_sets
from shiftgauge.llm.tables import join_salted, store, store_result
from shiftgauge.llm.tasks import Batches, Columns, map_batches, text_chunks
from shiftgauge.operators.frames import aggregate, with_columns

# Aggregate that selects the document key with the smallest id (nulls last, ties broken by hash).
_MIN_DOCUMENT_KEY = "min(struct(document.doc_id IS NULL, document)).document"


class _SimilarityJoin:
    """Materialized intermediate tables shared by the stages of a similarity self-join.

    ``classes`` has one row per distinct non-empty set, with its smallest ``document`` key and its
    row count as ``weight``. ``sets`` holds the signatures and ``seats`` the tile assignments.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity) -> None:
        self.docs, self.similarity = docs, similarity
        blocks = shingle_blocks(docs, similarity.words)
        self.rows = explode_blocks(blocks, "document", "size", "digest")
        self.sets = explode_blocks(blocks, "size", "bitmap").withColumnRenamed(
            "row_id", "set_id"
        )
        classes = aggregate(
            self.rows.filter("size > 0"),
            ["digest"],
            set_id="min(row_id)",
            document=_MIN_DOCUMENT_KEY,
            weight="count(*)",
        )
        self.classes = store(classes, "classes")

        def build_tile_assignments() -> DataFrame:
            prefixes = shared_prefixes(blocks, similarity.percent)
            class_prefixes = prefixes.join(self.classes, "set_id", "left_semi")
            return assign_tiles(store(class_prefixes, "prefixes"), similarity)

        self.seats = store_result(docs.sparkSession, build_tile_assignments, "seats")

    def _full_sets(self, pairs: DataFrame) -> DataFrame:
        """Compute the ``shingles`` of each set in ``pairs``, with its pair count as ``weight``."""
        shingle_size = self.similarity.words

        def build_shingle_sets(batches: Batches) -> Iterator[Columns]:
            for chunk, texts in text_chunks(batches):
                serialized_sets = [
                    shingles.tobytes() for shingles in shingle_sets(texts, shingle_size)
                ]
                yield chunk["set_id"], chunk["weight"], serialized_sets

        set_ids = pairs.selectExpr("explode(array(one, other)) AS set_id")
        pair_counts = aggregate(set_ids, ["set_id"], weight="count(*)")
        representatives = store(
            pair_counts.join(self.classes.select("set_id", "document"), "set_id"),
            "needed",
        )
        texts = join_annotations(self.docs, representatives, "inner").selectExpr(
            "set_id", "weight", "binary(text) AS text"
        )
        schema = "set_id bigint, weight bigint, shingles binary"
        return map_batches(texts.dropDuplicates(["set_id"]), build_shingle_sets, schema)

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized candidate pairs to those that meet the similarity threshold.

        The result includes the intersection size (``shared``) and union size (``united``).
        """
        similarity = self.similarity

        def filter_similar_pairs(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                sides = [
                    from_binary_array(batch[f"{side}_shingles"], "<i8")
                    for side in ("one", "other")
                ]
                shingle_arrays = (
                    np.split(values, offsets[1:-1]) for values, offsets in sides
                )
                overlaps = np.fromiter(map(overlap, *shingle_arrays), np.int64)
                size_sums = sum(np.diff(offsets) for _, offsets in sides)
                columns = (
                    batch["one"].to_numpy(),
                    batch["other"].to_numpy(),
                    overlaps,
                    size_sums - overlaps,
                )
                yield [
                    column[similarity.holds(overlaps, size_sums)] for column in columns
                ]

        full_sets = store(self._full_sets(pairs), "full-sets")
        for side, other_side in (("one", "other"), ("other", "one")):
            side_sets = full_sets.selectExpr(
                f"set_id AS {side}", "weight", f"shingles AS {side}_shingles"
            )
            pairs = join_salted(pairs, side_sets, side, other_side).drop("weight")
        return map_batches(
            pairs,
            filter_similar_pairs,
            "one bigint, other bigint, shared bigint, united bigint",
        )

    def _connect(
        self, pairs: DataFrame, existing_components: DataFrame | None = None
    ) -> DataFrame:
        """Verify the pairs and compute connected components, merging in any existing ones."""

        def build_components() -> DataFrame:
            candidates = store(pairs, "pairs")
            if existing_components is not None and candidates.isEmpty():
                return existing_components
            edges = self.verify(candidates).select("one", "other")
            edges = (
                edges
                if existing_components is None
                else edges.union(existing_components)
            )
            return connected_components(store(edges, "links"))

        return store_result(self.docs.sparkSession, build_components, "components")

    def components(self) -> DataFrame:
        """Return the component ``root`` for each connected set (``node``).

        The first pass compares each set with a few likely matches. The second is exhaustive but
        skips already connected pairs, which covers nearly all pairs in a large component.
        """
        initial_components = self._connect(
            find_central_pairs(self.seats, self.sets, self.similarity)
        )
        assignments = self.seats.join(
            initial_components.selectExpr("node AS set_id", "root"), "set_id", "left"
        )
        labelled_assignments = store(
            with_columns(assignments, label="coalesce(root, set_id)"), "labelled-seats"
        )
        return self._connect(
            find_candidate_pairs(labelled_assignments, self.sets, self.similarity),
            initial_components,
        )

    def grouped_rows(self) -> DataFrame:
        """Return each row with its component's smallest document key (``first``) and size."""
        roots = self.components().selectExpr("node AS set_id", "root")
        classes = with_columns(
            self.classes.join(roots, "set_id", "left"), root="coalesce(root, set_id)"
        )
        component_stats = aggregate(
            classes,
            ["root"],
            first=_MIN_DOCUMENT_KEY,
            members="sum(weight)",
            weight="count(*)",
        )
        class_sizes = classes.selectExpr("root", "digest", "weight AS copies")
        class_components = join_salted(
            class_sizes,
            store(component_stats.filter("members > 1"), "groups"),
            "root",
            "digest",
        )
        class_components = class_components.selectExpr(
            "digest", "first", "members", "copies AS weight"
        )
        rows = join_salted(
            self.rows, store(class_components, "placed"), "digest", "row_id", "left"
        )
        return rows.selectExpr(
            "document",
            "size AS n_shingles",
            "coalesce(first, document) AS first",
            "coalesce(members, 1) AS component_size",
        )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Run the full self-join and return class memberships and all similar class pairs.

    The first DataFrame has each row's ``doc_id`` and ``class_id`` (the smallest id with the same
    set, or null for an empty set). The second has one row per similar class pair: ``class_id``,
    ``other_class_id``, the intersection size (``shared``) and the union size (``united``).
    """
    similarity_join = _SimilarityJoin(docs, similarity)
    classes = similarity_join.classes.selectExpr(
        "digest", "weight", "document.doc_id AS class_id"
    )
    members = join_salted(similarity_join.rows, classes, "digest", "row_id", "left")

    def build_class_edges() -> DataFrame:
        pairs = find_candidate_pairs(
            with_columns(similarity_join.seats, label="set_id"),
            similarity_join.sets,
            similarity,
        )
        edges = similarity_join.verify(store(pairs, "pairs"))
        for side in ("one", "other"):
            class_ids = similarity_join.classes.selectExpr(
                f"set_id AS {side}", f"document.doc_id AS {side}_id"
            )
            edges = edges.join(class_ids, side)
        sorted_ids = "array_sort(array(one_id, other_id))"
        return edges.selectExpr(
            f"{sorted_ids}[0] AS class_id",
            f"{sorted_ids}[1] AS other_class_id",
            "shared",
            "united",
        )

    edges = store_result(docs.sparkSession, build_class_edges, "links")
    return members.select("document.doc_id", "class_id"), edges


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    return store_result(
        docs.sparkSession,
        lambda: _SimilarityJoin(docs, similarity).grouped_rows(),
        "groups",
    )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Groups are the connected components of the similarity graph, and the threshold is inclusive. A
    component's id is its smallest ``doc_id``, or null if all of its ids are null. Rows are matched
    on text alone, so repeated rows count as duplicates and sharing an id does not connect rows.
    """
    return _assign_components(docs, similarity).selectExpr(
        "document.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per component, keeping the smallest id.

    Ties, including identical rows, are broken deterministically. Rows without words are all kept.
    """
    duplicate_rows = _assign_components(docs, similarity).filter("component_size > 1")
    keep_flags = aggregate(
        duplicate_rows, ["document"], stays="any(document = first)", copies="count(*)"
    )
    duplicate_keys = store(
        keep_flags.filter("NOT stays OR copies > 1").drop("copies"), "contested"
    )
    deduplicated = join_annotations(docs, duplicate_keys, "left_anti").select(
        "original"
    )
    if not duplicate_keys.filter("stays").isEmpty():
        tiebreak_window = Window.partitionBy("document").orderBy(
            F.xxhash64(F.to_json("original"))
        )
        tied_rows = join_annotations(docs, duplicate_keys.filter("stays"), "left_semi")
        ranked_rows = tied_rows.withColumn("rank", F.row_number().over(tiebreak_window))
        deduplicated = deduplicated.union(
            ranked_rows.filter("rank = 1").select("original")
        )
    return deduplicated.select("original.*")
