"""Candidate pair generation for the Jaccard similarity join on shingle sets.

Similar sets have similar sizes (length filter) and share a prefix shingle (prefix filter). Sets are
therefore blocked into tiles keyed by size band and prefix shingle. Tiles are split into cells of
bounded size, and within a cell bitmap signatures give an upper bound on each pair's overlap. None
of these filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from shiftgauge.errors import validate_integer
from shiftgauge.llm.arrays import lengths_to_offsets
from shiftgauge.llm.shingles import fold, overlap_bounds
from shiftgauge.llm.tables import join_salted, store
from shiftgauge.llm.tasks import Batches, Columns, map_batches
from shiftgauge.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class Similarity:
    """Shingle length (``words``) and inclusive Jaccard similarity threshold (``percent``).

    Each cell compares about ``cell_side`` x ``cell_side`` pairs. This size never affects results.
    """

    words: int = 5
    percent: int = 80
    cell_side: int = 512

    def __post_init__(self) -> None:
        for name in ("words", "percent", "cell_side"):
            validate_integer(name, getattr(self, name), 1)
        if self.percent > 100:
            raise ValueError(f"percent must be at most 100, not {self.percent}")

    def holds(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its overlap and summed set sizes."""
        return 100 * overlap >= self.percent * (size_sums - overlap)


def _size_band(size_expr: str) -> str:
    """Build SQL that buckets a set size into power-of-two bands."""
    return f"length(bin({size_expr}))"


def assign_tiles(prefixes: DataFrame, config: Similarity) -> DataFrame:
    """Assign each ``set_id`` in the materialized prefixes to every ``tile`` where it may match.

    A pair is compared in the size band of the smaller set, which is flagged ``is_host`` there.
    ``reach`` is the largest size a matching set can have if this is the first shingle they share.
    It decreases with the shingle's position in the prefix.

    Near-duplicates share many shingles. To avoid comparing them once per shingle, tiles with the
    same minimum-hash member are merged.
    """
    percent = config.percent
    bands = _size_band(f"(size * {percent} + 99) div 100"), _size_band(
        "least(size, reach)"
    )
    entries = with_columns(
        prefixes, reach=f"remaining * {100 + percent} div {percent} - size"
    )
    entries = with_columns(entries, band=f"explode(sequence({', '.join(bands)}))")
    entries = with_columns(
        entries,
        tile="xxhash64(band, shingle)",
        is_host=f"band = {_size_band('size')} AND reach >= size",
    )
    tile_stats = aggregate(
        entries,
        ["tile"],
        weight="count(*)",
        smallest_host="min(if(is_host, size, NULL))",
        leader="min(xxhash64(band, set_id))",
    )
    shared_tiles = store(
        tile_stats.filter("weight > 1 AND smallest_host IS NOT NULL"), "tiles"
    )
    eligible = join_salted(entries, shared_tiles, "tile", "set_id").filter(
        "reach >= smallest_host"
    )
    return aggregate(eligible, ["leader AS tile", "set_id"], is_host="any(is_host)")


def _compare_within_cells(
    cells: DataFrame, sets: DataFrame, config: Similarity, one_partner: bool
) -> DataFrame:
    """Return the pairs in each cell that differ in ``label`` and pass the bitmap filter.

    A cell compares the members of its tile's chunk ``low`` with those of chunk ``high``.
    """

    def find_cell_pairs(ids, labels, is_low, is_high, sizes, bitmaps) -> np.ndarray:
        rows = np.flatnonzero(is_low)
        columns = np.flatnonzero(is_high)
        max_overlap = overlap_bounds(sizes, fold(bitmaps), rows, columns)
        size_sums = sizes[rows, None] + sizes[columns]
        pair_mask = config.holds(max_overlap, size_sums) & (
            labels[rows, None] != labels[columns]
        )
        if one_partner:
            centrality = (pair_mask * max_overlap / size_sums).sum(axis=0)
            best_column = (pair_mask * centrality).argmax(axis=1, keepdims=True)
            pair_mask &= best_column == np.arange(len(columns))
        row_idx, column_idx = pair_mask.nonzero()
        return np.stack([ids[rows[row_idx]], ids[columns[column_idx]]])

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            fields = list(map(np.asarray, batch["members"].flatten().flatten()))
            offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            buffer, buffer_size = [], 0
            for start, end in pairwise(offsets.tolist()):
                buffer.append(find_cell_pairs(*(field[start:end] for field in fields)))
                buffer_size += buffer[-1].size
                if buffer_size >= 2**20 or end == offsets[-1]:
                    yield np.sort(np.concatenate(buffer, axis=1), axis=0)
                    buffer, buffer_size = [], 0

    member = "struct(set_id, label, chunk = low AS is_low, chunk = high AS is_high, size, bitmap)"
    # Force a sort-merge join: the planner counts each block as one row, so it would underestimate
    # the size of the sets and broadcast them.
    grouped = aggregate(
        cells.join(sets.hint("merge"), "set_id"),
        ["tile", "low", "high"],
        members=f"sort_array(collect_list({member}))",
        has_pairs="min(label) < max(label) AND min(chunk) = low AND max(chunk) = high",
    )
    members = grouped.filter("has_pairs").select("members")
    return map_batches(members, process_batches, "one bigint, other bigint").distinct()


def find_central_pairs(
    assignments: DataFrame, sets: DataFrame, config: Similarity
) -> DataFrame:
    """Pair each set with its most central candidate in each cell.

    This connects a large cluster without enumerating all its pairs. Large tiles are hash-partitioned
    into cells twice, so that each partitioning links the cells of the other.
    """
    side = config.cell_side
    tiles = store(
        aggregate(assignments, ["tile"], weight="count(*)").filter("weight > 1"),
        "tile-sizes",
    )
    replicated = with_columns(
        join_salted(assignments, tiles, "tile", "set_id"),
        deal=f"explode(sequence(0, int(weight > {side})))",
    )
    chunk = f"2 * pmod(xxhash64(tile, deal, set_id), ceil(weight / {side})) + deal"
    cells = with_columns(replicated, label="set_id", chunk=chunk, low=chunk, high=chunk)
    return _compare_within_cells(cells, sets, config, one_partner=True)


def find_candidate_pairs(
    assignments: DataFrame, sets: DataFrame, config: Similarity
) -> DataFrame:
    """Return all candidate pairs, excluding those that already share a ``label``.

    A pair can be skipped if both sets have the tile's most frequent label, or if neither is flagged
    ``is_host``. In large tiles, these two properties form each row's ``kind`` bitmask. Each kind is
    chunked separately, and two chunks form a cell only if their bitmasks are disjoint.
    """
    side = config.cell_side
    label_counts = aggregate(
        assignments, ["tile", "label"], members="count(*)", hosts="count_if(is_host)"
    )
    tile_stats = aggregate(
        with_columns(label_counts, guests="members - hosts"),
        ["tile"],
        weight="sum(members)",
        all_hosts="sum(hosts)",
        all_guests="sum(guests)",
        main="max(struct(members, label, hosts, guests))",
    )
    kind_counts = "array(all_hosts - main.hosts, main.hosts, all_guests - main.guests, main.guests)"
    chunk_counts = tile_stats.filter("main.members < weight").selectExpr(
        "tile",
        "weight",
        "main.label AS main",
        f"if(weight > {side}, transform({kind_counts}, n -> ceil(n / {side})), array(1L)) AS chunks",
    )
    classified = with_columns(
        join_salted(assignments, store(chunk_counts, "open-tiles"), "tile", "set_id"),
        kind=f"if(weight > {side}, int(label = main) + 2 * int(NOT is_host), 0)",
    )
    partner_chunks = (
        "if(n > 0 AND (kind & other) = 0, sequence(other, 4 * n - 1, 4), array())"
    )
    cells = with_columns(
        classified,
        chunk="4 * pmod(xxhash64(set_id), chunks[kind]) + kind",
        partner=f"explode(flatten(transform(chunks, (n, other) -> {partner_chunks})))",
    )
    cells = with_columns(
        cells, low="least(chunk, partner)", high="greatest(chunk, partner)"
    )
    return _compare_within_cells(cells, sets, config, one_partner=False)
