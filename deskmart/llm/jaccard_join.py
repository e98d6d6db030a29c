"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Similar sets have similar sizes, so the texts in each neighbourhood are bucketed into size bands, and
each band is split into tiles of bounded size. A tile is compared with the tiles in the same and
adjacent bands. For each tile pair, signature popcounts give an upper bound on each overlap (Sandes,
Teodoro and Melo, "Bitmap filter", 2020). Sorted shingle arrays are fetched and intersected only for
the remaining candidate pairs. No step introduces false negatives.

Each text is represented by the 64-bit hashes of its distinct `width`-word shingles, with A-Z lowercased.
Two texts match if `100 * intersection >= percent * union`. Matches are the edges of a similarity graph
in which identical texts share a single node.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from deskmart.llm.arrays import to_list_array, sizes_to_offsets, slice_text_batches
from deskmart.llm.corpus import pack_columns, materialize_to_scratch, text_or_empty
from deskmart.llm.neighbourhoods import with_neighbourhoods
from deskmart.llm.shingles import (
    bitmap,
    intersection_size,
    overlap_upper_bounds,
    shingle_sets,
    stack_bitmaps,
)
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.components import connected_components
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
MAX_TILE_TEXTS = 256

# Tiles of long texts hold fewer rows, keeping each tile's shingle arrays to about 16 MB.
_MAX_TILE_SHINGLES = 2**21

_BLOCK_KEYS = ["neighbourhood", "band", "settled"]
_TILE_KEYS = [*_BLOCK_KEYS, "part"]
_SIGNATURE_SCHEMA = "node binary, bits binary, shingles binary"
_CANDIDATE_SCHEMA = (
    "meeting bigint, node binary, label binary, seat bigint, partners array<int>"
)
_EDGE_SCHEMA = pa.schema(
    [
        ("a", pa.binary()),
        ("b", pa.binary()),
        ("n_shared", pa.int64()),
        ("n_union", pa.int64()),
    ]
)


class JaccardJoin:
    """Find near-duplicate texts in `docs`, which must have `doc_id` and `text` columns.

    Null texts and texts without words have an empty shingle set and never match. Duplicate rows and
    duplicate or null ids are allowed: each row is matched on its own text. Empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        tile_texts: int = MAX_TILE_TEXTS,
    ):
        if width < 1 or tile_texts < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width and tile_texts must be positive, and percent between 1 and 100"
            )
        self._docs = docs
        self._percent = percent
        self._tile_texts = tile_texts
        texts = docs.select(*_id_columns(), text_or_empty().alias("text"))
        self._rows = materialize(with_neighbourhoods(texts, width, percent))
        self._members = materialize(self._accompanied())

        member_texts = lookup_join(
            texts,
            materialize(self._members.select("node").distinct()),
            ["node"],
            "semi",
        )
        unique_texts = member_texts.select("node", "text").distinct()
        self._sets = materialize_to_scratch(
            unique_texts.mapInArrow(
                partial(_compute_signatures, width=width), _SIGNATURE_SCHEMA
            )
        )

    def components(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its component)."""
        return self._with_keepers().selectExpr(
            "doc_id", "size AS n_shingles", "keeper.doc_id AS component_id"
        )

    def representatives(self) -> DataFrame:
        """Return the row with the smallest id in each component, with all its columns. Null ids sort last."""
        row_keys = ["doc_id", "node"]
        rows = self._with_keepers().where("size > 0")
        keep_flags = aggregate(
            rows,
            row_keys,
            stays="max(keeper <=> struct(doc_id, node))",
            repeats="count(*)",
        )
        duplicates = materialize(
            keep_flags.where("NOT stays OR repeats > 1").drop("repeats")
        )
        flagged = lookup_join(
            self._docs.select(pack_columns(self._docs), *_id_columns()),
            duplicates,
            row_keys,
            "left",
        )
        deduplicated = flagged.where("stays IS NULL")
        if not duplicates.where("stays").isEmpty():
            deduplicated = deduplicated.union(
                flagged.where("stays").dropDuplicates(row_keys)
            )
        return deduplicated.select("document.*")

    def links(self) -> DataFrame:
        """Return every matching pair of distinct texts as `doc_a`, `doc_b`, `n_shared` and `n_union`.

        Each text is identified by its smallest id, with `doc_a <= doc_b`. The number of pairs is
        quadratic in the size of a near-duplicate cluster; `components` avoids that cost.
        """
        self_labelled = derive(self._members, label="node", settled="false")
        edges = self._meet(self._all_meetings(self_labelled), spanning=False).distinct()
        ids = materialize(
            aggregate(
                self._rows.where("size(neighbourhoods) > 0"),
                ["node"],
                doc_id="min(doc_id)",
            )
        )
        pairs = lookup_join(
            lookup_join(materialize(edges), ids.toDF("a", "id_a"), ["a"]),
            ids.toDF("b", "id_b"),
            ["b"],
        )
        sorted_ids = "array_sort(array(id_a, id_b))"
        return pairs.selectExpr(
            f"{sorted_ids}[0] AS doc_a",
            f"{sorted_ids}[1] AS doc_b",
            "n_shared",
            "n_union",
        )

    def _accompanied(self) -> DataFrame:
        """Return the members of neighbourhoods with more than one distinct node, along with their size band."""
        # Bands are slightly wider than the maximum size ratio of a match, so rounding errors cannot drop a pair.
        band = f"floor(ln(size) / {math.log(100 / self._percent) + 1e-6}D) AS band"
        members = self._rows.selectExpr(
            "explode(neighbourhoods) AS neighbourhood", "node", "size", band
        )
        multi_node = aggregate(
            members, ["neighbourhood"], several="min(node) != max(node)"
        ).where("several")
        return lookup_join(
            members, materialize(multi_node), ["neighbourhood"], "semi"
        ).distinct()

    def _with_keepers(self) -> DataFrame:
        """Add `keeper` to each input row: the id and node of its component's representative (smallest-id) row."""
        labelled = derive(
            lookup_join(self._rows, self._labels(), ["node"], "left"),
            label="coalesce(label, node)",
        )
        first_row = "min(struct(doc_id IS NULL, struct(doc_id, node) AS row)).row"
        representatives = aggregate(
            labelled.where("size > 0"), ["label"], keeper=first_row, members="count(*)"
        )
        joined = lookup_join(
            labelled,
            materialize(representatives.where("members > 1")),
            ["label"],
            "left",
        )
        return derive(joined, keeper="coalesce(keeper, struct(doc_id, node))")

    def _labels(self) -> DataFrame:
        """Return `node` and its component `label`, covering at least every node that has an edge.

        Two passes avoid comparing all tile pairs in a large near-duplicate cluster. The first assigns
        texts to random tiles twice and matches within each tile, which connects most of the cluster.
        The largest component in each neighbourhood is then marked `settled`: the second pass compares
        it with the rest of the neighbourhood, but not with itself.
        """
        oversized = self._with_parts(
            derive(self._members, label="node", settled="false")
        ).where("parts > 1")
        tile_key = "neighbourhood, band, deal, pmod(xxhash64(deal, neighbourhood, node), parts)"
        replicated = derive(oversized, deal="explode(array(1, 2))")
        assignments = derive(
            replicated, meeting=f"xxhash64({tile_key})", is_host="true", is_guest="true"
        )
        initial = connected_components(self._meet(assignments, spanning=True)).toDF(
            "node", "label"
        )

        members = lookup_join(self._members, initial, ["node"], "left")
        component_sizes = aggregate(
            members.where("label IS NOT NULL"),
            ["neighbourhood", "label"],
            texts="count(*)",
        )
        largest = materialize(
            aggregate(
                component_sizes,
                ["neighbourhood"],
                largest="max(struct(texts, label)).label",
            )
        )
        members = derive(
            lookup_join(members, largest, ["neighbourhood"], "left"),
            label="coalesce(label, node)",
        )
        assignments = self._all_meetings(derive(members, settled="label <=> largest"))
        merges = connected_components(self._meet(assignments, spanning=True)).toDF(
            "label", "merged"
        )

        relabelled = lookup_join(initial, merges, ["label"], "left").selectExpr(
            "node", "coalesce(merged, label) AS label"
        )
        return materialize(relabelled.union(merges).distinct())

    def _with_parts(self, members: DataFrame) -> DataFrame:
        """Add `parts`, the number of tiles that each row's band is split into."""
        num_tiles = f"ceil(greatest(count(*) / {self._tile_texts}, sum(size) / {_MAX_TILE_SHINGLES}))"
        oversized = materialize(
            aggregate(members, _BLOCK_KEYS, parts=num_tiles).where("parts > 1")
        )
        return derive(
            lookup_join(members, oversized, _BLOCK_KEYS, "left"),
            parts="coalesce(parts, 1)",
        )

    def _all_meetings(self, members: DataFrame) -> DataFrame:
        """Assign members to tile pairs, keyed by `meeting`, with `host` as the left tile and `guest` as the right.

        Each unsettled tile is paired once with every tile in the same or an adjacent band.
        """
        tiled = materialize(
            derive(self._with_parts(members), part="pmod(xxhash64(node), parts)")
        )
        tiles = aggregate(tiled, _TILE_KEYS, texts="count(*)").withColumn(
            "tile", struct(*_TILE_KEYS)
        )
        left_tiles = tiles.where("NOT settled").selectExpr(
            "neighbourhood",
            "explode(sequence(band - 1, band + 1)) AS band",
            "tile AS host",
        )
        pair_filter = "settled OR host < tile OR (host = tile AND texts > 1)"
        pairs = left_tiles.join(tiles, ["neighbourhood", "band"]).where(pair_filter)
        pair_tiles = pairs.selectExpr(
            "host",
            "tile AS guest",
            "explode(array_distinct(array(host, tile))) AS tile",
        )
        side_flags = "tile = host AS is_host", "tile = guest AS is_guest"
        return tiled.join(
            pair_tiles.selectExpr(
                "tile.*", "xxhash64(host, guest) AS meeting", *side_flags
            ),
            _TILE_KEYS,
        )

    def _meet(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges between labels in each tile pair, or only a spanning forest per pair if `spanning`."""
        percent = self._percent
        assignments = assignments.select(
            "meeting", "node", "label", "size", "is_host", "is_guest"
        )
        bitmaps = assignments.join(self._sets.select("node", "bits"), "node")
        candidates = bitmaps.groupBy("meeting").applyInArrow(
            lambda table: _filter_candidates(table, percent), _CANDIDATE_SCHEMA
        )
        grouped = candidates.join(
            self._sets.select("node", "shingles"), "node"
        ).groupBy("meeting")
        return grouped.applyInArrow(
            lambda table: _verify_candidates(table, percent, spanning),
            from_arrow_schema(_EDGE_SCHEMA),
        )


def _id_columns() -> list[Column]:
    return [
        col("doc_id").cast("long"),
        unhex(sha2(text_or_empty(), 256).substr(1, 32)).alias("node"),
    ]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        sets = np.split(shingles, offsets[1:-1])
        signatures = {
            "bits": [bitmap(hashes) for hashes in sets],
            "shingles": [hashes.tobytes() for hashes in sets],
        }
        yield pa.record_batch({"node": batch["node"]} | signatures)


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    return 100 * overlap >= percent * (size_sum - overlap)


def _encode_labels(table: pa.Table) -> np.ndarray:
    return table["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()


def _filter_candidates(table: pa.Table, percent: int) -> pa.Table:
    """Apply the bitmap filter to one tile pair and return the rows that belong to a candidate pair.

    `seat` is the row's index, and `partners` lists the indices of a left row's candidate matches.
    """
    # Sort so that row indices are deterministic across task retries.
    table = table.sort_by("node")
    sizes, is_left, is_right = (
        table[name].to_numpy() for name in ("size", "is_host", "is_guest")
    )
    bits = stack_bitmaps(table["bits"].to_pylist())
    labels = _encode_labels(table)
    indices = np.arange(len(table))
    is_candidate = np.zeros((len(table), len(table)), bool)
    for left in indices[is_left]:
        already_compared = is_right[left] & is_left & (indices < left)
        right_indices = indices[is_right & ~already_compared & (labels != labels[left])]
        max_overlap = overlap_upper_bounds(
            bits[left], sizes[left], bits[right_indices], sizes[right_indices]
        )
        is_candidate[left, right_indices] = _meets_threshold(
            max_overlap, sizes[left] + sizes[right_indices], percent
        )

    candidates = to_list_array(
        is_candidate.nonzero()[1].astype(np.int32),
        sizes_to_offsets(is_candidate.sum(axis=1)),
    )
    indexed = table.select(["meeting", "node", "label"]).append_column(
        "seat", pa.array(indices)
    )
    return indexed.append_column("partners", candidates).filter(
        is_candidate.any(axis=0) | is_candidate.any(axis=1)
    )


def _verify_candidates(table: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Verify candidate pairs by exact shingle intersection. If `spanning`, skip pairs that are already connected."""
    table = table.sort_by("seat")
    indices = table["seat"].to_numpy()
    labels = table["label"].to_pylist()
    components = _encode_labels(table)
    sets = [
        np.frombuffer(buffer, np.uint64) for buffer in table["shingles"].to_pylist()
    ]
    edges = []
    for left, candidates in enumerate(table["partners"].to_numpy()):
        right_indices = np.searchsorted(indices, candidates)
        for right in right_indices[
            components[right_indices] != components[left]
        ].tolist():
            if components[right] == components[left]:
                continue
            overlap = intersection_size(sets[left], sets[right])
            size_sum = len(sets[left]) + len(sets[right])
            if _meets_threshold(overlap, size_sum, percent):
                a, b = sorted((labels[left], labels[right]))
                edges.append(
                    {"a": a, "b": b, "n_shared": overlap, "n_union": size_sum - overlap}
                )
                if spanning:
                    components[components == components[right]] = components[left]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)
