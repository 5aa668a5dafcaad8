"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. A single pass computes a SetSketch and a digest of each document's shingle set. Documents with
   identical sets are linked immediately, and only the lowest id continues to the next step.
2. LSH banding of the sketch registers assigns similar documents to the same bucket.
3. Each document is compared with the leader (lowest id) of each of its buckets. This takes one
   comparison per member and connects a group of near-duplicates of any size.
4. In buckets that still span multiple components, the remaining members are compared pairwise,
   skipping pairs within the largest component. Buckets are never capped, so no link within a
   bucket is lost.

Each comparison first estimates the similarity from the registers. Texts are fetched and the exact
set intersection is computed only for pairs that could reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
    struct,
    substring,
    xxhash64,
)

from fleetledger.llm.arrays import min_component_ids
from fleetledger.llm.batches import (
    Columns,
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
    map_batches,
    map_texts,
    iter_sorted_groups,
    sanitized_text,
)
from fleetledger.llm.set_sketch import REGISTERS, JointEstimate, sketch_sets
from fleetledger.llm.sparse_join import sparse_join
from fleetledger.llm.tiles import FIRST, MEETS_ALL, SECOND, TILE_KEYS, Tile, map_tiles
from fleetledger.llm.words import SHINGLE_WORDS, shingle_sets
from fleetledger.operators.graph import connected_components
from fleetledger.operators.joins import broadcast_if_small, join_on
from fleetledger.operators.rows import count_by, keep_first, union_all
from fleetledger.workspace import stage

SIMILARITY_THRESHOLD_PERCENT = 75
# With 32 bands of 4 registers, the false negative rate at similarity 0.75 is five in a million.
REGISTERS_PER_BAND = 4
BLOCK_DOCUMENTS = 256
# Long documents are weighted as multiple documents to bound the amount of text fetched per tile.
_SHINGLES_PER_DOCUMENT = 2048


def _sketch_documents(block: pa.RecordBatch, width: int) -> Columns:
    shingles, offsets = shingle_sets(block["text"], width)
    digests = [
        blake2b(shingles[a:b], digest_size=16).digest() for a, b in pairwise(offsets)
    ]
    registers = sketch_sets(shingles, offsets).ravel()
    packed_registers = binary_array(registers, np.arange(len(block) + 1) * REGISTERS)
    return block["doc_id"], np.diff(offsets), digests, packed_registers


def _with_leader(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple documents, adding the lowest id as ``leader``."""
    leaders = (
        rows.groupBy(key)
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter("leader != last")
    )
    return join_on(rows, leaders.drop("last"), [key], "inner")


def _assign_lsh_buckets(sketches: DataFrame) -> DataFrame:
    band_bytes = 2 * REGISTERS_PER_BAND
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(REGISTERS // REGISTERS_PER_BAND)
    ]
    banded = sketches.select(
        "id", posexplode(array(band_hashes)).alias("band", "bucket")
    )
    return _with_leader(banded, "bucket")


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one comparison group per leader, containing its bucket members from all bands."""
    return (
        members.select("leader", "id")
        .distinct()
        .selectExpr(
            "leader AS group",
            f"if(id = leader, {FIRST}, {SECOND}) AS side",
            "id",
            "id AS component",
            "0 AS band",
        )
    )


def _group_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build one comparison group per bucket whose non-leader members span multiple components."""
    non_leaders = stage(
        members.filter("id != leader")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "bucket AS group", "id", "coalesce(component, id) AS component", "band"
        )
    )
    unresolved_buckets = (
        count_by(non_leaders, ["group", "component"], "size")
        .groupBy("group")
        .agg(
            expr("max(struct(size, component)).component AS main"),
            count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    return join_on(non_leaders, unresolved_buckets, ["group"], "inner").selectExpr(
        "group",
        f"if(component = main, {SECOND}, {MEETS_ALL}) AS side",
        "id",
        "component",
        "band",
    )


def _generate_candidate_pairs(tile: Tile, threshold: float) -> Iterator[np.ndarray]:
    """Yield candidate row pairs to verify, skipping those already covered by an earlier band."""
    sizes, components = (
        tile.rows[name].to_numpy() for name in ("n_shingles", "component")
    )
    registers = (
        flatten_binary(tile.rows["registers"])[0].view("<u2").reshape(-1, REGISTERS)
    )
    earlier_bands = registers.view(f"<u{2 * REGISTERS_PER_BAND}")[
        :, : tile.rows["band"][0].as_py()
    ]
    for left, right in tile.meetings:
        n_above = (registers[left, None] > registers[right]).sum(axis=2, dtype=np.int16)
        n_below = (registers[left, None] < registers[right]).sum(axis=2, dtype=np.int16)
        mask = JointEstimate(
            n_above, n_below, sizes[left, None], sizes[right]
        ).may_reach(threshold)
        mask &= components[left, None] != components[right]
        mask &= (earlier_bands[left, None] != earlier_bands[right]).all(axis=2)
        pairs = np.argwhere(mask) + (left.start, right.start)
        yield pairs[pairs[:, 0] < pairs[:, 1]]


def _screen_candidates(tiles: Iterator[Tile], threshold: float) -> Iterator[Columns]:
    """Yield the documents in each tile's candidate pairs, with the ids to compare each against."""
    for tile in tiles:
        pairs = np.concatenate(
            [np.zeros((0, 2), int), *_generate_candidate_pairs(tile, threshold)]
        )
        if len(pairs):
            row_idx = np.unique(pairs)
            offsets = np.append(pairs[:, 0].searchsorted(row_idx), len(pairs))
            partners = list_array(tile.rows["id"].take(pairs[:, 1]), offsets)
            yield *tile.rows.select([*TILE_KEYS, "id"]).take(row_idx).columns, partners


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[Columns]:
    """Check each tile's pairs by exact Jaccard similarity and yield a spanning forest of links."""
    for rows in iter_sorted_groups(batches, TILE_KEYS):
        ids = rows["id"].to_numpy()
        shingles, offsets = shingle_sets(rows["text"], width)
        sizes = np.diff(offsets)
        shingle_ids = np.unique(shingles, return_inverse=True)[1]
        partners, partner_offsets = flatten_lists(rows["partners"])
        adjacency = np.zeros((len(ids), len(ids)), bool)
        for row in np.flatnonzero(np.diff(partner_offsets)):
            in_document = np.zeros(len(shingles), bool)
            in_document[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            overlap = np.diff(
                np.flatnonzero(in_document[shingle_ids]).searchsorted(offsets)
            )
            is_similar = 100 * overlap >= percent * np.maximum(
                sizes + sizes[row] - overlap, 1
            )
            partner_idx = ids.searchsorted(
                partners[partner_offsets[row] : partner_offsets[row + 1]]
            )
            adjacency[row, partner_idx] = is_similar[partner_idx]
        component_ids = min_component_ids(ids, *np.nonzero(adjacency))
        yield ids[component_ids != ids], component_ids[component_ids != ids]


def _confirmed_links(
    groups: DataFrame,
    sketches: DataFrame,
    documents: DataFrame,
    width: int,
    percent: int,
    block_documents: int,
) -> DataFrame:
    """Return the links within each group, screened by sketch and verified on the full sets."""
    deduped_sketches = keep_first(sketches, ["id"], ["digest"]).drop("digest")
    candidates = stage(
        map_tiles(
            stage(groups.join(deduped_sketches, "id")),
            partial(_screen_candidates, threshold=percent / 100),
            "group long, low_block int, high_block int, id long, partners array<long>",
            block_documents,
            weight=ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT),
        )
    )
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    with_texts = (
        sparse_join(texts, candidates, "id", 96 + 8 * size("partners"))
        .repartition(*TILE_KEYS)
        .groupBy(*TILE_KEYS, "id", "partners")
        .agg(F.max("text").alias("text"))
        .select(*TILE_KEYS, "id", "partners", sanitized_text())
        .sortWithinPartitions(*TILE_KEYS, "id")
    )
    verify = partial(_verify_candidates, width=width, percent=percent)
    return map_batches(with_texts, verify, "source long, target long")


def group_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    width: int = SHINGLE_WORDS,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by
    its distinct shingles of ``width`` words, or by a single shingle if it has fewer words. Two
    documents are linked if their Jaccard similarity is at least ``percent``; the LSH bands are
    tuned for 70 and above. Each connected component is identified by its lowest id, which is the
    one kept.

    Texts are never truncated. Null or blank text has no shingles and no links. A row with a null
    id also has no links, and is kept with a null component. Rows with the same id are treated as
    one document and share its result. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    sketches = stage(
        map_texts(
            documents.select("doc_id", sanitized_text()),
            partial(_sketch_documents, width=width),
            "id long, n_shingles long, digest binary, registers binary",
        )
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    duplicates = _with_leader(valid_sketches.select("id", "digest"), "digest").filter(
        "id != leader"
    )
    duplicates = stage(duplicates.select("id", "leader"))
    representatives = valid_sketches.join(
        broadcast_if_small(duplicates.select("id")), "id", "anti"
    )
    members = stage(_assign_lsh_buckets(representatives))

    def find_links(groups: DataFrame) -> DataFrame:
        return _confirmed_links(
            groups, valid_sketches, documents, width, percent, block_documents
        )

    leader_links = stage(connected_components(find_links(_group_by_leader(members))))
    links = (
        duplicates,
        leader_links,
        find_links(_group_unresolved_buckets(members, leader_links)),
    )
    components = connected_components(
        union_all(df.toDF("source", "target") for df in links)
    )
    return join_on(
        sketches, components.withColumnRenamed("node", "id"), ["id"]
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as kept, with all their columns."""
    drop_ids = stage(
        group_near_duplicates(documents, percent).filter("NOT kept").select("doc_id")
    )
    nested_docs = documents.select("doc_id", struct("*").alias("document"))
    return sparse_join(nested_docs, drop_ids, "doc_id", 32, "anti").select("document.*")
