"""Group the candidate source excerpts of a passage to avoid comparing against each individually.

* A *class* is a set of sources with the same query shingles in the same layout. Its first member
  is its representative.
* A *family* is a set of sources whose shared query shingles have the same relative offsets, as in
  near-duplicates with substituted words. Its *outline* is the union of its members, and is an upper
  bound on what any of them can match.
* A *circle* is a shingle's posting list: the set of sources that contain it. Shingles from the same
  line have the same circle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size

from fleetledger.llm.arrays import salt_hashes, mix64, parent_indices, run_starts
from fleetledger.llm.batches import Columns, flatten_lists, list_array, map_batches
from fleetledger.llm.excerpts import (
    EXCERPT_KEYS,
    Shingles,
    flag_conflicting_rows,
    shingles_with_totals,
    count_shingles,
)
from fleetledger.llm.tallies import (
    PACKED_COUNTS_SCHEMA,
    map_lots,
    pack_counts,
    totals_by_lot,
)
from fleetledger.operators.joins import (
    anti_join,
    broadcast_if_small,
    join_on,
    semi_join,
)
from fleetledger.operators.ranking import rank_by_range
from fleetledger.operators.rows import count_by, fingerprint, keep_first
from fleetledger.workspace import stage, temporary_stage

SOURCE_KEYS = ("source_id", "source_start")
_SOURCE_PROFILE_SCHEMA = (
    "source_id long, source_start int, mixed boolean, layout long, family long, "
    "telling array<long>, shingle array<long>, own_offset array<int>"
)
_OFFSET_VOTE_SCHEMA = (
    "family long, shingle long, own_offset int, "
    "voters array<struct<source_id: long, source_start: int>>"
)
# Roles are aggregated with min, so a shingle is ``_TELLING`` if any query uses it as a probe.
_TELLING, _PLAIN = 0, 1


def _count_shingle_roles(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    for batch in batches:
        keys = batch["shingle"].to_numpy().view(np.uint64)
        roles = batch["role"].to_numpy()
        yield pack_counts(buckets, key=keys, count=1, least=roles)


def _hash_layouts(shingles: Shingles, offsets: np.ndarray, too_far: int) -> np.ndarray:
    """Hash each source's ordered shingles together with the gaps between them."""
    gaps = np.minimum(np.diff(shingles.place, prepend=0), too_far)
    gaps[offsets[:-1]] = too_far
    ordinals = np.arange(len(gaps)) - offsets[parent_indices(offsets)]
    hashes = mix64(
        salt_hashes(
            ordinals, mix64(salt_hashes(gaps, shingles.shingle.view(np.uint64)))
        )
    )
    return np.add.reduceat(hashes, offsets[:-1]).view(np.int64)


def _find_anchor_shingles(shingles: Shingles, offsets: np.ndarray) -> np.ndarray:
    """Return the index of each source's most queried shingle, breaking ties by highest hash."""
    source_idx = parent_indices(offsets)
    starts = offsets[:-1]
    top_idx = np.flatnonzero(
        shingles.count == np.maximum.reduceat(shingles.count, starts)[source_idx]
    )
    max_hashes = np.maximum.reduceat(
        shingles.shingle[top_idx], top_idx.searchsorted(starts)
    )
    return top_idx[shingles.shingle[top_idx] == max_hashes[source_idx[top_idx]]]


def _profile_sources(
    lot: pa.RecordBatch, roles: np.ndarray, too_far: int
) -> Iterator[Columns]:
    shingles = shingles_with_totals(lot, roles)
    shingles = shingles.take(
        np.isin(shingles.row, shingles.row[shingles.least == _TELLING])
    )
    layouts = _hash_layouts(shingles, shingles.offsets(), too_far)

    keys = salt_hashes(shingles.row, shingles.shingle.view(np.uint64))
    order = np.argsort(keys)
    shingles = shingles.take(
        np.sort(np.minimum.reduceat(order, run_starts(keys[order])))
    )
    offsets = shingles.offsets()
    probe_idx = np.flatnonzero(shingles.least == _TELLING)
    anchors = shingles.take(_find_anchor_shingles(shingles, offsets))
    yield (
        *lot.select(EXCERPT_KEYS).take(anchors.row).columns,
        flag_conflicting_rows(lot)[anchors.row],
        layouts,
        anchors.shingle,
        list_array(shingles.shingle[probe_idx], probe_idx.searchsorted(offsets)),
        list_array(shingles.shingle, offsets),
        list_array(
            (shingles.place - anchors.place[parent_indices(offsets)]).astype(np.int32),
            offsets,
        ),
    )


def select_class_representatives(
    excerpts: DataFrame, query_shingles: DataFrame, too_far: int, buckets: int
) -> DataFrame:
    """Return the first source of each class, with the distinct ``query_shingles`` it contains.

    ``shingle`` lists all of them, and ``telling`` those used as probes. ``family`` is the most
    queried one, the anchor, and ``own_offset`` is each shingle's first position relative to it.
    Gaps of ``too_far`` or more are treated as equal within a class.
    """
    roles = query_shingles.selectExpr(
        "shingle", f"if(telling, {_TELLING}, {_PLAIN}) AS role"
    )
    query_counts = map_batches(
        roles, partial(_count_shingle_roles, buckets=buckets), PACKED_COUNTS_SCHEMA
    )
    source_counts = count_shingles(
        excerpts, buckets, lambda ids: {"count": 0, "least": _PLAIN}
    )
    with temporary_stage(
        totals_by_lot(query_counts.union(source_counts), min_count=1)
    ) as totals:
        sources = map_lots(
            excerpts,
            totals,
            partial(_profile_sources, too_far=too_far),
            _SOURCE_PROFILE_SCHEMA,
        )
        return stage(keep_first(sources, ["layout"], SOURCE_KEYS).drop("layout"))


def _emit_offset_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit one row per family, shingle and offset in each batch, listing the sources that have it.

    Near-duplicates agree on almost all offsets, so this pre-aggregation saves many rows.
    """
    for batch in batches:
        shingles, bounds = flatten_lists(batch["shingle"])
        source_idx = parent_indices(bounds)
        votes = (
            batch["family"].to_numpy()[source_idx],
            shingles,
            flatten_lists(batch["own_offset"])[0],
        )
        order = np.lexsort(votes)
        starts = run_starts(*(column[order] for column in votes))
        voters = batch.select(SOURCE_KEYS).take(source_idx[order]).to_struct_array()
        group_keys = [column[order[starts]] for column in votes]
        yield *group_keys, list_array(voters, np.append(starts, len(order)))


def find_families(sources: DataFrame, min_members: int) -> tuple[DataFrame, DataFrame]:
    """Return the source-to-``family`` assignments, and each outline's shingles with their ``offset``.

    A family needs at least ``min_members`` sources with the same anchor (most queried) shingle,
    from which offsets are measured. A source is excluded if any of its shingles first occurs at an
    offset other than the family's most frequent one.
    """
    large_families = count_by(sources, ["family"], "members").filter(
        col("members") >= min_members
    )
    members = semi_join(sources, stage(large_families), ["family"])
    votes = stage(map_batches(members, _emit_offset_votes, _OFFSET_VOTE_SCHEMA))
    # The most frequent offset, with ties going to the lowest. ``mode`` would keep a map per group.
    modal_offset = expr(
        "min_by(own_offset, own_offset - shiftleft(votes, 32)) AS offset"
    )
    num_votes = F.sum(size("voters")).alias("votes")
    vote_counts = votes.groupBy("family", "shingle", "own_offset").agg(num_votes)
    outlines = stage(
        vote_counts.groupBy("family", "shingle").agg(
            modal_offset, count("*").alias("choices")
        )
    )
    conflicts = broadcast_if_small(outlines.filter("choices > 1"), 256)
    conflicting_votes = join_on(votes, conflicts, ["family", "shingle"], "inner")
    outliers = conflicting_votes.filter("own_offset != offset").selectExpr(
        "inline(voters)"
    )
    families = anti_join(members.select(*SOURCE_KEYS, "family"), outliers, SOURCE_KEYS)
    return stage(families), outlines.drop("choices")


def rank_sources_by_shingle(sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each probe shingle's ``circle`` and ``members`` count, and each circle's ranked sources."""
    exploded = sources.selectExpr(*SOURCE_KEYS, "explode(telling) AS shingle")
    circles = stage(
        exploded.groupBy("shingle").agg(
            fingerprint(*SOURCE_KEYS).alias("circle"), count("*").alias("members")
        )
    )
    representatives = circles.groupBy("circle").agg(F.min("shingle").alias("shingle"))
    postings = stage(
        join_on(exploded, representatives, ["shingle"], "inner").drop("shingle")
    )
    return circles, stage(
        rank_by_range(postings, ["circle"], SOURCE_KEYS, "rank", start=0)
    )
