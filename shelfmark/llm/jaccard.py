"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Given the document-by-shingle incidence matrix A, A·Aᵀ holds the overlap of every pair. Rows are partitioned into
blocks of bounded size, and a task multiplies one pair of blocks (a tile) at a time. Set-size bounds prune rows and
tiles that cannot contain a link (a similar pair). With threshold t, a set of n shingles must share at least t·n:

1. A row with more than n - t·n shingles unique to it cannot have a link, and is dropped from the matrix.
2. A shingle found in only one document contributes to no overlap, so its column is dropped. Same-size sets that are
   then equal are deduplicated into one row, so any number of copies, or of pages that differ only by a serial
   number, adds no multiplication cost.
3. Prefix filtering: in ascending frequency order, the first shingle that two linked sets share starts a suffix of at
   least t·n shingles in both. A row is assigned only to tiles where it shares a prefix shingle with the other
   block (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Boilerplate is frequent, so it sorts last.

A tile emits one record per linked row, with its link count and one row it is connected to. Tasks never emit the
full list of pairs. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import lengths_to_offsets
from shelfmark.llm.batches import map_batches, encode_utf8
from shelfmark.llm.overlaps import (
    are_similar,
    label_connected_components,
    compute_overlap_counts,
)
from shelfmark.llm.shingles import CountedSets, map_counted_sets
from shelfmark.llm.verdicts import filter_documents, text_hash
from shelfmark.operators.combining import join_lookup, union_all
from shelfmark.operators.graphs import connected_components
from shelfmark.operators.skew import join_skewed
from shelfmark.sources.workspace import eager_shuffle_cleanup, restage, stage

BLOCK_ROWS = 1_000
SHINGLES_PER_ROW = 400
TILES_PER_BATCH = 200

_SETS_SCHEMA = """doc_id long, text_hash long, n_shingles long, shared long, digest binary, shingles array<long>,
    prefix array<long>"""


def jaccard_join(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`, with no false negatives.

    Returns one row per document: `doc_id`; `n_shingles`; `component_id`, the smallest id in its connected component;
    `n_links`, the number of other rows it is linked to; `kept`, true for that smallest id; and `text_hash`.

    The full text is tokenized on ASCII whitespace, with A to Z lower-cased. A text with fewer words than a shingle
    forms a single shingle, and a null or blank text has no links. Rows with a duplicate or null id are each
    matched on their own text. Null ids sort last.

    A block holds about `block_rows` sets, fewer if they are large, which bounds task memory. Counting the links among
    g similar texts that differ in their shared shingles takes (g / block_rows)² / 2 tiles. If `count_links` is false,
    tiles whose rows are already connected are skipped, leaving about g / block_rows, and `n_links` is omitted.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < exact_threshold <= 1 or words_per_shingle < 1:
        raise ValueError(
            "it takes a threshold above 0 and up to 1, and shingles of at least one word"
        )
    with eager_shuffle_cleanup(docs.sparkSession):
        sets = stage(_build_candidate_sets(docs, words_per_shingle, exact_threshold))
        matrix = stage(_deduplicate_sets(sets, exact_threshold))
        prefixes = stage(
            _build_prefix_index(
                sets.filter("digest IS NOT NULL").join(matrix, "row", "left_semi")
            )
        )
        entries = restage(
            _assign_blocks(prefixes, _find_anchors(prefixes), block_rows), prefixes
        )
        rows = (
            sets.filter("digest IS NOT NULL")
            .select("row", "shingles")
            .join(matrix, "row")
        )
        if count_links:
            matches = stage(
                _multiply(
                    _assign_tiles(entries, entries, exact_threshold),
                    rows,
                    exact_threshold,
                )
            )
        else:
            matches = _multiply_until_connected(
                entries, rows, exact_threshold, block_rows
            )
        match_summary = restage(
            _summarize_matches(matrix, matches), matrix, entries, matches
        )
        report = restage(
            _build_document_report(sets, match_summary), sets, match_summary
        )
    return report if count_links else report.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, with its columns unchanged."""
    return filter_documents(
        docs, jaccard_join(docs, words_per_shingle, threshold, count_links=False)
    )


def _representative_sort_key() -> Column:
    """Build the sort key whose minimum within a component identifies the document to keep."""
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")


def _build_candidate_sets(
    docs: DataFrame, words_per_shingle: int, threshold: Fraction
) -> DataFrame:
    """Compute each document's `row` id, `n_shingles`, and number of shingles `shared` with any other document.

    Candidates for a link also get the shared `shingles`, their `prefix`, and a `digest` of the shingles and set size.
    """

    def build_columns(batch: pa.Table, sets: CountedSets) -> list:
        offsets = lengths_to_offsets(sets.sizes)
        shared_counts = np.diff(lengths_to_offsets(sets.commonness > 0)[offsets])
        min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
        digests, shingles, prefixes = ([None] * len(batch) for _ in range(3))
        for row in np.flatnonzero((shared_counts >= min_overlap) & (shared_counts > 0)):
            row_slice = slice(offsets[row], offsets[row + 1])
            is_shared = sets.commonness[row_slice] > 0
            rarest_first = np.argsort(
                sets.commonness[row_slice][is_shared], kind="stable"
            )
            shingles[row] = sets.shingles[row_slice][is_shared].view(np.int64)
            prefixes[row] = shingles[row][
                rarest_first[: shared_counts[row] - min_overlap[row] + 1]
            ]
            digests[row] = hashlib.sha256(
                np.append(shingles[row], sets.sizes[row])
            ).digest()
        return [
            batch["doc_id"],
            batch["text_hash"],
            sets.sizes,
            shared_counts,
            digests,
            shingles,
            prefixes,
        ]

    texts = docs.select(
        F.col("doc_id").cast("long"), text_hash(), encode_utf8().alias("text")
    )
    sets = map_counted_sets(texts, words_per_shingle, build_columns, _SETS_SCHEMA)
    return sets.withColumn("row", F.monotonically_increasing_id())


def _deduplicate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one matrix `row` per digest, with its `size`, number of `copies` and minimum sort key (`claim`).

    Copies of a row overlap only in its shared shingles. `copies_link` is true if that overlap meets the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    copies_link = (
        F.col("shared") * (numerator + denominator)
        >= F.col("n_shingles") * 2 * numerator
    )
    by_digest = sets.filter("digest IS NOT NULL").groupBy(
        "digest", F.col("n_shingles").alias("size"), copies_link.alias("copies_link")
    )
    return by_digest.agg(
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
        F.min(_representative_sort_key()).alias("claim"),
    )


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Explode prefixes into index entries. `reach` is the maximum size of an overlap that starts at that shingle."""
    entries = sets.select(
        "row", "n_shingles", "shared", F.posexplode("prefix").alias("place", "shingle")
    )
    return entries.selectExpr(
        "row", "n_shingles AS size", "shingle", "shared - place AS reach"
    )


def _find_anchors(prefixes: DataFrame) -> DataFrame:
    """Return each `row` with a shared prefix shingle, its `size`, and the smallest row sharing one as its `anchor`."""
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("row").alias("anchor"), F.count("*").alias("rows")
    )
    candidates = join_skewed(
        prefixes, shingle_stats.filter("rows > 1").drop("rows"), "shingle", "inner"
    )
    return candidates.groupBy("row", "size").agg(F.min("anchor").alias("anchor"))


def _assign_blocks(
    prefixes: DataFrame, anchors: DataFrame, block_rows: int
) -> DataFrame:
    """Return anchored rows' entries with their `anchor`, a salt (`part`), and a `block` id hashed from both.

    Any assignment is correct, but co-locating rows that share a prefix shingle reduces the number of tiles.
    """
    weight = F.least(F.ceil(F.col("size") / SHINGLES_PER_ROW), F.lit(block_rows))
    block_counts = anchors.groupBy("anchor").agg(
        F.ceil(F.sum(weight) / block_rows).alias("parts")
    )
    salted = join_lookup(anchors, block_counts, "anchor").withColumn(
        "part", F.pmod(F.xxhash64("row"), "parts")
    )
    blocks = salted.select(
        "row", "anchor", "part", F.xxhash64("anchor", "part").alias("block")
    )
    return prefixes.select("row", "size", "shingle", "reach").join(blocks, "row")


def _multiply_until_connected(
    entries: DataFrame, rows: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Compute enough of the product to determine the connected components, in two passes. The result is staged.

    The first pass compares all rows with each anchor's first block, which connects nearly every large group. Any
    missing link then has an outlier endpoint: a row in a different component from most rows with the same prefix
    shingle. The second pass covers these outliers.
    """

    def multiply_subset(subset: DataFrame, others: DataFrame) -> DataFrame:
        members = _assign_tiles(subset.unionByName(others), subset, threshold).union(
            _assign_tiles(subset, others, threshold)
        )
        return _multiply(members, rows, threshold)

    remaining = entries.filter("part > 0")
    matches = stage(multiply_subset(entries.filter("part = 0"), remaining))
    if remaining.isEmpty():
        return matches
    labelled = stage(_with_components(remaining, matches))
    component_counts = labelled.groupBy("shingle", "component").count()
    dominant_components = component_counts.groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("usual")
    )
    outlier_entries = join_skewed(labelled, dominant_components, "shingle").filter(
        "component != usual"
    )
    # Negative anchors put the outliers in separate blocks.
    outliers = restage(
        outlier_entries.selectExpr("row", "size", "-1 - anchor AS anchor").distinct(),
        labelled,
    )
    outlier_matches = multiply_subset(
        _assign_blocks(remaining, outliers, block_rows),
        remaining.join(outliers, "row", "left_anti"),
    )
    return restage(matches.union(outlier_matches), matches, outliers)


def _assign_tiles(
    entries: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each `row` to the tiles, keyed by `low` and `high` block id, where it may link to one of `candidates`."""
    block_stats = candidates.groupBy("shingle", F.col("block").alias("partner")).agg(
        F.count("*").alias("rows"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    max_overlap, (numerator, denominator) = (
        F.least("reach", "most_reach"),
        threshold.as_integer_ratio(),
    )
    return (
        join_skewed(entries, block_stats, "shingle", "inner")
        .filter("partner != block OR rows > 1")
        .filter(max_overlap * denominator >= F.col("size") * numerator)
        .filter(
            max_overlap * (numerator + denominator)
            >= (F.col("size") + F.col("least_size")) * numerator
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .selectExpr("low", "high", "block > partner AS is_right", "row")
        .distinct()
    )


class _TileMember(NamedTuple):
    low: int
    high: int
    is_right: bool
    row: int
    copies: int
    size: int
    shingles: np.ndarray


def _multiply(members: DataFrame, rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, per tile and linked `row`, its number of linked documents (`links`) and a row it is `connected` to."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for *scalars, sets in (batch.columns for batch in batches):
            values = sets.values.to_numpy()
            shingles = (
                values[start:end] for start, end in pairwise(sets.offsets.to_pylist())
            )
            yield from map(
                _TileMember, *(column.to_pylist() for column in scalars), shingles
            )

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        tiles = groupby(iter_members(batches), lambda member: (member.low, member.high))
        results = (_find_links_in_tile(list(tile), threshold) for _, tile in tiles)
        while chunk := list(islice(results, TILES_PER_BATCH)):
            yield [np.concatenate(column) for column in zip(*chunk)]

    by_tile = (
        members.join(rows, "row")
        .select(*_TileMember._fields)
        .repartition("low", "high")
    )
    sorted_members = by_tile.sortWithinPartitions("low", "high", "is_right", "row")
    return map_batches(
        sorted_members, multiply_tiles, "row long, connected long, links long"
    )


def _find_links_in_tile(
    members: list[_TileMember], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's linked rows, their component labels and link counts. `members` must list the left block first."""
    left = [member.shingles for member in members if not member.is_right]
    right = [member.shingles for member in members if member.is_right]
    rows, copies, sizes = np.array(
        [(member.row, member.copies, member.size) for member in members]
    ).T
    a = b = np.zeros(0, np.int64)
    if members[0].low == members[0].high:
        a, b = np.nonzero(
            np.triu(
                are_similar(
                    compute_overlap_counts(left, left), sizes, sizes, threshold
                ),
                1,
            )
        )
    elif left and right:
        a, b = np.nonzero(
            are_similar(
                compute_overlap_counts(left, right),
                *np.split(sizes, [len(left)]),
                threshold,
            )
        )
        b = b + len(left)
    link_counts = (
        np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    ).astype(np.int64)
    return (
        rows[link_counts > 0],
        rows[label_connected_components(len(rows), a, b)][link_counts > 0],
        link_counts[link_counts > 0],
    )


def _with_components(rows: DataFrame, matches: DataFrame) -> DataFrame:
    components = connected_components(
        matches.select(F.col("row").alias("a"), F.col("connected").alias("b"))
    )
    joined = rows.join(components.withColumnRenamed("node", "row"), "row", "left")
    return joined.withColumn("component", F.coalesce("component", "row"))


def _summarize_matches(matrix: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each linked `digest` with its per-document `n_links` and its component's representative (`keeper`)."""
    rows = _with_components(matrix, matches)
    representatives = rows.groupBy("component").agg(F.min("claim").alias("keeper"))
    linked = rows.join(
        matches.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.when(
        F.col("copies_link"), F.col("copies") - 1
    ).otherwise(0)
    linked = linked.withColumn("n_links", n_links).filter("n_links > 0")
    return join_lookup(linked, representatives, "component").select(
        "digest", "n_links", "keeper"
    )


def _build_document_report(sets: DataFrame, match_summary: DataFrame) -> DataFrame:
    docs = sets.select("doc_id", "text_hash", "n_shingles", "digest")
    representative = F.coalesce("keeper", _representative_sort_key())
    candidates = join_skewed(docs.filter("digest IS NOT NULL"), match_summary, "digest")
    return union_all([candidates, docs.filter("digest IS NULL")]).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (representative == _representative_sort_key()).alias("kept"),
        "text_hash",
    )
