"""Remove every long byte string that occurs more than once in a corpus, using sparse suffix arrays.

A *window* is the ``min_bytes``-byte substring at a given position. Equal windows have equal anchors
(see ``minimizers``), so only suffixes at anchors need sorting, and only among equal anchors:

1. Count anchors by fingerprint. If an anchor occurs once, its windows are unique.
2. For the other anchors, shuffle the *piece* of text their windows cover to the anchor's partition.
   Pieces are deduplicated, and those of a skewed anchor are split again using longer anchors.
3. Each partition sorts its pieces' suffixes starting at the anchor, and their reversed prefixes ending
   at it. A window is repeated if another piece matches it far enough in both directions.

Hashes only select what is compared, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtoll.llm.batches import (
    BatchColumns,
    map_batches,
    to_byte_buffer,
    slice_batches,
    rebatch_by_key,
)
from roadtoll.llm.expressions import document_key, concat_bytes, let, or_empty
from roadtoll.llm.minimizers import iter_anchored_runs
from roadtoll.llm.storage import store
from roadtoll.llm.suffix_sort import sort_suffixes
from roadtoll.operators.joins import broadcast_if_bounded, skew_safe_join
from roadtoll.operators.lineage import measure

MAX_PIECES_PER_ANCHOR = 2048

_DOCUMENT_KEY = ["owner", "version"]
_LOCATION_SCHEMA = "owner bigint, version bigint, start int, stop int"


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int, with_bytes: bool
) -> Iterator[BatchColumns]:
    """Split the window ranges ``starts`` to ``stops`` into anchored runs. ``origin`` is the document offset of ``data``."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["data"])
        owner, version, origin = (
            batch[name].to_numpy() for name in [*_DOCUMENT_KEY, "origin"]
        )
        range_to_row = np.repeat(
            np.arange(len(batch)), batch["starts"].value_lengths().to_numpy()
        )
        starts, stops = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("starts", "stops")
        )
        for runs in iter_anchored_runs(
            data, offsets[range_to_row] + starts, stops - starts, window, anchor
        ):
            row_idx = range_to_row[runs.source]
            start = origin[row_idx] + runs.start - offsets[row_idx]
            columns = [
                runs.fingerprint,
                owner[row_idx],
                version[row_idx],
                start,
                start + runs.windows,
            ]
            if with_bytes:
                ends = runs.start + runs.windows + window - 1
                pieces = [
                    data[begin:end].tobytes()
                    for begin, end in zip(runs.start.tolist(), ends.tolist())
                ]
                columns += [runs.anchor_offset, pieces, batch["copies"].take(row_idx)]
            yield columns


def _count_duplicate_runs(
    runs: DataFrame, keys: list[str], count_expr: Column
) -> DataFrame:
    """Count runs per key. The location columns are only meaningful for groups with a single run."""
    location_aggs = [
        F.min(name).alias(name) for name in [*_DOCUMENT_KEY, "start", "stop"]
    ]
    return runs.groupBy(keys).agg(count_expr.alias("copies"), *location_aggs)


def _find_unique_anchors(ranges: DataFrame, window: int, anchor: int) -> DataFrame:
    split_runs = partial(
        _split_into_runs, window=window, anchor=anchor, with_bytes=False
    )
    runs = map_batches(ranges, split_runs, f"fingerprint bigint, {_LOCATION_SCHEMA}")
    return _count_duplicate_runs(runs, ["fingerprint"], F.count("*")).filter(
        "copies = 1"
    )


def _pieces(
    ranges: DataFrame, window: int, anchor: int, max_pieces: int
) -> Iterator[DataFrame]:
    """Yield the distinct pieces of the ranges, with at most ``max_pieces`` per anchor.

    All pieces of a skewed anchor are split again in the same way, so equal windows stay together. The
    recursion ends at the latest when the anchor spans the whole window, as equal anchors are then one piece.
    """
    split_runs = partial(
        _split_into_runs, window=window, anchor=anchor, with_bytes=True
    )
    runs = map_batches(
        ranges,
        split_runs,
        f"fingerprint bigint, {_LOCATION_SCHEMA}, anchor_offset int, data binary, copies bigint",
    )
    pieces = store(
        _count_duplicate_runs(
            runs, ["fingerprint", "anchor_offset", "data"], F.sum("copies")
        )
    )
    skewed_anchors = measure(
        pieces.groupBy("fingerprint").count().filter(F.col("count") > max_pieces)
    )
    if not skewed_anchors.rows or anchor == window:
        yield pieces
        return
    lookup = broadcast_if_bounded(skewed_anchors.frame, skewed_anchors)
    yield skew_safe_join(pieces, lookup, ["fingerprint"], "left_anti")
    skewed_ranges = skew_safe_join(
        pieces, lookup, ["fingerprint"], "left_semi"
    ).selectExpr(
        *_DOCUMENT_KEY,
        "data",
        "copies",
        "start AS origin",
        "array(0) AS starts",
        f"array(length(data) - {window - 1}) AS stops",
    )
    yield from _pieces(
        skewed_ranges, window, window - (window - anchor) // 5, max_pieces
    )


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[BatchColumns]:
    for pieces in rebatch_by_key(slice_batches(batches, "data"), "fingerprint"):
        data, offsets = to_byte_buffer(pieces["data"])
        prefix_lengths = pieces["anchor_offset"].to_numpy().astype(np.int64)
        anchors = offsets[:-1] + prefix_lengths
        suffix_lengths = offsets[1:] - anchors
        group_sizes = np.unique(pieces["fingerprint"].to_numpy(), return_counts=True)[1]
        forward = sort_suffixes(data, anchors, suffix_lengths, group_sizes)
        backward = sort_suffixes(
            data[::-1], len(data) - anchors, prefix_lengths, group_sizes
        )

        is_single_copy = pieces["copies"].to_numpy() == 1
        is_unique = np.zeros(len(data) + 1, np.int8)
        for lookback in range(prefix_lengths.max() + 1):
            covering_pieces = np.flatnonzero(
                (prefix_lengths >= lookback) & (suffix_lengths >= window - lookback)
            )
            window_keys = (
                backward.classes(lookback) << 32 | forward.classes(window - lookback)
            )[covering_pieces]
            _, first_idx, counts = np.unique(
                window_keys, return_index=True, return_counts=True
            )
            unmatched_pieces = covering_pieces[first_idx[counts == 1]]
            is_unique[
                anchors[unmatched_pieces[is_single_copy[unmatched_pieces]]] - lookback
            ] = 1

        starts, stops = (
            np.flatnonzero(np.diff(is_unique, prepend=np.int8(0))).reshape(-1, 2).T
        )
        piece_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = pieces["start"].to_numpy()[piece_idx] - offsets[piece_idx]
        yield [
            pieces["owner"].take(piece_idx),
            pieces["version"].take(piece_idx),
            starts + shift,
            stops + shift,
        ]


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges into sorted arrays, merging adjacent ones. Ranges must not overlap."""
    starts = F.collect_list("start")
    stops = F.collect_list("stop")
    return ranges.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    )


def _attach_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    empty_array = F.array().cast("array<int>")
    joined = skew_safe_join(texts, ranges, _DOCUMENT_KEY)
    return joined.withColumns(
        {name: F.coalesce(name, empty_array) for name in ("starts", "stops")}
    )


def _gaps(starts: Column, stops: Column, length: Column) -> tuple[Column, Column]:
    """Return the starts and stops of the complement of sorted, non-adjacent ranges within ``0..length``."""
    gap_starts = F.array_prepend(stops, 0)
    gap_stops = F.array_append(starts, length)
    return F.array_except(gap_starts, gap_stops), F.array_except(gap_stops, gap_starts)


def _span_struct(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _strip_repeated_bytes(data: Column, window: int) -> Column:
    """Keep a byte only if every window covering it is in the unique ranges given by ``starts`` and ``stops``."""
    size = F.length(data)

    def to_byte_span(start: Column, stop: Column) -> Column:
        first_byte = F.when(start == 0, 0).otherwise(start + window - 1)
        return _span_struct(
            first_byte, F.when(stop == size - window + 1, size).otherwise(stop)
        )

    def build_result(kept_spans: Column) -> Column:
        parts = F.transform(
            kept_spans,
            lambda span: F.substr(data, span.start + 1, span.stop - span.start),
        )
        return F.struct(
            F.zip_with(
                *_gaps(kept_spans.start, kept_spans.stop, size), _span_struct
            ).alias("removed_spans"),
            concat_bytes(parts).alias("kept_bytes"),
        )

    kept_spans = F.filter(
        F.zip_with("starts", "stops", to_byte_span), lambda span: span.start < span.stop
    )
    return let(
        F.when(size < window, F.array(_span_struct(F.lit(0), size))).otherwise(
            kept_spans
        ),
        build_result,
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed_spans`` and ``kept_bytes`` for every row of ``docs``.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs
    at another position, in the same document or any other. All occurrences are removed, including the
    first. Spans are the maximal removed ranges, as zero-based ``(start, stop)``, and may begin or end
    inside a character. ``max_pieces`` limits the size of each sort group and doesn't affect the result.

    Null text is treated as empty, and short text is unchanged. IDs are only passed through, so a
    duplicate row counts as a copy like any other. Other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    window, anchor = min_bytes, max(1, min_bytes // 4)
    texts = docs.select(
        "doc_id", *document_key(), or_empty("text").cast("binary").alias("data")
    )
    n_windows = F.length("data") - window + 1
    eligible_texts = texts.filter(n_windows > 0).selectExpr(
        *_DOCUMENT_KEY, "data", "0 AS origin", "1L AS copies"
    )

    full_ranges = eligible_texts.withColumns(
        {"starts": F.array(F.lit(0)), "stops": F.array(n_windows)}
    )
    unique_anchor_ranges = store(
        _merge_adjacent_ranges(_find_unique_anchors(full_ranges, window, anchor))
    )

    starts, stops = _gaps(F.col("starts"), F.col("stops"), n_windows)
    candidate_ranges = _attach_ranges(eligible_texts, unique_anchor_ranges).withColumns(
        {"starts": starts, "stops": stops}
    )
    pieces = reduce(
        DataFrame.unionByName,
        _pieces(
            candidate_ranges.filter("size(starts) > 0"), window, anchor, max_pieces
        ),
    )
    by_anchor = pieces.repartition("fingerprint").sortWithinPartitions("fingerprint")
    unique_windows = map_batches(
        by_anchor, partial(_find_unique_windows, window=window), _LOCATION_SCHEMA
    )
    unique_ranges = store(
        _merge_adjacent_ranges(
            unique_windows.union(
                unique_anchor_ranges.select(
                    *_DOCUMENT_KEY, F.inline(F.arrays_zip("starts", "stops"))
                )
            )
        )
    )

    result = F.transform(
        F.array("data"), lambda data: _strip_repeated_bytes(data, window)
    )
    n_bytes = F.length("data").cast("bigint").alias("n_bytes")
    return _attach_ranges(texts, unique_ranges).select(
        "doc_id", n_bytes, F.inline(result)
    )
