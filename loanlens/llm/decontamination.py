"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Items and documents are converted to templates (see :mod:`loanlens.llm.templates`), and their
token windows are joined by hash. The hits for one item at one offset form an alignment. It is
accepted only if its slots are substituted consistently: equal values in the item must map to
equal values in the document, and distinct values to distinct values.

A benchmark within the size threshold is sent to the tasks as an in-memory index, so documents
are matched without a shuffle. A larger one stays distributed as a table of windows, which is
joined to the document windows. Both strategies return the same matches.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.columns import column, temp_column_name, sanitize_text, expand_struct
from loanlens.llm.ragged import (
    to_list_array,
    iter_chunk_slices,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    make_text_udf,
)
from loanlens.llm.scratch import ScratchSpace, ScratchTable
from loanlens.llm.templates import TokenKind, Templates

BLOCK_BYTES = 4 * 2**20

# Size in 64-bit words of the Bloom filter that drops most non-matching windows before the join.
_BLOOM_FILTER_WORDS = 2**21

_WINDOWS_SCHEMA = (
    "key bigint, owner bigint, n_tokens bigint, place bigint, "
    "kinds array<tinyint>, tokens array<bigint>"
)
_ID_BYTES = 8
_NO_MATCH = (False, 0.0, 0, None, 0)
_MATCH_TYPE = pa.struct(
    [
        ("contaminated", pa.bool_()),
        ("coverage", pa.float64()),
        ("matched_tokens", pa.int64()),
        ("item_id", pa.int64()),
        ("changed_slots", pa.int64()),
    ]
)
_MATCH_DDL = (
    "struct<contaminated: boolean, coverage: double, matched_tokens: bigint, "
    "item_id: bigint, changed_slots: bigint>"
)

# Windows of a single width: (width, start positions in the flattened token array, hashes).
_SelectedWindows = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover at least ``min_tokens`` tokens or a ``min_coverage`` fraction
    of the item. Items shorter than ``window`` are treated as a single window. Items with fewer
    than ``shortest_item`` tokens are too short to identify and are ignored.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.85
    shortest_item: int = 4


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and details of the best-matching item to each document.

    The details are ``item_id``, ``matched_tokens``, ``coverage`` (the fraction of the item's tokens
    that matched) and ``changed_slots`` (0 for a literal copy). Case, whitespace and punctuation are
    ignored. Ties between items go to the largest id.

    Texts are searched in full. Unmatched texts, including null or empty ones, get a null
    ``item_id`` and zero metrics. Rows are evaluated independently, so duplicate rows and null ids
    need no special handling. Benchmark items are deduplicated, and items with null ids still match.
    An empty benchmark flags nothing, and empty input returns an empty result. Existing columns
    with the output names are overwritten.

    ``block_bytes`` is the maximum benchmark size to index in memory.
    """
    scratch = ScratchSpace(docs.sparkSession, "benchmark")
    text = sanitize_text(text_col)
    items = benchmark.select(
        column(item_id_col).cast("bigint").alias("item_id"),
        sanitize_text(item_text_col).alias("text"),
    )
    items = scratch.store(
        "items", items.distinct(), size=F.sum(F.octet_length("text") + _ID_BYTES)
    )
    if (items.figures["size"] or 0) <= block_bytes:
        index = ItemIndex(items.df.toArrow(), rule)
        scratch.drop(items)
        return expand_struct(docs, make_text_udf(index.search, _MATCH_DDL)(text))

    key_col = temp_column_name()
    match_col = temp_column_name()
    best_matches = _find_matches_by_join(
        scratch, docs.select(text.alias("text")), items.df, rule, key_col, match_col
    )
    scratch.drop(items)
    joined_df = best_matches.join_to(
        docs.withColumn(key_col, F.xxhash64(text)), [key_col], "left"
    )
    no_match = F.struct(*map(F.lit, _NO_MATCH)).cast(_MATCH_DDL)
    return expand_struct(joined_df, F.coalesce(match_col, no_match)).drop(
        key_col, match_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination`, leaving all columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    return (
        flag_contamination(nested_df, benchmark, rule)
        .where("NOT contaminated")
        .select("row.*")
    )


def _find_matches_by_join(
    scratch: ScratchSpace,
    texts: DataFrame,
    items: DataFrame,
    rule: MatchRule,
    key_col: str,
    match_col: str,
) -> ScratchTable:
    """Return each matched text's best match in ``match_col``, keyed by text hash in ``key_col``."""
    items = items.withColumn("owner", F.xxhash64("item_id", "text"))
    item_ids = scratch.store("names", items.drop("text"))
    widths = F.collect_set(F.size("tokens"))
    item_windows = scratch.store(
        "item-windows",
        _extract_windows(items, _select_item_windows, rule),
        widths=widths,
    )
    texts = texts.select(F.xxhash64("text").alias("owner"), "text")
    candidates_df = _extract_windows(
        texts,
        _select_candidate_windows,
        list(item_windows.figures["widths"]),
        _build_bloom_filter(item_windows.df),
    )
    candidates_df = candidates_df.selectExpr(
        "key", "owner AS doc", "place AS position", "tokens AS new"
    )
    doc_windows = scratch.store("windows", candidates_df.distinct())

    @F.udf("struct<covered: array<bigint>, changed: array<bigint>>")
    def evaluate_hits(hits):
        positions = np.concatenate(
            [hit.place + np.arange(len(hit.new)) for hit in hits]
        )
        positions, first_indices = np.unique(positions, return_index=True)
        columns = (
            np.concatenate(parts)[first_indices] for parts in list(zip(*hits))[1:]
        )
        return _evaluate_alignment(positions, *columns, rule)

    def count_distinct_positions(field: str) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.collect_list(f"places.{field}")))
        ).alias(field)

    covered = F.col("covered")
    coverage = F.col("covered") / F.col("n_tokens")
    is_contaminated = (covered >= rule.min_tokens) | (coverage >= rule.min_coverage)
    match_struct = F.struct(
        is_contaminated, coverage, covered, "item_id", "changed"
    ).cast(_MATCH_DDL)
    matches = (
        item_windows.join_to(doc_windows.df, ["key"])
        .groupBy("doc", "owner", "n_tokens", F.expr("position - place"))
        .agg(F.collect_list(F.struct("place", "kinds", "tokens", "new")).alias("hits"))
        .withColumn("places", evaluate_hits("hits"))
        .groupBy("doc", "owner", "n_tokens")
        .agg(count_distinct_positions("covered"), count_distinct_positions("changed"))
        .where(covered > 0)
    )
    matches = scratch.store("matches", matches)
    matches_by_doc = item_ids.join_to(matches.df, ["owner"]).groupBy(
        F.col("doc").alias(key_col)
    )
    best_matches = scratch.store(
        "findings", matches_by_doc.agg(F.max(match_struct).alias(match_col))
    )
    scratch.drop(item_ids, item_windows, doc_windows, matches)
    return best_matches


def _extract_windows(
    texts: DataFrame,
    selector: Callable[..., Iterator[_SelectedWindows]],
    *selector_args,
) -> DataFrame:
    """Return one row per window that ``selector`` selects from each ``owner``'s ``text``."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            templates = Templates.of(chunk["text"].cast(pa.string()))
            for width, positions, keys in selector(templates, *selector_args):
                row_indices = (
                    np.searchsorted(templates.offsets, positions, side="right") - 1
                )
                widths = np.full(len(positions), width)
                codes = templates.codes[concat_ranges(positions, widths)]
                offsets = lengths_to_offsets(widths)
                yield pa.record_batch(
                    {
                        "key": keys.view(np.int64),
                        "owner": chunk["owner"].take(row_indices),
                        "n_tokens": np.diff(templates.offsets)[row_indices],
                        "place": positions - templates.offsets[row_indices],
                        "kinds": to_list_array(templates.kinds[codes], offsets),
                        "tokens": to_list_array(
                            templates.values[codes].view(np.int64), offsets
                        ),
                    }
                )

    return texts.mapInArrow(extract_partition, _WINDOWS_SCHEMA)


def _select_item_windows(
    items: Templates, rule: MatchRule
) -> Iterator[_SelectedWindows]:
    """For each width, yield all literal windows, then template windows with at least 50% words."""
    offsets = items.offsets
    item_indices = offsets_to_row_indices(items.offsets)
    widths = np.minimum(np.diff(offsets), rule.window)[item_indices]
    in_bounds = np.arange(len(widths)) + widths <= offsets[item_indices + 1]
    word_cumsum = lengths_to_offsets(items.kinds[items.codes] == TokenKind.WORD)
    for width in np.unique(widths[widths >= rule.shortest_item]).tolist():
        positions = np.flatnonzero(in_bounds & (widths == width))
        template_positions = positions[
            2 * (word_cumsum[positions + width] - word_cumsum[positions]) >= width
        ]
        yield width, positions, hash_windows(items.literal(), width)[positions]
        yield width, template_positions, hash_windows(items.canonical(), width)[
            template_positions
        ]


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a fixed-size Bloom filter that sets one bit per window key."""
    word_index = F.expr(f"(key >>> 6) % {_BLOOM_FILTER_WORDS} AS word")
    words = (
        windows_df.groupBy(word_index)
        .agg(F.expr("bit_or(1L << int(key & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _select_candidate_windows(
    docs: Templates, widths: list[int], sieve: np.ndarray
) -> Iterator[_SelectedWindows]:
    """Yield the document windows that pass the Bloom filter ``sieve`` and may match an item."""
    doc_ends = docs.offsets[offsets_to_row_indices(docs.offsets) + 1]
    for tokens in (docs.literal(), docs.canonical()):
        for width in widths:
            keys = hash_windows(tokens, width)
            positions = np.flatnonzero(
                sieve[(keys >> 6) % len(sieve)] >> (keys & 63) & 1
            )
            positions = positions[positions + width <= doc_ends[positions]]
            yield width, positions, keys[positions]


class _Postings:
    """Inverted index from a window hash to its positions in the benchmark."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray):
        order = np.argsort(keys)
        self._places = positions[order]
        self._offsets = run_offsets(keys[order])
        self._keys = pd.Index(keys[order][self._offsets[:-1]])

    def probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (position in ``keys``, benchmark position) pairs with matching hashes."""
        entries = self._keys.get_indexer(keys)
        positions = np.flatnonzero(entries >= 0)
        starts = self._offsets[entries[positions]]
        lengths = self._offsets[entries[positions] + 1] - starts
        return (
            np.repeat(positions, lengths),
            self._places[concat_ranges(starts, lengths)],
        )


class ItemIndex:
    """In-memory index of a benchmark's token windows.

    Windows are indexed in both template and literal form. At least half of a template window's
    tokens must be words, since runs of placeholders would match any table. All literal windows are
    indexed, which also catches copies where a change of case prevents name detection.
    """

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._items = Templates.of(items["text"].cast(pa.string()).combine_chunks())
        self._item_of = offsets_to_row_indices(self._items.offsets)
        self._postings: dict[int, list[_Postings]] = defaultdict(list)
        for width, positions, keys in _select_item_windows(self._items, rule):
            self._postings[width].append(_Postings(keys, positions))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match for each text."""
        docs = Templates.of(texts)
        covered: dict[tuple[int, int], set[int]] = defaultdict(set)
        changed: dict[tuple[int, int], set[int]] = defaultdict(set)
        for doc, item, shift, positions in self._alignments(docs):
            item_codes = self._items.codes[positions]
            doc_codes = docs.codes[positions + shift]
            kinds = self._items.kinds[item_codes]
            item_values = self._items.values[item_codes]
            doc_values = docs.values[doc_codes]
            covered_positions, changed_positions = _evaluate_alignment(
                positions, kinds, item_values, doc_values, self._rule
            )
            covered[doc, item].update(covered_positions)
            changed[doc, item].update(changed_positions)

        best_matches = [_NO_MATCH] * len(texts)
        for (doc, item), positions in covered.items():
            coverage = len(positions) / int(
                self._items.offsets[item + 1] - self._items.offsets[item]
            )
            is_contaminated = (
                len(positions) >= self._rule.min_tokens
                or coverage >= self._rule.min_coverage
            )
            candidate = (
                is_contaminated,
                coverage,
                len(positions),
                self._ids[item],
                len(changed[doc, item]),
            )
            if positions:
                best_matches[doc] = max(
                    best_matches[doc], candidate, key=_nulls_first_sort_key
                )
        return pa.array(best_matches, _MATCH_TYPE)

    def _alignments(
        self, docs: Templates
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Join windows by hash and yield matched item positions per (document, item, offset)."""
        hits = [np.empty((5, 0), np.int64)]
        token_views = (docs.literal(), docs.canonical())
        for width, tables in self._postings.items():
            for tokens, postings in zip(token_views, tables, strict=True):
                doc_positions, item_positions = postings.probe(
                    hash_windows(tokens, width)
                )
                doc = np.searchsorted(docs.offsets, doc_positions, side="right") - 1
                hit_fields = (
                    doc,
                    self._item_of[item_positions],
                    doc_positions - item_positions,
                    item_positions,
                    item_positions + width,
                )
                hits.append(
                    np.stack(hit_fields)[
                        :, doc_positions + width <= docs.offsets[doc + 1]
                    ]
                )
        hits = np.concatenate(hits, axis=1)
        hits = hits[:, np.lexsort(hits[:3])]
        group_ids = np.cumsum(np.diff(hits[:3], prepend=-1).any(axis=0))
        for group_start, group_end in pairwise(run_offsets(group_ids)):
            starts, ends = hits[3:, group_start:group_end]
            yield *hits[:3, group_start].tolist(), np.unique(
                concat_ranges(starts, ends - starts)
            )


def _evaluate_alignment(
    positions: np.ndarray,
    kinds: np.ndarray,
    item_values: np.ndarray,
    doc_values: np.ndarray,
    rule: MatchRule,
) -> tuple[list[int], list[int]]:
    """Return an alignment's covered positions and the subset whose values were changed."""
    if slot_consistency(kinds, item_values, doc_values) >= rule.min_consistency:
        return positions.tolist(), positions[item_values != doc_values].tolist()
    return (
        _filter_long_runs(positions[item_values == doc_values], rule.window).tolist(),
        [],
    )


def slot_consistency(
    kinds: np.ndarray, item_values: np.ndarray, doc_values: np.ndarray
) -> float:
    """Return the fraction of slots that fit a one-to-one value mapping, or 1 if there are no slots.

    Pronouns are excluded because they do not map one-to-one in English.
    """
    is_slot = (kinds != TokenKind.WORD) & (kinds != TokenKind.PRONOUN)
    mapped_sources = set()
    mapped_targets = set()
    n_consistent = 0
    for (source, target), n in Counter(
        zip(item_values[is_slot].tolist(), doc_values[is_slot].tolist())
    ).most_common():
        if source not in mapped_sources and target not in mapped_targets:
            mapped_sources.add(source)
            mapped_targets.add(target)
            n_consistent += n
    return n_consistent / is_slot.sum() if is_slot.any() else 1.0


def _filter_long_runs(positions: np.ndarray, min_length: int) -> np.ndarray:
    """Keep the positions that belong to a consecutive run of at least ``min_length``."""
    run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
    return positions[np.repeat(run_lengths >= min_length, run_lengths)]


def _nulls_first_sort_key(finding: tuple) -> list:
    """Return a sort key that follows Spark's struct ordering, with nulls first."""
    return [(value is not None, value) for value in finding]
