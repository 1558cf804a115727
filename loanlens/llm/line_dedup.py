"""Remove exact and near-duplicate lines across a corpus, in pure Spark SQL.

Exact duplicates are grouped first. Each distinct line gets a MinHash signature over all its
character shingles. LSH banding generates candidate pairs, which are verified by exact Jaccard
similarity. Only the first occurrence in the corpus is kept from each connected component.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.columns import (
    column,
    document_key,
    index_range,
    let,
    pin,
    temp_column_name,
)
from loanlens.llm.components import with_roots
from loanlens.llm.linking import (
    BITMAP_WORDS,
    find_bucket_members,
    cluster_similar_items,
)
from loanlens.llm.scratch import ScratchSpace, ScratchTable

_WHITESPACE = " \t\r\x0b\x0c"
_UTF32_BYTES = 4

# Lines longer than this use a set lookup instead of a substring search per shingle.
_SEARCHED_BYTES = 20_000

# Build bitmaps in chunks: compiling a single aggregate over all words uses too much JVM memory.
_PART_WORDS = 16


@dataclass(frozen=True)
class LineMinHash:
    """MinHash LSH configuration and operations for near-duplicate line detection.

    The default banding has 99.8% recall for pairs at the threshold, and 99.9997% at similarity 0.9.
    """

    threshold: float = 0.8
    bands: int = 12
    band_rows: int = 4
    shingle_chars: int = 9

    def comparable(self, line: Column) -> Column:
        """Lowercase a line and right-pad it with spaces if it is shorter than one shingle."""
        pad_length = self.shingle_chars - F.length(
            F.lower(F.left(line, F.lit(self.shingle_chars)))
        )
        return F.concat(F.lower(line), F.repeat(F.lit(" "), pad_length))

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Replace the ``item`` of each ``node`` with its LSH band keys, in ``bands``.

        Uses one-permutation MinHash: a single hash assigns a shingle to a bin and ranks it within
        that bin, so each shingle costs one update rather than one per bin. Shingles stream from a
        generator into the aggregate within generated code. Empty bins are densified by copying the
        first non-empty bin in a fixed per-bin probe order. A signature therefore depends only on
        the shingle set, and two lines collide in a bin with probability equal to their Jaccard
        similarity.
        """
        n_bins = self.bands * self.band_rows
        min_hashes = (
            F.expr(f"min(hash) FILTER (WHERE place = {i})") for i in range(n_bins)
        )
        # All bins share the same probe offsets, so non-empty bins are copied about equally often.
        offsets = Random(0).sample(range(1, n_bins), n_bins - 1)

        def densify(value: Column, bin_index: Column) -> Column:
            return F.coalesce(
                value,
                *(F.col("own")[(bin_index + offset) % n_bins] for offset in offsets),
            )

        def hash_bands(signature: Column) -> Column:
            values = [signature[i] for i in range(n_bins)]
            indexed_bands = (
                [F.lit(i), *values[i :: self.bands]] for i in range(self.bands)
            )
            return F.array(*(F.xxhash64(*band) for band in indexed_bands))

        return (
            self._shingle_rows(lines)
            .selectExpr("node", "copies", "xxhash64(shingle) AS hash")
            .selectExpr("*", f"(hash >>> 32) * {n_bins} >> 32 AS place")
            .groupBy("node", "copies")
            .agg(F.array(*min_hashes).alias("minima"))
            .transform(pin, "own", F.col("minima"))
            .select(
                "node",
                "copies",
                let(F.transform("own", densify), hash_bands).alias("bands"),
            )
        )

    def with_outlines(self, lines: DataFrame) -> DataFrame:
        """Add the bitmap sketch column ``outline``, described in :mod:`loanlens.llm.linking`.

        ``item`` becomes a struct of the ``line`` and ``at_least``, a lower bound on its distinct
        shingle count.
        """
        sketches = _build_sketches(self._shingle_rows(lines), "shingle", "bit_or")
        item_expr = "struct(item AS line, n_bits AS at_least) AS item"
        return lines.join(sketches, "node").selectExpr("node", item_expr, "outline")

    def parity_outlines(self, items: DataFrame) -> DataFrame:
        """Build XOR sketches, where shared shingles cancel to give a tight bound at any length.

        These are more expensive because each line's shingles must be deduplicated first.
        """
        distinct_shingles = F.explode(
            F.array_distinct(self.shingles(F.col("item.line")))
        ).alias("shingle")
        return _build_sketches(
            items.select("node", distinct_shingles), "shingle", "bit_xor"
        )

    def shingles(self, text: Column) -> Column:
        """Return the character shingles of every line in a text."""
        return F.regexp_extract_all(
            text, F.lit(rf"(?s)(?=([^\n]{{{self.shingle_chars}}}))."), 1
        )

    def jaccard(self, left: Column, right: Column) -> Column:
        """Compute two items' Jaccard similarity precisely enough to compare it with the threshold.

        Shingles unique to one line occur only in segments unique to that line, so they can be
        counted exactly without shingling the rest. The left line's exact distinct shingle count is
        computed only if its known bounds leave the comparison undecided. The search is skipped for
        pairs that meet the threshold even if none of the candidate shingles are shared.
        """
        width = self.shingle_chars
        shingles = self.shingles

        def extract_segments(item: Column) -> Column:
            word_pattern = "[^ ]{0,15}."
            pattern = F.lit(f"(?s)(?=({word_pattern}.{{0,{width - 1}}})){word_pattern}")
            return F.regexp_extract_all(item["line"], pattern, 1)

        def get_candidate_shingles(segments: Column) -> Column:
            diffs = (
                F.array_except(segments[side], segments[1 - side]) for side in (0, 1)
            )
            return F.array(*(shingles(F.array_join(diff, "\n")) for diff in diffs))

        def count_missing(line: Column, candidates: Column) -> Column:
            def scan_for_missing(text: Column) -> Column:
                return F.filter(
                    candidates, lambda s: ~F.contains(text, s.cast("binary"))
                )

            # Substring search is faster on binary values than on strings.
            is_short = F.octet_length(line) <= _SEARCHED_BYTES
            set_diff = F.array_except(candidates, shingles(line))
            return F.size(
                F.when(is_short, let(line.cast("binary"), scan_for_missing)).otherwise(
                    set_diff
                )
            )

        def score_pair(candidates: Column) -> Column:
            a = candidates[0]
            b = candidates[1]
            size = left["at_least"]
            lower_bound = (size - F.size(a)) / (size + F.size(b))
            diff_counts = F.array(
                count_missing(right["line"], F.array_except(a, b)),
                count_missing(left["line"], F.array_except(b, a)),
            )
            return F.when(lower_bound >= self.threshold, lower_bound).otherwise(
                let(diff_counts, compute_similarity)
            )

        def compute_similarity(diff_counts: Column) -> Column:
            def score_at_size(size: Column) -> Column:
                return (size - diff_counts[0]) / (size + diff_counts[1])

            low = score_at_size(left["at_least"])
            high = score_at_size(F.length(left["line"]) - width + 1)
            exact = let(F.size(F.array_distinct(shingles(left["line"]))), score_at_size)
            return F.when(
                (low >= self.threshold) | (high < self.threshold), low
            ).otherwise(exact)

        return let(
            let(
                F.array(extract_segments(left), extract_segments(right)),
                get_candidate_shingles,
            ),
            score_pair,
        )

    def _shingle_rows(self, lines: DataFrame) -> DataFrame:
        """Explode each ``item`` into ``shingle`` rows, using UTF-32 to slice without scanning."""
        shingle_bytes = _UTF32_BYTES * self.shingle_chars
        starts_expr = (
            f"sequence(1, length(chars) - {shingle_bytes - 1}, {_UTF32_BYTES})"
        )
        return (
            lines.selectExpr("*", "encode(item, 'UTF-32') AS chars")
            .selectExpr("*", f"explode({starts_expr}) AS start")
            .selectExpr("*", f"substring(chars, start, {shingle_bytes}) AS shingle")
        )


def dedup_lines(
    docs: DataFrame,
    minhash: LineMinHash = LineMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text and list their zero-based indices in ``removed_lines``.

    Lines are split on ``\\n`` and compared in full, ignoring case and surrounding whitespace. Lines
    shorter than a shingle only match exact duplicates, and blank lines are always kept. The
    retained occurrence is the first one in the document with the smallest id.

    Every row is returned, and null or empty text is unchanged. Rows with the same id and text are
    treated as one document and get the same result. All other columns are preserved, except that an
    existing ``removed_lines`` is overwritten. Empty input produces an empty result.
    """
    scratch = ScratchSpace(docs.sparkSession, "line-dedup")
    text = column(text_col)
    text_df = docs.select(column(id_col).alias("id"), text.alias("text"))
    lines = (
        pin(text_df, "doc", document_key("id", "text"))
        .select(
            "id", "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter("line != ''")
        .withColumn("node", F.xxhash64("line"))
    )
    normalized_line = minhash.comparable(F.make_valid_utf8(F.first("line"))).alias(
        "item"
    )
    distinct_lines = lines.groupBy("node").agg(
        F.count("*").alias("copies"), normalized_line
    )
    signatures = scratch.store("signatures", minhash.signatures(distinct_lines))
    exact_duplicates = signatures.df.filter("copies > 1").select("node")
    bucket_members, candidates = find_bucket_members(scratch, signatures.df)
    occurrences = _find_candidate_occurrences(
        scratch, lines, candidates.df, exact_duplicates
    )
    items = (
        occurrences.df.filter("line IS NOT NULL").groupBy("node").agg(normalized_line)
    )
    similarity_args = minhash.jaccard, minhash.threshold, minhash.parity_outlines
    components = cluster_similar_items(
        scratch, bucket_members, minhash.with_outlines(items), *similarity_args
    )
    key_col = temp_column_name()
    indices_col = temp_column_name()
    duplicates = _find_duplicate_lines(
        scratch,
        with_roots(occurrences.df.drop("line"), components),
        key_col,
        indices_col,
    )
    scratch.drop(signatures, candidates, occurrences, components)

    joined_df = duplicates.join_to(
        docs.withColumn(key_col, document_key(id_col, text_col)), [key_col], "left"
    )
    deduped_text = F.when(F.isnull(indices_col), text).otherwise(
        _remove_lines(text, F.col(indices_col))
    )
    updates = {
        text_col: deduped_text,
        "removed_lines": F.coalesce(indices_col, F.array()),
    }
    return joined_df.withColumns(updates).drop(key_col, indices_col)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. Check the ends first, since trimming indexes the whole line."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return F.when(needs_trim, F.btrim(line, F.lit(_WHITESPACE))).otherwise(line)


def _build_sketches(shingles: DataFrame, shingle_col: str, bit_agg: str) -> DataFrame:
    """Aggregate shingles per ``node`` with ``bit_agg`` into a bitmap sketch, ``outline``.

    ``n_bits`` is the number of set bits in the sketch.
    """
    word_aggs = (
        f"zeroifnull({bit_agg}(bit) FILTER (WHERE slot = {i}))"
        for i in range(_PART_WORDS)
    )
    chunks = (
        shingles.selectExpr("node", f"hash({shingle_col}) AS hash")
        .selectExpr(
            "node", f"(hash >>> 6) % {len(BITMAP_WORDS)} AS word", "1L << hash AS bit"
        )
        .selectExpr(
            "*", f"word DIV {_PART_WORDS} AS part", f"word % {_PART_WORDS} AS slot"
        )
        .groupBy("node", "part")
        .agg(
            F.count("*").alias("total"), F.array(*map(F.expr, word_aggs)).alias("words")
        )
    )
    ordered_chunks = ", ".join(
        f"coalesce(parts[{i}], array_repeat(0L, {_PART_WORDS}))"
        for i in range(len(BITMAP_WORDS) // _PART_WORDS)
    )
    word_fields = ", ".join(
        f"bitmap[{i}] AS {name}" for i, name in enumerate(BITMAP_WORDS)
    )
    chunks_by_index = F.map_from_entries(F.collect_list(F.struct("part", "words")))
    return (
        chunks.groupBy("node")
        .agg(F.sum("total").alias("total"), chunks_by_index.alias("parts"))
        .transform(pin, "bitmap", F.expr(f"concat({ordered_chunks})"))
        .selectExpr(
            "node",
            f"struct(total, 0 AS private, 1 AS unit, {word_fields}) AS outline",
            "aggregate(bitmap, 0, (n, word) -> n + bit_count(word)) AS n_bits",
        )
    )


def _find_candidate_occurrences(
    scratch: ScratchSpace,
    lines: DataFrame,
    candidates: DataFrame,
    exact_duplicates: DataFrame,
) -> ScratchTable:
    """Return every occurrence of a potential duplicate. Only LSH candidates retain their text."""
    flagged_nodes = candidates.selectExpr("node", "true AS fuzzy").union(
        exact_duplicates.selectExpr("node", "false")
    )
    nodes = scratch.store(
        "contested", flagged_nodes.groupBy("node").agg(F.expr("any(fuzzy) AS fuzzy"))
    )
    matched_lines = nodes.join_to(lines, ["node"]).withColumn(
        "line", F.expr("IF(fuzzy, line, NULL)")
    )
    occurrences = scratch.store("occurrences", matched_lines.drop("fuzzy"))
    scratch.drop(nodes)
    return occurrences


def _find_duplicate_lines(
    scratch: ScratchSpace, occurrences: DataFrame, key_col: str, indices_col: str
) -> ScratchTable:
    """Return, per document, the indices of lines that are not the first in their cluster."""
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc", "number")
    clusters = scratch.store(
        "classes", occurrences.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    duplicates = (
        clusters.join_to(occurrences, ["root"])
        .filter("first.doc != doc OR first.number != number")
        .groupBy(F.col("doc").alias(key_col))
        .agg(F.sort_array(F.collect_set("number")).alias(indices_col))
    )
    duplicates = scratch.store("repeats", duplicates)
    scratch.drop(clusters)
    return duplicates


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), indices)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
