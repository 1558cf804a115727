"""Detect each file's license from its own notice or the nearest license file, in pure Spark SQL.

Notices can appear anywhere in a text. The candidate passages are each line containing a license
keyword, each window of nearby keyword lines, and the concatenation of all keyword paragraphs. That
last passage (the entire text, for a license file) is also compared with the full license texts.
Passages are converted to sparse TF-IDF vectors over unigrams and bigrams and joined to the
templates on the term. Files without a notice then inherit a license by joining their ancestor
directories to the directories that contain a license file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.columns import column, index_range, let, sanitize_text
from loanlens.llm.license_templates import FULL_TEXTS, TEMPLATES
from loanlens.llm.scratch import ScratchSpace, ScratchTable

# Keywords expected in any text that grants or reserves rights, and common license file names.
LICENSE_KEYWORD_PATTERN = "(?i)licen[cs]|copyright|rights reserved|public domain|permi[st]|distribut|warrant|CC[ -]BY"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+)?(\.(txt|md|rst|lesser))?$"
)

# Keyword lookahead windows sized for short, medium and long notices, and the maximum number of
# characters that may follow a keyword on a wrapped line.
_PASSAGE_WINDOW_CHARS = (150, 500, 1500)
_WRAPPED_CHARS = 200


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    full_texts: Sequence[tuple[str, str]] = FULL_TEXTS,
) -> DataFrame:
    """Return the id, path, ``license``, ``cosine``, ``origin`` and ``directory`` of each input row.

    ``templates`` contains (license, notice) pairs and ``full_texts`` contains (license, full text)
    pairs. Term weights are computed separately for each list. ``origin`` is ``notice`` or
    ``license_file`` if the file's own text matches, ``inherited`` if the license comes from the
    nearest enclosing ``directory`` with a recognized license file, and ``none`` otherwise. If
    several passages match, or several license files in one directory, the one with the largest
    weighted term overlap is selected, so a full grant outranks a preceding "All rights reserved".
    Remaining ties are broken by license name, descending.

    Texts are not truncated. A file with null or empty text has no notice but can inherit a license;
    a file with a null path cannot inherit. Duplicate rows get the same result, and ids may be null.
    Other columns are not read, and empty input produces an empty result.
    """
    scratch = ScratchSpace(files.sparkSession, "licenses")
    text = sanitize_text(text_col)
    path_parts = F.filter(
        F.split(column(path_col), "/"), lambda part: ~part.isin("", ".")
    )
    df = files.select(
        column(id_col).alias("id"),
        column(path_col).alias("path"),
        _directory_at_depth(path_parts, F.size(path_parts) - 1).alias("home"),
        F.when(
            text.rlike(LICENSE_KEYWORD_PATTERN),
            _extract_legal_text(column(path_col), text),
        ).alias("legal"),
    )
    df = scratch.store("legal", df.withColumn("wording", F.xxhash64("legal"))).df
    legal_texts = df.filter("legal IS NOT NULL").dropDuplicates(["wording"])
    passages = legal_texts.withColumn("passages", _extract_passages(F.col("legal")))
    matches = _find_best_matches(
        passages, _build_term_index(scratch, templates), min_cosine
    )
    if full_texts:
        full_passages = legal_texts.withColumn("passages", F.array("legal"))
        matches = matches.union(
            _find_best_matches(
                full_passages, _build_term_index(scratch, full_texts), min_cosine
            )
        )
        matches = matches.groupBy("wording").agg(F.max("match").alias("match"))
    df = scratch.store("matches", matches).join_to(
        df.drop("legal"), ["wording"], "left"
    )
    df = df.withColumn("governs", F.col("path").rlike(LICENSE_FILE_PATTERN))

    joined_df = _find_nearest_licenses(scratch, df).join_to(df, ["home"], "left")
    has_direct_match = F.col("match").isNotNull()
    resolved_match = F.coalesce("match", "nearest.match")
    origin = (
        F.when(has_direct_match & F.col("governs"), "license_file")
        .when(has_direct_match, "notice")
        .when(resolved_match.isNotNull(), "inherited")
        .otherwise("none")
    )
    return joined_df.select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        resolved_match["license"].alias("license"),
        resolved_match["cosine"].alias("cosine"),
        origin.alias("origin"),
        F.when(~has_direct_match, F.col("nearest.directory")).alias("directory"),
    )


def _directory_at_depth(path_parts: Column, depth: Column) -> Column:
    return F.array_join(F.slice(path_parts, 1, F.greatest(depth, F.lit(0))), "/")


def _extract_legal_text(path: Column, text: Column) -> Column:
    """Return the full text of a license file, or the keyword paragraphs of any other file."""
    # A line without letters or digits, such as an empty comment line, ends a paragraph.
    paragraphs = F.filter(
        F.split(text, r"\n[^\p{L}\p{N}\n]*+\n"),
        lambda p: p.rlike(LICENSE_KEYWORD_PATTERN),
    )
    return F.when(path.rlike(LICENSE_FILE_PATTERN), text).otherwise(
        F.array_join(paragraphs, "\n")
    )


def _extract_passages(legal_text: Column) -> Column:
    """Return the candidate passages: keyword lines, windows of keyword lines, and the full text.

    Each window spans from a keyword line to the last keyword line within its size limit. Windows
    overlap, so a wrapped notice gets its own window regardless of how much text surrounds it.
    """

    def extract_windows(window_chars: int) -> Column:
        pattern = f"(?s:.{{0,{window_chars}}})(?:{LICENSE_KEYWORD_PATTERN}).{{0,{_WRAPPED_CHARS}}}$"
        return F.regexp_extract_all(
            legal_text,
            F.lit(f"(?md)^(?=.*?(?:{LICENSE_KEYWORD_PATTERN}))(?=({pattern}))."),
            1,
        )

    lines = F.filter(
        F.split(legal_text, "\n"), lambda line: line.rlike(LICENSE_KEYWORD_PATTERN)
    )
    return F.array_distinct(
        F.concat(
            lines, *map(extract_windows, _PASSAGE_WINDOW_CHARS), F.array(legal_text)
        )
    )


def _compute_term_frequencies(passage: Column) -> Column:
    """Return a passage's distinct unigrams and bigrams with their sublinear term frequencies."""

    def build_sorted_terms(words: Column) -> Column:
        bigrams = F.transform(
            index_range(F.size(words) - 1),
            lambda i: F.concat_ws(" ", words[i], words[i + 1]),
        )
        return F.sort_array(F.concat(words, bigrams))

    def count_terms(terms: Column) -> Column:
        def compute_tf(offsets: Column) -> Column:
            return F.transform(
                index_range(F.size(offsets) - 1),
                lambda i: F.struct(
                    terms[offsets[i]].alias("term"),
                    (1 + F.log(offsets[i + 1] - offsets[i])).alias("tf"),
                ),
            )

        indices = index_range(F.size(terms) + 1)
        offsets = F.filter(
            indices, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1))
        )
        return let(offsets, compute_tf)

    words = F.regexp_extract_all(
        F.lower(passage), F.lit(r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"), 0
    )
    return let(let(words, build_sorted_terms), count_terms)


def _build_term_index(
    scratch: ScratchSpace, templates: Sequence[tuple[str, str]]
) -> ScratchTable:
    """Build an inverted index of the templates with each term's ``idf`` and weighted postings."""
    template_structs = (
        F.struct(*map(F.lit, (i, *template))) for i, template in enumerate(templates)
    )
    doc_freq = F.count("*").over(Window.partitionBy("term"))
    term_weights = (
        scratch.spark.range(1)
        .select(F.inline(F.array(*template_structs)))
        .toDF("template", "license", "text")
        .coalesce(1)
        .select(
            "template", "license", F.inline(_compute_term_frequencies(F.col("text")))
        )
        .withColumn("idf", 1 + F.log((1 + len(templates)) / (1 + doc_freq)))
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .withColumn(
            "norm",
            F.sqrt(F.sum(F.pow("weight", 2)).over(Window.partitionBy("template"))),
        )
    )
    postings = F.collect_list(F.struct("template", "license", "weight", "norm"))
    return scratch.store(
        "terms", term_weights.groupBy("term", "idf").agg(postings.alias("postings"))
    )


def _find_best_matches(
    legal_texts: DataFrame, term_index: ScratchTable, min_cosine: float
) -> DataFrame:
    """Match each passage to its closest template and return the best ``match`` per ``wording``.

    Out-of-vocabulary terms get the minimum IDF, so names and dates barely lower a notice's score.
    """
    passages = legal_texts.select(
        "wording", F.posexplode("passages").alias("passage", "text")
    )
    terms = passages.select(
        "wording", "passage", F.inline(_compute_term_frequencies(F.col("text")))
    )
    # Append a null posting to each term so the same aggregation yields the passage's squared norm.
    postings = F.array_append(F.coalesce("postings", F.array()), F.get("postings", -1))
    dot_products = (
        term_index.join_to(terms, ["term"], "left")
        .withColumn("own", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
        .select("wording", "passage", "own", F.inline(postings))
        .groupBy("wording", "passage", "template", "license", "norm")
        .agg(F.sum(F.col("own") * F.coalesce("weight", "own")).alias("product"))
    )
    squared_norm = F.max(F.when(F.col("template").isNull(), F.col("product")))
    passage_norm = F.sqrt(squared_norm.over(Window.partitionBy("wording", "passage")))
    cosine = F.round(F.col("product") / F.col("norm") / passage_norm, 9)
    match = F.struct(F.round("product", 6).alias("evidence"), "cosine", "license")
    return (
        dot_products.withColumn("cosine", cosine)
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("wording", "passage")
        .agg(F.max_by(match, F.struct("cosine", "license")).alias("match"))
        .groupBy("wording")
        .agg(F.max("match").alias("match"))
    )


def _find_nearest_licenses(scratch: ScratchSpace, df: DataFrame) -> ScratchTable:
    """Map each file directory (``home``) to the ``nearest`` licensed directory at or above it."""
    directory_licenses = (
        df.filter("governs AND match IS NOT NULL")
        .groupBy(F.col("home").alias("directory"))
        .agg(F.max("match").alias("match"))
    )
    path_parts = F.array_remove(F.split("home", "/"), "")
    ancestors = (
        df.filter("home IS NOT NULL")
        .select("home")
        .distinct()
        .withColumn("depth", F.explode(index_range(F.size(path_parts) + 1)))
        .withColumn("directory", _directory_at_depth(path_parts, F.col("depth")))
    )
    nearest_licenses = (
        scratch.store("declared", directory_licenses)
        .join_to(ancestors, ["directory"])
        .groupBy("home")
        .agg(F.max_by(F.struct("directory", "match"), "depth").alias("nearest"))
    )
    return scratch.store("nearest", nearest_licenses)
