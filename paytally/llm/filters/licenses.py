"""Detect the license of each file in a set of repositories, using only DataFrame operations.

License files, and license notices in other files, are matched against templates by the cosine
similarity of sparse TF-IDF vectors. A file without its own notice inherits the license of the
nearest ancestor directory that contains a license file.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    from_json,
    greatest,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from paytally.llm.filters.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from paytally.llm.support.tables import SaveFn, scratch
from paytally.operators.joins import join_lookup
from paytally.storage.shared import checkpoint_reliably

# SPDX value for a license that could not be determined.
UNRECOGNISED = "NOASSERTION"

MIN_COSINE = 0.75

# Templates are broadcast, so cap their total size. The full SPDX list is about 4 million characters.
_MAX_TEMPLATE_CHARS = 8_000_000

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*?)?(\.(txt|md|rst|lesser|lib))?$"
    r"(?<!\.(py|js|ts|go|rs|rb|sh|c|h|cpp|java|json|xml|ya?ml))"
)
_LICENSE_KEYWORDS = r"licen[cs]|rights reserved|warrant|redistribut|permission|public domain|cc[ -]by|cc0|gpl"
# A line without letters or digits ends a paragraph, even if it contains comment markers.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
_TERM = r"[\p{L}]++|[0-9]++(?:\.[0-9]++)?"
# Unlike _TERM, this keeps letters and digits together, which the keyword "cc0" requires.
_WORD = r"[\p{L}0-9]++(?:\.[0-9]++)?"
# Length of a sliding word window, in strides. A new window starts at every stride.
_STEPS_PER_RUN = 4


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file, given ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus:

    - ``license``: the license identifier. Multiple license files in one directory are joined with
      `` AND ``. A license file that matches no template yields ``NOASSERTION`` and still overrides
      those in ancestor directories.
    - ``origin``: ``license_file``, ``notice`` or ``inherited``.
    - ``cosine``: the match's cosine similarity; if inherited, the minimum over the directory's
      license files.
    - ``inherited_from``: the directory the license is inherited from, '' for the repository root.

    All four are null if no license applies. The full text is searched for notices: by paragraph, by
    line, and finally in sliding word windows around each license keyword. Matches are ranked by
    coarsest granularity, then highest similarity, then identifier. Null or empty text matches
    nothing. A null path is placed at the root, and a null repository is treated like any other.
    Each input row produces one output row, including duplicates. Empty input produces no rows, and
    other columns are ignored.
    """
    spark = files.sparkSession
    with scratch(spark) as save:
        scanned = save(_with_notices(files))
        notices = (
            scanned.select("notice_id", "notice").dropna().dropDuplicates(["notice_id"])
        )
        vectors, idf = _template_vectors(spark, templates, save)
        passage_matches = save(
            _match_templates(_split_passages(notices), vectors, idf, min_cosine)
        )
        # Skip notices that already matched a license: a window cannot outrank a coarser passage.
        resolved_ids = passage_matches.filter(
            col("best.license") != ALL_RIGHTS_RESERVED
        ).select("notice_id")
        unresolved = join_lookup(notices, resolved_ids, ["notice_id"], "left_anti")
        window_matches = _match_templates(
            _keyword_windows(unresolved, _window_strides(templates)),
            vectors,
            idf,
            min_cosine,
        )
        best_matches = (
            passage_matches.union(window_matches)
            .groupBy("notice_id")
            .agg(F.min("best").alias("best"))
        )
        matches = best_matches.select("notice_id", "best.license", "best.cosine")
        file_matches = save(
            join_lookup(scanned.drop("notice"), save(matches), ["notice_id"], "left")
        )
        nearest = save(_find_nearest_licenses(file_matches, save))
        return checkpoint_reliably(
            _resolve_licenses(join_lookup(file_matches, nearest, ["directory"], "left"))
        )


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){_LICENSE_KEYWORDS}")


def _directory_key(repository: Column, path_parts: Column) -> Column:
    return struct(
        repository.alias("repository"), array_join(path_parts, "/").alias("path")
    )


def _split_path(path: Column) -> Column:
    return array_remove(array_remove(split(path, "/"), ""), ".")


def _with_notices(files: DataFrame) -> DataFrame:
    """Extract ``notice``: a license file's full text, otherwise the paragraphs with license keywords."""
    path = coalesce("path", lit(""))
    text = col("text")
    is_license_file = path.rlike(_LICENSE_FILE)
    paragraphs = array_join(
        F.filter(split(text, _PARAGRAPH_END), _has_license_keyword), "\n\n"
    )
    parent_parts = _split_path(regexp_extract(path, "(?s)^(.*)/", 1))
    return files.select(
        "doc_id",
        "path",
        _directory_key(col("repository"), parent_parts).alias("directory"),
        is_license_file.alias("is_license_file"),
        when(is_license_file, text)
        .when(_has_license_keyword(text), paragraphs)
        .alias("notice"),
    ).withColumn("notice_id", sha2("notice", 256))


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in ``text``."""
    normalized = replace(lower("text"), lit("licence"), lit("license"))
    tokenized = texts.select(
        *keys, regexp_extract_all(normalized, lit(_TERM), 0).alias("words")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    terms = tokenized.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _tfidf_vectors(
    frequencies: DataFrame, idf: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Out-of-vocabulary terms, such as author names, are weighted like the most common template terms.
    weight = col("tf") * coalesce("idf", lit(1.0))
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    weighted = frequencies.join(broadcast(idf), "term", "left")
    return weighted.select(*keys, "term", (weight / l2_norm).alias("weight"))


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]], save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the templates' TF-IDF vectors and each term's ``idf``, computed over distinct licenses."""
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates may have {_MAX_TEMPLATE_CHARS} characters in all")
    pairs = from_json(lit(json.dumps(templates)), "array<array<string>>")
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(pairs).alias("template", "pair")
    )
    templates_df = indexed.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS text"
    )
    frequencies = _term_frequencies(templates_df, ["template", "license"])
    n_licenses = len({license_id for license_id, _ in templates})
    smoothed_idf = 1 + log((1 + n_licenses) / (1 + count_distinct("license")))
    idf = save(frequencies.groupBy("term").agg(smoothed_idf.alias("idf")))
    return save(_tfidf_vectors(frequencies, idf, ["template", "license"])), idf


def _split_passages(notices: DataFrame) -> DataFrame:
    """Split each notice into passages: full text (``grain`` 0), paragraphs (1) and lines (2)."""
    notice = col("notice")
    full_text = array(notice)
    paragraphs = array_except(
        F.filter(split(notice, _PARAGRAPH_END), _has_license_keyword), full_text
    )
    lines = array_except(F.filter(split(notice, "\n"), _has_license_keyword), full_text)
    grains = posexplode(array(full_text, paragraphs, lines)).alias("grain", "texts")
    passages = posexplode("texts").alias("passage", "text")
    return notices.select("notice_id", grains).select("notice_id", "grain", passages)


def _window_strides(templates: Sequence[tuple[str, str]]) -> list[int]:
    """Return strides that double until a window can cover the longest template at any offset."""
    max_template_words = max(
        (len(re.findall(r"[^\W_]+", text)) for _, text in templates), default=0
    )
    strides = [1]
    while (_STEPS_PER_RUN - 1) * strides[-1] < max_template_words:
        strides.append(2 * strides[-1])
    return strides


def _keyword_windows(notices: DataFrame, strides: Sequence[int]) -> DataFrame:
    """Return sliding word windows around each license keyword, as passages with ``grain`` 3."""
    words, stride = col("words"), col("step")

    def join_words(start: Column, length: Column | int) -> Column:
        return array_join(F.slice(words, start + 1, length), " ")

    def window_starts(keyword_pos: Column) -> Column:
        last_start = keyword_pos - keyword_pos % stride
        return sequence(
            greatest(last_start - (_STEPS_PER_RUN - 1) * stride, lit(0)),
            last_start,
            stride,
        )

    paragraphs = F.filter(split("notice", _PARAGRAPH_END), _has_license_keyword)
    tokenized = transform(
        paragraphs, lambda text: regexp_extract_all(text, lit(_WORD), 0)
    )
    keyword_positions = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda i: _has_license_keyword(join_words(i, 2)),
    )
    starts = array_distinct(flatten(transform("cues", window_starts)))
    texts = transform(starts, lambda start: join_words(start, _STEPS_PER_RUN * stride))
    passage = struct("paragraph", "step", "run").alias("passage")
    return (
        notices.select("notice_id", posexplode(tokenized).alias("paragraph", "words"))
        .withColumn("cues", keyword_positions)
        .withColumn("step", explode(lit(list(strides))))
        .select(
            "notice_id", "paragraph", "step", posexplode(texts).alias("run", "text")
        )
        .select("notice_id", lit(3).alias("grain"), passage, "text")
    )


def _match_templates(
    passages: DataFrame, templates: DataFrame, idf: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each notice's ``best`` match. Grouping by ``notice_id`` first keeps this in one stage."""
    keys = ["notice_id", "grain", "passage"]
    vectors = _tfidf_vectors(_term_frequencies(passages, keys), idf, keys)
    shared_terms = vectors.join(
        broadcast(templates.withColumnRenamed("weight", "other")), "term"
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    cosine = F.round(F.sum(col("weight") * col("other")), 6).alias("cosine")
    similarities = shared_terms.groupBy(*keys, "template", "license").agg(cosine)
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        "grain",
        -col("cosine"),
        "license",
        "cosine",
    )
    best_matches = (
        similarities.filter(col("cosine") >= min_cosine)
        .groupBy("notice_id")
        .agg(F.min(sort_key))
    )
    return best_matches.toDF("notice_id", "best")


def _find_nearest_licenses(files: DataFrame, save: SaveFn) -> DataFrame:
    """For each ``directory`` with files, return the licenses of the nearest license files at or above it."""
    license_ids = sort_array(collect_set(coalesce("license", lit(UNRECOGNISED))))
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            array_join(license_ids, " AND ").alias("granted"),
            F.min("cosine").alias("least_cosine"),
        )
    )
    path_parts = _split_path(col("directory.path"))
    ancestor = _directory_key(
        col("directory.repository"), F.slice(path_parts, 1, "depth")
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(path_parts))))
        .withColumn("ancestor", ancestor)
    )
    license_info = struct(
        "granted", "least_cosine", col("ancestor.path").alias("granted_in")
    )
    licensed_ancestors = join_lookup(ancestors, save(directory_licenses), ["ancestor"])
    nearest = licensed_ancestors.groupBy("directory").agg(
        max_by(license_info, "depth").alias("grant")
    )
    return nearest.select("directory", "grant.*")


def _resolve_licenses(files: DataFrame) -> DataFrame:
    is_license_file = col("is_license_file")
    has_match = col("license").isNotNull()
    is_inherited = ~is_license_file & ~has_match & col("granted").isNotNull()
    fallback_license = when(is_license_file, UNRECOGNISED).otherwise(col("granted"))
    origin = when(is_license_file, "license_file").when(has_match, "notice")
    return files.select(
        "doc_id",
        "directory.repository",
        "path",
        coalesce("license", fallback_license).alias("license"),
        origin.when(is_inherited, "inherited").alias("origin"),
        when(is_inherited, col("least_cosine"))
        .otherwise(col("cosine"))
        .alias("cosine"),
        when(is_inherited, col("granted_in")).alias("inherited_from"),
    )
