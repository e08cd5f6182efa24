"""Per-file licence detection using only DataFrame operations.

Headers and licence files are converted to sparse TF-IDF vectors of unigrams and bigrams, then
matched against templates through an inverted index, so only shared terms are compared. A file that
declares no licence inherits it from the nearest ancestor directory with a licence file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake.frames import materialize, create_small_df
from stafflake.llm.corpus import bind_once, text_or_empty
from stafflake.llm.license_templates import PROPRIETARY, TEMPLATES
from stafflake.operators.skew import HotKeys, salted_join

UNRECOGNISED = "NOASSERTION"
# Templates are broadcast, so their total size is capped.
MOST_TEMPLATE_CHARS = 8_000_000

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/]*|\.(md|txt|rst|lesser))?$"
)
# Substrings that mark a sentence as licence-related.
_LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "free software",
)
_SENTENCE_END = (
    r"\.\s+(?=\D)|\n[^\w\n]*\n|\n(?=[^\w\n]*(SPDX|Copyright|Licen|Released|This))"
)
_FIRST_PARAGRAPH = r"(?s)\S.*?(?=\n\s*\n|\z)"
# Titles of related licences differ by only a word or version, so they must match closely.
_MIN_TITLE_SIMILARITY = 0.9
# A fragment such as "licensed under the" resembles many templates, so an excerpt only matches a
# template if it covers more than this fraction of both its terms and their weight.
_EXCERPT_SHARE = 0.5


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return notices and headers of common licences, with ``license`` and ``text`` columns."""
    return create_small_df(
        spark, TEMPLATES, StructType.fromDDL("license string, text string")
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read additional templates from files named after their licence, such as ``EPL-2.0.txt``."""
    files = spark.read.text(folder, wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def extract_license_header(text: Column) -> Column:
    """Concatenate licence-related sentences from anywhere in the text; null if there are none."""
    return F.array_join(_extract_license_sentences(text), "\n")


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.4
) -> DataFrame:
    """Detect the ``license`` for each row of ``doc_id``, ``repository``, ``path`` and ``text``.

    ``origin`` records how it was detected: ``header``, ``license_file`` or ``inherited``.
    ``license_path`` is the declaring file, and ``similarity`` is that file's cosine similarity to
    the best template. All four columns are null if no licence applies. A licence file that matches
    no template is ``UNRECOGNISED`` and still overrides licences from ancestor directories.

    Headers are scored as a whole, by sentence and by line, and the best match is used. Lines, and
    sentences without a licence keyword, must cover most of the template. "All rights reserved"
    applies only if no other licence is found. Other ties are broken by highest similarity, then by
    licence and path in ascending order.

    Null repositories are grouped together, files with a null path are excluded from inheritance,
    and null or empty texts declare no licence. Long texts are scanned in full. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input gives an empty result.
    """
    if templates is None:
        templates = built_in_templates(files.sparkSession)
    index, weight = _build_template_index(templates)
    evidence_df = materialize(_extract_license_evidence(files, _build_prefilter(index)))
    passages = evidence_df.select("digest", F.inline("evidence")).distinct()
    scores = _score_template_matches(
        passages, ["digest", "part", "within", "key"], index, weight
    )
    threshold = F.when(F.col("part") == "title", _MIN_TITLE_SIMILARITY).otherwise(
        min_similarity
    )
    meets_coverage = (F.col("part") != "excerpt") | (F.col("share") > _EXCERPT_SHARE)
    is_match = (F.col("similarity") >= threshold) & meets_coverage
    candidates = _keep_best_per_sentence(scores.filter(is_match))
    best_matches = candidates.groupBy("digest").agg(_best_match().alias("own"))

    matched_df = salted_join(
        evidence_df.drop("evidence"), best_matches, ["digest"], by=["doc_id", "path"]
    )
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    declared_df = materialize(
        matched_df.select(
            *(
                "doc_id",
                "repository",
                "path",
                "directory",
                "is_license_file",
                "own.similarity",
            ),
            F.coalesce("own.license", fallback_license).alias("license"),
        )
    )
    directory_keys = ["repository", "directory"]
    directory_counts = materialize(declared_df.groupBy(*directory_keys).count())
    directory_licenses = _find_nearest_license_files(
        directory_counts, declared_df.filter("is_license_file")
    )
    joined_df = HotKeys.from_counts(directory_counts, directory_keys).join(
        declared_df, directory_licenses, ["doc_id", "path"]
    )

    has_own_license = F.col("license").isNotNull()
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(F.col("above").isNotNull(), "inherited")
    )
    resolved = F.when(
        has_own_license, F.struct("license", "similarity", "path")
    ).otherwise(F.col("above"))
    return joined_df.select(
        *("doc_id", "repository", "path"),
        resolved["license"].alias("license"),
        origin.alias("origin"),
        resolved["path"].alias("license_path"),
        resolved["similarity"].alias("similarity"),
    )


def template_similarities(
    passages: DataFrame, keys: list[str], templates: DataFrame
) -> DataFrame:
    """Compute the cosine ``similarity`` of each ``text`` to every template it shares a term with.

    Terms are weighted by ``(1 + ln count) * idf``. Document frequency is the number of licences
    whose templates use the term, so terms that distinguish licences get the highest weight.
    """
    return _score_template_matches(
        passages, keys, *_build_template_index(templates)
    ).drop("product", "share")


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return a materialized index of template ``unit`` vectors and the term weight expression."""
    total_chars, num_licenses = templates.agg(
        F.sum(F.length("text")), F.count_distinct("license")
    ).first()
    if (total_chars or 0) > MOST_TEMPLATE_CHARS:
        raise ValueError(f"templates may hold {MOST_TEMPLATE_CHARS} characters in all")
    idf = F.log((num_licenses + 1) / (F.coalesce("users", F.lit(0)) + 1)) + 1
    weight = (1 + F.log("count")) * idf

    unique_templates = templates.select("license", "text").dropna().distinct()
    term_counts = _count_terms(
        unique_templates.withColumn("template", F.md5("text")), ["license", "template"]
    )
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    window = Window.partitionBy("license", "template")
    norm = F.sqrt(F.sum(weight**2).over(window))
    num_terms = F.count("*").over(window)
    index = term_counts.withColumn("users", doc_freq).withColumns(
        {"unit": weight / norm, "size": num_terms}
    )
    return materialize(index), weight


def _build_prefilter(index: DataFrame) -> Callable[[Column], Column]:
    """Build a predicate that checks whether a text contains a distinctive term of any template.

    Uses enough of each template's longest terms that the rest cannot meet the excerpt coverage
    threshold, so a rejected text could not have matched. Template size bounds the number of terms.
    """
    window = Window.partitionBy("license", "template").orderBy(F.length("term"), "term")
    ranked_df = index.withColumn("rank", F.row_number().over(window))
    longest_terms = ranked_df.filter(F.col("rank") / F.col("size") > _EXCERPT_SHARE)
    terms = [
        F.lit(term)
        for (term,) in sorted(longest_terms.select("term").distinct().collect())
    ]
    return lambda text: F.exists(_extract_terms(text), lambda term: term.isin(terms))


def _score_template_matches(
    passages: DataFrame, keys: list[str], index: DataFrame, weight: Column
) -> DataFrame:
    """Score passages against templates by cosine ``similarity``, dot ``product`` and ``share``.

    ``share`` is the template's coverage by term count or by weight, whichever is lower.
    """
    postings = index.groupBy("term", "users").agg(
        F.collect_list(F.struct("license", "template", "unit", "size")).alias(
            "postings"
        )
    )

    # Partition by passage so the aggregations and join below need no further shuffle.
    term_counts = _count_terms(passages.repartition(*keys), keys)
    vectors = term_counts.join(F.broadcast(materialize(postings)), "term", "left")
    norms = vectors.groupBy(*keys).agg(F.sqrt(F.sum(weight**2)).alias("norm"))
    coverage = F.least(
        F.count("*") / F.max("size"), F.round(F.sum(F.col("unit") ** 2), 9)
    )
    dot_products = (
        vectors.select(*keys, weight.alias("weight"), F.inline("postings"))
        .groupBy(*keys, "license", "template")
        .agg(
            F.sum(F.col("weight") * F.col("unit")).alias("product"),
            coverage.alias("share"),
        )
    )
    similarity = F.round(F.col("product") / F.col("norm"), 9).alias("similarity")
    scored_df = dot_products.join(norms.hint("merge"), keys)
    return scored_df.select(*keys, "license", similarity, "product", "share")


def _has_license_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){'|'.join(_LICENSE_KEYWORDS)}")


def _split_sentences(text: Column) -> Column:
    return F.split(F.regexp_replace(text, r"(SPDX-License.*)", "$1\n\n"), _SENTENCE_END)


def _extract_license_sentences(text: Column) -> Column:
    return F.when(
        _has_license_keyword(text),
        F.array_distinct(F.filter(_split_sentences(text), _has_license_keyword)),
    )


def _passage_struct(part: str, text: Column, sentence: Column | None = None) -> Column:
    """Build a passage to score; ``within`` hashes its parent sentence, or else the text itself."""
    parent_key = F.xxhash64(text if sentence is None else sentence).alias("within")
    key = F.xxhash64(text).alias("key")
    return F.struct(F.lit(part).alias("part"), parent_key, key, text.alias("text"))


def _extract_header_candidates(text: Column) -> Column:
    """Return a passage for each licence-related sentence and one for their concatenation."""
    texts = F.array_union(
        F.coalesce(_extract_license_sentences(text), F.array()),
        F.array(extract_license_header(text)),
    )
    return F.transform(texts, lambda candidate: _passage_struct("header", candidate))


def _extract_excerpts(text: Column, prefilter: Callable[[Column], Column]) -> Column:
    """Return the excerpts that pass ``prefilter``.

    Includes sentences (individual and concatenated) and lines (whole and split by sentence).
    """

    def get_matching_lines(content: Column) -> Column:
        return F.array_distinct(F.filter(F.split(content, r"\R"), prefilter))

    def build_line_passages(sentence: Column) -> Column:
        return F.transform(
            get_matching_lines(sentence),
            lambda line: _passage_struct("excerpt", line, sentence),
        )

    def build_passages(sentences: Column) -> Column:
        excerpts = F.filter(
            get_matching_lines(text),
            lambda line: F.size(F.filter(_split_sentences(line), prefilter)) > 1,
        )
        excerpts = F.array_union(
            F.concat(excerpts, sentences), F.array(F.array_join(sentences, "\n"))
        )
        passages = F.transform(
            excerpts, lambda excerpt: _passage_struct("excerpt", excerpt)
        )
        return F.concat(
            passages, F.flatten(F.transform(sentences, build_line_passages))
        )

    sentences = F.array_distinct(F.filter(_split_sentences(text), prefilter))
    return F.when(prefilter(text), bind_once(sentences, build_passages)).otherwise(
        F.array()
    )


def _keep_best_per_sentence(matches: DataFrame) -> DataFrame:
    """Keep the licence with the highest dot product per sentence, ranking proprietary last.

    A single line can match the wrong licence, e.g. if it starts just after the word "Lesser".
    """
    per_license = matches.groupBy("digest", "within", "license").agg(
        F.round(F.max("product"), 9).alias("product"),
        F.max("similarity").alias("similarity"),
    )
    is_proprietary = F.col("license") == PROPRIETARY
    rank = F.struct(is_proprietary, -F.col("product"), -F.col("similarity"), "license")
    top_match = F.min_by(F.struct("license", "similarity"), rank).alias("fullest")
    return (
        per_license.groupBy("digest", "within")
        .agg(top_match)
        .select("digest", "fullest.*")
    )


def _extract_license_evidence(
    files: DataFrame, prefilter: Callable[[Column], Column]
) -> DataFrame:
    """Extract each file's location and notices, plus the full text and title of licence files."""
    path = F.col("path").cast("string")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    full_text = F.when(is_license_file, text_or_empty())
    title = F.regexp_extract(full_text, _FIRST_PARAGRAPH, 0)
    evidence = F.concat(
        _extract_header_candidates(text_or_empty()),
        _extract_excerpts(text_or_empty(), prefilter),
        F.array(_passage_struct("whole", full_text), _passage_struct("title", title)),
    )
    return files.select(
        F.col("doc_id").cast("long"),
        F.col("repository").cast("string"),
        path,
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        F.filter(evidence, lambda passage: passage["text"].isNotNull()).alias(
            "evidence"
        ),
    ).withColumn("digest", F.md5(F.to_json("evidence")))


def _extract_terms(text: Column) -> Column:
    """Return unigrams and bigrams, normalizing "licence" to "license" and "2.0" to "2"."""
    respelled = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    normalized = F.regexp_replace(respelled, r"(?<=\d)\.0\b", "")

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, bigrams)

    terms = bind_once(
        F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(\.\d+)?"), 0), add_bigrams
    )
    return F.array_compact(terms)


def _count_terms(passages: DataFrame, keys: list[str]) -> DataFrame:
    terms_df = passages.select(
        *keys, F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    return terms_df.groupBy(*keys, "term").count()


def _best_match(*extra_cols: str) -> Column:
    rank = F.struct(
        F.col("license") == PROPRIETARY, -F.col("similarity"), "license", *extra_cols
    )
    rank_nulls_last = F.struct(F.isnull("similarity"), rank)
    return F.min_by(F.struct("license", "similarity", *extra_cols), rank_nulls_last)


def _find_nearest_license_files(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return, as ``above``, the best licence file in each directory's nearest ancestor with one."""
    join_keys = ["repository", "ancestor"]
    declarations = (
        license_files.withColumnRenamed("directory", "ancestor")
        .groupBy(*join_keys)
        .agg(_best_match("path").alias("above"))
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = directories.filter(F.isnotnull("directory")).withColumn(
        "ancestor",
        F.explode(F.transform(depths, lambda depth: F.slice("directory", 1, depth))),
    )
    candidates = salted_join(
        ancestors, declarations, join_keys, by=["directory"], how="inner"
    )
    return candidates.groupBy("repository", "directory").agg(
        F.max_by("above", F.size("ancestor")).alias("above")
    )
