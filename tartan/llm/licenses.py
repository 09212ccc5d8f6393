"""Per-file licence detection across repositories, using only built-in Spark functions.

A file's notices are matched to templates by the cosine similarity of sparse unigram and bigram TF-IDF vectors. Related
licences can differ by a single word or number, so a match must also contain the licence's name or most of its wording.
A file that declares no licence inherits from the nearest licence file in its own or an ancestor directory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tartan.frames import broadcast_if_small, collect_bounded, dataframe_from_rows
from tartan.llm.corpus import (
    ScratchStorage,
    let,
    scratch_tables,
    spread_join,
    text_or_empty,
)
from tartan.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tartan.storage import stage

UNRECOGNISED_LICENSE = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib|mit|bsd|apache))?$"
SPDX_TAG = "SPDX-License-Identifier:"
SPDX_EXPRESSION_PATTERN = (
    SPDX_TAG + r"[ \t]*([\w.+:()-]*[\w+)]( (AND|OR|WITH) [\w.+:()-]*[\w+)]){0,64})"
)
# Matches wording that declares a file's own licence, whether or not the licence is recognised.
LICENSE_CLAIM_PATTERN = (
    r"licen[cs]ed\W+under|\b(under|governed by|subject to)\b[^.]{0,80}\blicen[cs]e\b"
)
# Matches a statement that a licence does not apply.
NEGATED_CLAIM_PATTERN = r"(\bnot|n't|\bno longer|\bnever)\s+(\w+\s+){0,2}(under|covered by|subject to)\b[^.;]{0,200}"
# A passage in a licence file is a candidate notice if it starts within TITLE_CHARS characters, or its length is at
# least MAIN_SHARE of the total length of the lines that contain a keyword.
TITLE_CHARS, MAIN_SHARE = 400, 0.25
# Templates of up to NAME_WORDS words are treated as licence names and must match in full. Longer templates must match
# at least MIN_COVERAGE of their weight.
NAME_WORDS, MIN_COVERAGE = 14, 0.8
MAX_KEYWORDS = 10_000
# Nearly every template contains one of these keywords (case-insensitive).
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc0",
    "gpl",
)
# A line without letters or digits, such as a bare comment marker, ends a paragraph.
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
# Out-of-vocabulary terms, such as author names, get the same low IDF as terms shared by all licences.
DEFAULT_TERM_IDF = 1.0
WORD_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"
DIRECTORY_KEY_COLUMNS = ["repo", "directory"]


def _build_keyword_pattern(templates: DataFrame) -> str:
    """Build the passage prefilter regex from `LICENSE_KEYWORDS` and all words of templates that have no keyword."""
    base_pattern = "|".join(LICENSE_KEYWORDS)
    lowered = F.lower("text")
    words_df = templates.filter(~lowered.rlike(base_pattern)).select(
        F.explode(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0))
    )
    extra_keywords = sorted(
        word
        for (word,) in collect_bounded(
            words_df.distinct(), MAX_KEYWORDS, "words in templates without a cue"
        )
    )
    return "|".join([base_pattern, *extra_keywords])


def _extract_notices(
    lowered: Column, is_license_file: Column, keyword_pattern: str
) -> Column:
    """Extract candidate notices: lines and paragraphs with a keyword, plus those paragraphs joined as a *header*.

    Notices may appear anywhere in the text. For a licence file, the header is the full text, and short passages deep
    in the body are not candidates on their own because they may refer to other licences.
    """
    splits = (
        F.split(lowered, delimiter) for delimiter in ("\n", PARAGRAPH_BREAK_PATTERN)
    )
    lines, paragraphs = (
        F.filter(passages, lambda passage: passage.rlike(keyword_pattern))
        for passages in splits
    )

    def filter_main_passages(n_chars: Column) -> Column:
        def is_main_passage(passage: Column) -> Column:
            return (F.length(passage) >= MAIN_SHARE * n_chars) | (
                F.position(passage, lowered) <= TITLE_CHARS
            )

        return F.filter(F.concat(lines, paragraphs), is_main_passage)

    license_file_passages = F.array_append(
        let(F.length(F.array_join(lines, "")), filter_main_passages), lowered
    )
    other_file_passages = F.concat(
        lines, paragraphs, F.array(F.array_join(paragraphs, "\n"))
    )
    passages = F.when(is_license_file, license_file_passages).otherwise(
        other_file_passages
    )
    without_negations = F.transform(
        passages, lambda passage: F.regexp_replace(passage, NEGATED_CLAIM_PATTERN, "")
    )
    return F.when(
        is_license_file | lowered.rlike(keyword_pattern),
        F.array_distinct(without_negations),
    )


def _term_frequencies(passages: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the sublinear frequency `tf` of each hashed `term` in each lowercased `passage`.

    A version such as 2.0 is a single token. Terms are counted as run lengths in a sorted array to avoid a shuffle.
    """
    words = F.regexp_extract_all("passage", F.lit(WORD_PATTERN), 0)
    bigrams_sql = (
        "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
    )
    terms_sql = (
        f"sort_array(concat(transform(words, word -> xxhash64(word)), {bigrams_sql}))"
    )
    run_ends_sql = "filter(transform(terms, (term, i) -> i + 1), stop -> NOT terms[stop - 1] <=> get(terms, stop))"
    tf_sql = "named_struct('term', terms[stop - 1], 'tf', 1 + ln(stop - coalesce(get(stops, i - 1), 0)))"
    return (
        passages.withColumn("words", words)
        .withColumn("terms", F.expr(terms_sql))
        .withColumn("stops", F.expr(run_ends_sql))
        .selectExpr(*key_columns, f"inline(transform(stops, (stop, i) -> {tf_sql}))")
    )


def _build_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index with each term's IDF across licences and its L2-normalised weight in each template.

    Required terms are flagged `essential`: every term of a licence name, and the first number (the version) in any
    template.
    """
    distinct_df = (
        templates.select("license", F.lower("text").alias("passage"))
        .dropna()
        .distinct()
    )
    template_columns = {
        "template": F.xxhash64("license", "passage"),
        "is_name": F.regexp_count("passage", F.lit(WORD_PATTERN)) <= NAME_WORDS,
        "version": F.xxhash64(F.regexp_extract("passage", r"\d+(\.\d+)?", 0)),
    }
    terms_df = _term_frequencies(
        distinct_df.withColumns(template_columns), "license", *template_columns
    )
    terms_df = terms_df.withColumn(
        "essential", F.expr("int(is_name OR term = version)")
    )
    terms_df = terms_df.withColumn(
        "n_essential", F.sum("essential").over(Window.partitionBy("template"))
    )
    n_licenses = distinct_df.select("license").distinct().count()
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    norm = F.sqrt(
        F.sum(F.expr("pow(tf * idf, 2)")).over(Window.partitionBy("template"))
    )
    weighted_df = terms_df.withColumn(
        "idf", F.log(n_licenses / doc_freq) + DEFAULT_TERM_IDF
    ).withColumn("length", norm)
    weight = F.expr("tf * idf / length").alias("weight")
    posting = F.struct(
        "license", "template", "length", "n_essential", "essential", weight
    )
    return weighted_df.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )


def _match_templates(passages: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the `license`, norm (`length`) and cosine `similarity` of the closest template for each `notice`.

    A licence is eligible only if the passage contains all essential terms and most of the weight of one of its
    templates.
    """
    n_postings = postings.agg(F.sum(F.size("postings"))).first()[0] or 0
    terms_df = _term_frequencies(passages, "notice").join(
        broadcast_if_small(postings, 8 * n_postings), "term", "left"
    )
    terms_df = terms_df.withColumn(
        "value", F.col("tf") * F.coalesce("idf", F.lit(DEFAULT_TERM_IDF))
    )
    # Append a null posting to every term so that the same aggregation also computes the notice's squared norm.
    exploded_df = terms_df.withColumn(
        "posting", F.explode_outer(F.array_append("postings", F.lit(None)))
    )
    scores_df = exploded_df.groupBy(
        "notice", "posting.license", "posting.template", "posting.length"
    ).agg(
        F.sum(F.expr("value * coalesce(posting.weight, value)")).alias("product"),
        F.expr("sum(posting.essential) = max(posting.n_essential) AS has_essentials"),
        F.expr(f"sum(pow(posting.weight, 2)) >= {MIN_COVERAGE} AS has_most"),
    )
    scores_df = scores_df.withColumn(
        "covered",
        F.expr("any(has_essentials AND has_most) OVER (PARTITION BY notice, license)"),
    )
    match = F.struct(
        F.round("product", 9).alias("product"),
        "license",
        F.round("length", 6).alias("length"),
    )
    best_match_df = scores_df.groupBy("notice").agg(
        F.max(F.when(F.col("license").isNull(), F.sqrt("product"))).alias("own_length"),
        F.max(F.when(F.col("covered"), match)).alias("best"),
    )
    return best_match_df.selectExpr(
        "notice",
        "best.license",
        "best.length",
        "round(best.product / own_length, 6) AS similarity",
    )


def _detect_declared_licenses(
    files: DataFrame,
    postings: DataFrame,
    min_similarity: float,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the `license` and `similarity` of each `row` whose own notices match a template.

    Notices are deduplicated before matching. Within a file, a licence grant takes precedence over "all rights
    reserved". Matches are then ranked by the amount of matched wording, so a licence outranks others it only mentions.
    """
    notices_df = files.select("row", F.explode("notices").alias("passage")).withColumn(
        "notice", F.unhex(F.md5("passage"))
    )
    distinct_df = scratch.stage(
        notices_df.groupBy("notice", "passage").count(), "distinct-notices"
    )
    matched_df = _match_templates(distinct_df, postings).filter(
        F.col("similarity") >= min_similarity
    )
    rank_key = F.struct(
        F.col("license") != ALL_RIGHTS_RESERVED,
        F.expr("similarity * length"),
        "license",
        "similarity",
    )
    by_file = spread_join(
        notices_df.drop("passage"), matched_df, ["notice"], counts=distinct_df
    ).groupBy("row")
    return by_file.agg(F.max(rank_key).alias("own")).select(
        "row", "own.license", "own.similarity"
    )


def _with_tags_and_claims(files: DataFrame) -> DataFrame:
    """Override matches with the SPDX `tag`, if present, and mark claims without a matching grant as unrecognised."""
    is_tagged = F.col("tag") != ""
    is_unknown = F.col("has_claim") & (
        F.coalesce("license", F.lit(ALL_RIGHTS_RESERVED)) == ALL_RIGHTS_RESERVED
    )
    overrides = {
        "license": F.when(is_tagged, F.col("tag"))
        .when(is_unknown, UNRECOGNISED_LICENSE)
        .otherwise(F.col("license")),
        "similarity": F.when(is_tagged, 1.0).when(~is_unknown, F.col("similarity")),
    }
    return files.withColumns(overrides).drop("tag", "has_claim")


def _license_declaration() -> Column:
    """Return a file's declared licence as a struct that sorts by similarity first."""
    return F.struct(
        "similarity",
        F.coalesce("license", F.lit(UNRECOGNISED_LICENSE)).alias("license"),
        "path",
    )


def _find_inherited_licenses(files: DataFrame, directories: DataFrame) -> DataFrame:
    """Return the nearest licence file in or above each directory as `donor`, omitting directories without one."""
    by_directory = files.filter("is_license_file").groupBy(
        "repo", F.col("directory").alias("ancestor")
    )
    ancestors_df = directories.select(
        *DIRECTORY_KEY_COLUMNS, F.expr("explode(sequence(0, size(directory))) AS depth")
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.expr("slice(directory, 1, depth)")
    )
    candidates_df = spread_join(
        ancestors_df,
        by_directory.agg(F.max(_license_declaration()).alias("donor")),
        ["repo", "ancestor"],
    )
    return candidates_df.groupBy(*DIRECTORY_KEY_COLUMNS).agg(
        F.max_by("donor", "depth").alias("donor")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the licence of each row in `files` (doc_id, repo, path, text).

    Returns doc_id, repo, path, license, similarity, origin and stated_in. origin is "header", "license_file",
    "inherited" or "none", and stated_in is the path of the declaring file. license is null if none is found.

    `templates` (license, text) replaces the built-in templates; a licence may have several. SPDX tags are used without
    validation. A file that only says "all rights reserved" is reported as such. A file that claims a licence with no
    matching template, or only has a negated claim, is "NOASSERTION" and does not inherit. An unmatched licence file is
    also "NOASSERTION", which is inherited and shadows licences in ancestor directories. If a directory has several
    licence files, the one with the highest similarity is used; ties go to the greatest licence name, then path.

    Null text is treated as empty. Files without a repo or path are excluded from inheritance in both directions.
    Empty and "." path segments are ignored. IDs do not affect the result, and duplicate rows get the same result.
    Long texts are scanned once, and only their notices are stored. Other columns are ignored; empty input gives
    empty output.
    """
    spark = files.sparkSession
    templates = (
        dataframe_from_rows(spark, "license string, text string", TEMPLATES)
        if templates is None
        else templates
    )
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    ).alias("is_license_file")
    directory = F.expr(
        "filter(split(regexp_replace(path, '[^/]*$', ''), '/'), part -> part NOT IN ('', '.'))"
    )
    lowered = F.lower(text_or_empty()).alias("text")
    tag = F.when(
        F.col("text").contains(SPDX_TAG),
        F.regexp_extract("text", SPDX_EXPRESSION_PATTERN, 1),
    ).alias("tag")
    parsed_df = files.select(
        "doc_id",
        "repo",
        "path",
        directory.alias("directory"),
        is_license_file,
        lowered,
        tag,
    )
    parsed_df = parsed_df.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "notices": _extract_notices(
                F.col("text"),
                F.col("is_license_file"),
                _build_keyword_pattern(templates),
            ),
            "has_claim": F.col("text").contains("licen")
            & F.col("text").rlike(LICENSE_CLAIM_PATTERN),
        }
    )
    with scratch_tables(spark, "license-scan") as scratch:
        parsed_df = scratch.stage(parsed_df.drop("text"), "notices")
        declared_df = _detect_declared_licenses(
            parsed_df,
            scratch.stage(_build_postings(templates), "postings"),
            min_similarity,
            scratch,
        )
        scanned_df = scratch.stage(
            _with_tags_and_claims(
                parsed_df.drop("notices").join(declared_df, "row", "left")
            ),
            "scanned",
        )
        directories_df = scratch.stage(
            scanned_df.groupBy(*DIRECTORY_KEY_COLUMNS).count(), "directories"
        )
        joined_df = spread_join(
            scanned_df,
            _find_inherited_licenses(scanned_df, directories_df),
            DIRECTORY_KEY_COLUMNS,
            counts=directories_df,
            how="left",
        )
        origin = (
            F.when(F.col("is_license_file"), "license_file")
            .when(F.col("license").isNotNull(), "header")
            .when(F.col("donor").isNotNull(), "inherited")
            .otherwise("none")
        )
        source = F.when(
            origin.isin("license_file", "header"), _license_declaration()
        ).otherwise(F.col("donor"))
        license_columns = [
            source["license"].alias("license"),
            source["similarity"].alias("similarity"),
            origin.alias("origin"),
        ]
        return stage(
            joined_df.select(
                "doc_id",
                "repo",
                "path",
                *license_columns,
                source["path"].alias("stated_in"),
            ),
            "licenses",
        )
