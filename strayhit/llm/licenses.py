"""Detect the license of every file in a set of directory trees, using only built-in Spark SQL.

A *notice* is a block of lines containing legal keywords, anywhere in a file. For license files
(LICENSE, COPYING, etc.), the full text and each paragraph also count as notices. Each distinct
notice is converted to a sparse TF-IDF vector and joined to the templates on term to compute cosine
similarity. A file that declares no license inherits one from the nearest ancestor directory that
contains a license file.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from strayhit.llm.columns import column, clean_text_column
from strayhit.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from strayhit.operators.frames import aggregate, count_by, evaluate_once, with_columns
from strayhit.operators.joins import lookup_join
from strayhit.storage import checkpoint, checkpoint_with_metrics

UNRECOGNIZED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*)?(\.(txt|md|rst|lesser))?$"
)
_LEGAL_KEYWORD_PATTERN = (
    r"(?<![a-z])(?=[cdlprsuw])(?:(?:sub|un)?licen[sc]|copyright|rights"
    r"|permission|redistribut|warrant|disclaim|public domain)"
)
_LEGAL_LINE_PATTERN = rf"[^\n]*?{_LEGAL_KEYWORD_PATTERN}[^\n]*+"
# Matches lines with legal keywords separated by at most three other lines, plus two trailing lines.
_NOTICE_PATTERN = rf"(?imd)^{_LEGAL_LINE_PATTERN}(?:\n(?:[^\n]*+\n){{0,3}}?{_LEGAL_LINE_PATTERN})*+(?:\n[^\n]*+){{0,2}}"
# The trailing lines may not be part of the notice, so generate variants with and without them.
_NOTICE_VARIANTS_EXPR = (
    "transform(array(1, 0, -1),"
    r" more -> substring_index(notice, '\n', greatest(regexp_count(notice, '\n') + more, 1)))"
)
_COPYRIGHT_HOLDER_PATTERN = r"(?i)(?:copyright\s*(?:\(c\)|©|\d{4})|©)[^\n]*?(?=all rights|licen[sc]|released|\n|$)"
_RIGHTS_RESERVED_PATTERN = "(?i)all rights reserved"
_TERM_PATTERN = r"\d+(?:\.\d+)?|\p{L}[\p{L}\p{N}]*"


def builtin_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return templates as `license` and `text` rows. Extend as needed, e.g. with full SPDX texts."""
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    schema = "array<struct<license: string, text: string>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.7,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `path`, `license`, `origin`, `similarity` and `declared_in`.

    `origin` is `header` or `license_file` if the file declares its own license, and `inherited` if
    the license comes from the file at `declared_in`. If no license is found, all four license
    columns are null. The template with the highest cosine similarity of at least `min_similarity`
    is selected, except that any license takes precedence over "all rights reserved". A license file
    with no match is labeled `UNRECOGNIZED_LICENSE`, which is inherited like any other license. Ties
    are broken by license name in descending order.

    Null or empty texts declare no license, and long texts are not truncated. Paths are split on
    `/`; rows with a null path do not inherit a license. Duplicate rows and null ids are allowed,
    other columns are ignored, and empty input produces empty output.
    """
    templates = (
        builtin_templates(files.sparkSession) if templates is None else templates
    )
    scanned_df = checkpoint(_extract_notices(files, id_col, path_col, text_col))
    notices_df = (
        scanned_df.where("size(notices) > 0").select("key", "notices").distinct()
    )
    matches_df = _match_templates(notices_df, templates, min_similarity)
    declared_df = with_columns(
        lookup_join(
            scanned_df.drop("notices"),
            checkpoint_with_metrics(matches_df),
            ["key"],
            "left",
        ),
        license=f"coalesce(license, if(is_license_file, '{UNRECOGNIZED_LICENSE}', NULL))",
    )
    declared_df = checkpoint(declared_df.drop("key"))
    inherited_df = lookup_join(
        declared_df,
        checkpoint_with_metrics(_find_nearest_license_files(declared_df)),
        ["folder"],
        "left",
    )
    return inherited_df.selectExpr(
        "id",
        "path",
        "coalesce(license, above.license) AS license",
        "CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'"
        " WHEN above IS NOT NULL THEN 'inherited' END AS origin",
        "if(license IS NULL, above.similarity, similarity) AS similarity",
        "if(license IS NULL, above.path, path) AS declared_in",
    ).withColumnRenamed("id", id_col)


def _extract_notices(
    files: DataFrame, id_col: str, path_col: str, text_col: str
) -> DataFrame:
    """Extract each file's `notices` and drop its text. Files with equal notices share a `key`."""
    input_df = files.select(
        column(id_col).alias("id"),
        column(path_col).cast("string").alias("path"),
        clean_text_column(text_col).alias("text"),
    )
    with_folder_df = with_columns(
        input_df,
        folder="regexp_replace(regexp_replace('/' || path, '/+', '/'), '(?<=/)[^/]*+$', '')",
        is_license_file=f"coalesce(path RLIKE r'{_LICENSE_FILE_PATTERN}', false)",
    )
    file_parts_expr = (
        r"if(is_license_file, array(text) || split(text, r'\n[ \t\r]*+\n'), array())"
    )
    matches_expr = f"regexp_extract_all(text, r'{_NOTICE_PATTERN}', 0)"
    candidates_expr = f"flatten(transform({matches_expr}, notice -> {_NOTICE_VARIANTS_EXPR})) || {file_parts_expr}"
    # Strip copyright holders and years, which do not identify the license, and treat "all rights
    # reserved" as a separate notice.
    stripped_expr = f"regexp_replace(part, r'{_COPYRIGHT_HOLDER_PATTERN}|{_RIGHTS_RESERVED_PATTERN}', '')"
    split_expr = f"array({stripped_expr}) || regexp_extract_all(part, r'{_RIGHTS_RESERVED_PATTERN}', 0)"
    notices_expr = (
        f"array_distinct(flatten(transform({candidates_expr}, part -> {split_expr})))"
    )
    notices_df = evaluate_once(with_folder_df, "notices", notices_expr).drop("text")
    return with_columns(notices_df, key="unhex(md5(to_json(notices)))")


def _match_templates(
    notices_df: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `license` and its `similarity` for each key that matches a template.

    The templates are the search corpus, so IDF is computed over them: terms used by fewer licenses
    get higher weights. Out-of-vocabulary terms, such as project names, get an intermediate weight.
    """
    texts_df = (
        templates.dropna(subset=["license", "text"])
        .select("license", "text")
        .distinct()
    )
    template_terms_df = _count_terms(
        with_columns(texts_df, template="xxhash64(text)"), ["license", "template"]
    )
    template_terms_df = checkpoint(template_terms_df)
    n_licenses = template_terms_df.select("license").distinct().count()
    doc_freqs = checkpoint_with_metrics(
        aggregate(template_terms_df, ["term"], "count(DISTINCT license) AS df")
    )

    def add_tfidf_weight(counts_df: DataFrame) -> DataFrame:
        idf_expr = f"1 + ln({n_licenses + 1} / (coalesce(df, {n_licenses} / 3) + 1))"
        joined_df = lookup_join(counts_df, doc_freqs, ["term"], "left")
        return with_columns(joined_df, weight=f"(1 + ln(n)) * ({idf_expr})")

    def l2_normalize_sql(partition_cols: str) -> str:
        return (
            f"weight / sqrt(sum(weight * weight) OVER (PARTITION BY {partition_cols}))"
        )

    postings_df = add_tfidf_weight(template_terms_df).selectExpr(
        "term",
        "license",
        "template",
        f"{l2_normalize_sql('license, template')} AS template_weight",
    )
    parts_df = notices_df.selectExpr("key", "posexplode(notices) AS (part, text)")
    notice_terms_df = checkpoint(_count_terms(parts_df, ["key", "part"]))
    # The norm of a vector's in-vocabulary terms is an upper bound on its cosine similarity, so
    # filtering on it prunes most ordinary prose before the join.
    in_vocab_norm_expr = (
        "sqrt(sum(if(df IS NULL, 0, weight * weight)) OVER (PARTITION BY key, part))"
    )
    vectors_df = (
        with_columns(
            add_tfidf_weight(notice_terms_df), weight=l2_normalize_sql("key, part")
        )
        .selectExpr(
            "key", "part", "term", "weight", f"round({in_vocab_norm_expr}, 9) AS known"
        )
        .where(f"known >= {min_similarity}D")
    )
    similarities_df = aggregate(
        lookup_join(
            vectors_df,
            checkpoint_with_metrics(postings_df),
            ["term"],
            hot_in=notice_terms_df,
        ),
        ["key", "part", "license", "template"],
        "round(sum(weight * template_weight), 9) AS similarity",
    )
    rank_expr = (
        f"struct(license != '{ALL_RIGHTS_RESERVED}' AS grants, similarity, license)"
    )
    matches_df = similarities_df.where(f"similarity >= {min_similarity}D")
    best_match_df = aggregate(matches_df, ["key"], f"max({rank_expr}) AS best")
    return best_match_df.select("key", "best.license", "best.similarity")


def _count_terms(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    terms_expr = (
        f"explode(regexp_extract_all(lower(text), r'{_TERM_PATTERN}', 0)) AS term"
    )
    return count_by(texts_df.selectExpr(*keys, terms_expr), [*keys, "term"])


def _find_nearest_license_files(declared_df: DataFrame) -> DataFrame:
    """Return the nearest license file in each `folder` or its ancestors, as column `above`.

    If a directory has several license files, the best match is used. Folders with no license file
    at any level are omitted.
    """
    best_file_expr = "max(struct(similarity, license, path)) AS file"
    license_files_df = aggregate(
        declared_df.where("is_license_file"), ["folder AS ancestor"], best_file_expr
    )
    depth_expr = "length(folder) - length(replace(folder, '/'))"
    prefixes_expr = f"transform(sequence(1, {depth_expr}), n -> substring_index(folder, '/', n) || '/')"
    folders_df = declared_df.select("folder").distinct()
    ancestors_df = folders_df.selectExpr(
        "folder", f"posexplode({prefixes_expr}) AS (depth, ancestor)"
    )
    matched_df = lookup_join(
        ancestors_df, checkpoint_with_metrics(license_files_df), ["ancestor"]
    )
    return aggregate(matched_df, ["folder"], "max_by(file, depth) AS above")
