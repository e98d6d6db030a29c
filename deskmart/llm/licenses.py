"""License detection by matching digests of canonicalized text.

Text is canonicalized following the SPDX matching guidelines, ignoring case, punctuation, whitespace,
list numbering, copyright lines and spelling variants. The resulting digest is hash-joined to the
digests of known licenses. Matching is exact: a license with one word changed is a different license.
Documents usually embed their license in other content, so each full paragraph and each full line
is looked up in addition to the full text.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deskmart.llm.corpus import let, text_or_empty
from deskmart.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    DECLARATION_PREFIXES,
    license_digests,
    license_names,
    license_texts,
)
from deskmart.operators.combine import aggregate, union_all
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

# Maps equivalent words to their canonical spelling; "version" is optional, so it is dropped.
CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "v": "",
    "version": "",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}

# Match scopes, ordered from strongest to weakest evidence.
SCOPES = ("text", "paragraph", "line")

_RIGHTS_RESERVED_TEXT = "allrightsreserved"
_COMMENT_PREFIX = r"^[^\p{L}\p{N}©(]*+"
_COPYRIGHT_LINE = (
    _COMMENT_PREFIX + r"(?:copyright:?\s*+(?:\(c\)|[©\d<\[{])|©|\(c\)\s*+\d)"
)
_TITLE_LINE = (
    _COMMENT_PREFIX + r"(?:the )?(?:[\w-]++ ){1,2}licen[cs]e(?: \(\w++\))?\W*+$"
)
_LIST_NUMBER = _COMMENT_PREFIX + r"\(?(?:\d\d?|[a-z])[.)]\s"

# Matches a word or a number. "2.0" is tokenized as "2", and "GPLv2" as "GPL 2".
_TOKEN = r"[al]?gpl(?=v\d)|\p{L}+|(?<!\d\.)\d+|(?!0\b)\d+|&"


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each input row's `doc_id`, best-matching `license`, match `scope` and all matched `licenses`.

    `catalog` is the output of `known_digests`. License grants rank above "all rights reserved", with
    ties broken by widest scope, then by identifier. If nothing matches, as with null or empty texts,
    `license` and `scope` are null and `licenses` is empty. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input yields no rows.
    """
    catalog = known_digests(docs.sparkSession) if catalog is None else catalog
    segments = docs.select(
        "doc_id",
        xxhash64("text").alias("text_id"),
        inline(_segment_digests(text_or_empty())),
    )
    matches = lookup_join(segments, catalog, ["digest"], "left").filter(
        "scope = 0 OR license IS NOT NULL"
    )
    doc_licenses = aggregate(
        matches,
        ["doc_id", "text_id"],
        best=f"min(struct(license = '{ALL_RIGHTS_RESERVED}', scope, license)) FILTER (WHERE license IS NOT NULL)",
        licenses="sort_array(collect_set(license))",
        rows="count_if(scope = 0)",
    )
    scope = get(lit(list(SCOPES)), col("best.scope")).alias("scope")
    repeat_index = expr("explode(sequence(1, rows)) AS repeat")
    return doc_licenses.select(
        "doc_id", "best.license", scope, "licenses", repeat_index
    ).drop("repeat")


def known_digests(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Build the `digest` to `license` lookup table from the built-in catalog and any texts in `folder`.

    Licenses loaded from `folder` are identified by file name.
    """

    def create_df(entries) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*entries)), names=["license", "text"])
        )

    texts = create_df(license_texts())
    if folder:
        license_id = regexp_replace("_metadata.file_name", r"\.(txt|md)$", "")
        texts = texts.union(
            spark.read.text(folder, wholetext=True).select(license_id, "value")
        )
    notices = create_df(license_names()).select(
        "*", explode(lit(DECLARATION_PREFIXES)).alias("opening")
    )
    canonical = [
        texts.select(
            "license", _join_body_lines(_canonical_lines(col("text"))).alias("text")
        ),
        notices.select(
            "license",
            _canonicalize_line(lower(concat_ws(" ", "opening", "text"))).alias("text"),
        ),
        create_df([(ALL_RIGHTS_RESERVED, _RIGHTS_RESERVED_TEXT)]),
    ]
    digests = (
        union_all(canonical)
        .filter("text != ''")
        .select("license", _digest(col("text")).alias("digest"))
    )
    return materialize(
        aggregate(
            digests.union(create_df(license_digests())),
            ["digest"],
            license="min(license)",
        )
    )


def _segment_digests(text: Column) -> Column:
    """Return an array of (`scope`, `digest`) structs for the full text, each paragraph and each line."""

    def hash_all_scopes(lines: Column) -> Column:
        delimited = transform(
            lines,
            lambda line: when(line.is_blank, "\n").when(
                ~line.is_front_matter, line.text
            ),
        )
        paragraphs = array_remove(split(concat_ws("", delimited), "\n"), "")
        segments_by_scope = (
            array(_join_body_lines(lines)),
            paragraphs,
            array_remove(lines.text, ""),
        )
        return concat(
            *(
                hash_segments(segments, scope)
                for scope, segments in enumerate(segments_by_scope)
            )
        )

    def hash_segments(segments: Column, scope: int) -> Column:
        return transform(
            segments,
            lambda x: struct(lit(scope).alias("scope"), _digest(x).alias("digest")),
        )

    return let(_canonical_lines(text), hash_all_scopes)


def _canonical_lines(text: Column) -> Column:
    """Return each line's canonical `text` with `is_blank` and `is_front_matter` flags.

    Front matter is a title, a copyright line or an "all rights reserved" notice.
    """

    def build_line_struct(line: Column, index: Column, canonical: Column) -> Column:
        is_copyright = line.rlike(_COPYRIGHT_LINE)
        is_title = (index == 0) & line.rlike(_TITLE_LINE)
        return struct(
            when(
                is_copyright & canonical.endswith(_RIGHTS_RESERVED_TEXT),
                _RIGHTS_RESERVED_TEXT,
            )
            .otherwise(canonical)
            .alias("text"),
            (canonical == "").alias("is_blank"),
            (is_copyright | is_title | (canonical == _RIGHTS_RESERVED_TEXT)).alias(
                "is_front_matter"
            ),
        )

    lines = split(lower(ltrim(text, lit(" \t\r\n/*#"))), "\n")
    return transform(
        lines,
        lambda line, index: let(
            _canonicalize_line(line), partial(build_line_struct, line, index)
        ),
    )


def _canonicalize_line(line: Column) -> Column:
    """Tokenize a lowercase line, normalize spellings and concatenate the tokens without a separator."""
    spelling_map = create_map(
        *(lit(word) for pair in CANONICAL_SPELLINGS.items() for word in pair)
    )
    words = regexp_extract_all(regexp_replace(line, _LIST_NUMBER, ""), lit(_TOKEN), 0)
    normalized = transform(
        words,
        lambda word: when(
            word.isin(*CANONICAL_SPELLINGS), spelling_map[word]
        ).otherwise(word),
    )
    return concat_ws("", normalized)


def _join_body_lines(lines: Column) -> Column:
    return concat_ws("", F.filter(lines, lambda line: ~line.is_front_matter).text)


def _digest(canonical: Column) -> Column:
    return sha2(canonical, 256)
