"""Main-text extraction by site template removal.

Every element subtree of every page is hashed, and Spark counts the pages per host that contain each
hash. Recurring subtrees form the host's template and are removed from its pages. The count shuffles
only hashes, keyed by host and hash, so even the largest host is distributed across all tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract
from xxhash import xxh3_64_intdigest

from deskmart.llm.arrays import slice_text_batches
from deskmart.llm.corpus import id_field_ddl
from deskmart.llm.main_text import main_text, read_page
from deskmart.operators.combine import aggregate
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

# Sentinel added to every page, so its count is the host's page count. Real hashes are non-negative.
_ANY = -1

_URL_HOST_PATTERN = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number (`pages`) and fraction (`share`) of a host's pages that a recurring subtree must appear on."""

    pages: int
    share: float

    def __str__(self) -> str:
        return f"(pages >= {self.pages} AND pages >= {self.share} * host_pages)"


# Around the article, even rotating widgets count as template. Inside it, a subtree must be on nearly every page.
AROUND_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01)
INSIDE_ARTICLE_THRESHOLD = RecurrenceThreshold(pages=10, share=0.9)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract each article from `html`, returning `page_id`, `url`, `text`, `n_chars` and `n_template_subtrees`.

    `templates` is the output of `detect_site_templates`, run on `pages` by default. Character references
    are decoded, whitespace within a block collapses to one space, and blocks are separated by a blank line.

    Null or empty HTML yields empty text. A page whose URL is null or has no host has no
    template and is cleaned using only its markup. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    templates = detect_site_templates(pages) if templates is None else templates
    with_templates = lookup_join(
        pages.select("page_id", "url", _host(), _html()), templates, ["host"], "left"
    )
    schema = f"{id_field_ddl(pages, 'page_id')}, url string, text string, n_template_subtrees bigint"
    extracted = with_templates.drop("host").mapInArrow(_extract_text_batches, schema)
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def detect_site_templates(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_ARTICLE_THRESHOLD,
    inside: RecurrenceThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return, per `host`, the subtree hashes to remove around (`recurring`) and inside (`pervasive`) articles.

    Pages with the same article count once, so a heavily duplicated page is not mistaken for a template.
    Each list holds at most `1 / share` times as many hashes as the host's average page.
    """
    pages_with_host = pages.select(_host(), _html()).filter("host != ''")
    hashed = pages_with_host.mapInArrow(
        _hash_subtrees, "host string, article bigint, subtrees array<bigint>"
    )
    occurrences = hashed.selectExpr("host", "article", "explode(subtrees) AS subtree")
    counts = aggregate(
        occurrences, ["host", "subtree"], pages="count(DISTINCT article)"
    )
    counts = materialize(counts.filter(col("pages") >= min(around.pages, inside.pages)))

    host_totals = counts.filter(f"subtree = {_ANY}").selectExpr(
        "host", "pages AS host_pages"
    )
    frequent = lookup_join(
        counts.filter(f"subtree != {_ANY}"), host_totals, ["host"]
    ).filter(f"{around} OR {inside}")
    thresholds = {"recurring": around, "pervasive": inside}
    agg_exprs = {
        name: f"collect_list(subtree) FILTER (WHERE {threshold})"
        for name, threshold in thresholds.items()
    }
    return materialize(aggregate(frequent, ["host"], **agg_exprs))


def _host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _URL_HOST_PATTERN, 1)).alias(
        "host"
    )


def _html() -> Column:
    return coalesce("html", lit("")).alias("text")


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        article_hashes, subtree_hashes = [], []
        for nodes in map(read_page, batch["text"].to_pylist()):
            article_hashes.append(xxh3_64_intdigest(main_text(nodes)[0].encode()) >> 1)
            subtree_hashes.append(
                [_ANY, *{node.digest for node in nodes if node.chars and node.tag}]
            )
        yield pa.record_batch(
            {
                "host": batch["host"],
                "article": article_hashes,
                "subtrees": subtree_hashes,
            }
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        pages = zip(
            map(read_page, batch["text"].to_pylist()),
            _sets(batch["recurring"]),
            _sets(batch["pervasive"]),
        )
        texts, removed_counts = zip(*(main_text(*page) for page in pages))
        extracted = {"text": list(texts), "n_template_subtrees": list(removed_counts)}
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted
        )


def _sets(hash_lists: pa.ListArray) -> Iterator[set[int]]:
    return (
        set() if hashes is None else set(hashes.tolist())
        for hashes in hash_lists.to_numpy(zero_copy_only=False)
    )
