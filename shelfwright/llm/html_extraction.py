"""Extract the main text of web pages by learning each site's template from its own pages and removing it.

Every element subtree is hashed and counted per host. A host's template consists of the subtrees that
recur on many of its pages, regardless of markup, plus the menus and ads that rotate through one layout
slot. Boilerplate that frequency cannot detect, such as reader comments or the layout of a site with
few pages, is identified by its markup.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwright.llm.arrays import iter_text_slices
from shelfwright.llm.frames import (
    left_join_lookup,
    column,
    text_or_empty,
    with_struct_fields,
)
from shelfwright.llm.html_content import Page
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import flag_matches, lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

# A layout slot is rotating if at least this fraction of its blocks also appear on another page.
ROTATING_SLOT_THRESHOLD = 0.8

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]/]*\]|[^/?#:\s]*)"
)
_SUBTREES_TYPE = pa.list_(
    pa.struct({"digest": pa.int64(), "prose": pa.bool_(), "slot": pa.int64()})
)
_EXTRACTION_TYPE = pa.struct(
    {"blocks": pa.list_(pa.string()), "template_subtrees": pa.int64()}
)


def host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without `www.` or the port. Return null if there is no host."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def learn_templates(
    pages_df: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 4,
    layout_share: float = 0.2,
    prose_share: float = 0.8,
    variant_share: float = 0.01,
) -> DataFrame:
    """Return one row per `host` with recurring subtrees, listing their digests in `template`.

    A subtree is recurring if it appears on at least `min_pages` pages and `layout_share` of the host's pages.
    One that is always prose must reach `prose_share`, since articles also quote one another. A layout block
    only needs `variant_share` if its slot is rotating, i.e. rarely contains anything unique to one page.

    Pages are deduplicated by main text, so copies never turn an article into a template. The thresholds
    bound a template's length to a multiple of the host's average page, regardless of its page count.
    """
    prepare_workers()
    html_df = pages_df.select(
        host(column(url_col)).alias("host"), text_or_empty(html_col).alias("html")
    )
    is_frequent = F.col("pages") >= min_pages
    min_share = (
        F.when(F.col("prose"), prose_share)
        .when(F.col("rotates"), variant_share)
        .otherwise(layout_share)
    )
    with Scratch(pages_df.sparkSession, "templates") as scratch:
        counts_df = scratch.save(
            _count_subtrees(html_df).where(is_frequent | F.isnotnull("slot")), "counts"
        )
        totals_df = counts_df.where("digest IS NULL").select(
            "host", F.col("pages").alias("host_pages")
        )
        candidates_df = lookup_join(
            counts_df.where(is_frequent & F.isnotnull("digest")),
            totals_df,
            "host",
            spread_by="digest",
        )
        candidates_df = flag_matches(
            candidates_df,
            _find_rotating_slots(counts_df),
            ["host", "slot"],
            "rotates",
            spread_by="digest",
        )
        by_host = candidates_df.where(
            F.col("pages") / F.col("host_pages") >= min_share
        ).groupBy("host")
        return materialize(
            by_host.agg(F.collect_set("digest").alias("template")), "templates"
        )


def extract_main_text(
    pages_df: DataFrame,
    templates: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add the main text as `blocks` and `text`, and the number of removed subtrees as `template_subtrees`.

    HTML entities are decoded, whitespace is collapsed, and `text` joins the blocks with a single space.
    Templates are learned from `pages_df` unless `templates` from an earlier crawl are provided.

    Null or empty HTML yields empty text, long HTML is never truncated, and malformed or incomplete markup is
    parsed best-effort. Pages without a host have no template. Duplicate rows are preserved. Other columns pass
    through unless an added column overwrites them, and empty input returns no rows.
    """
    if templates is None:
        templates = learn_templates(pages_df, url_col=url_col, html_col=html_col)
    prepare_workers()
    lookup_df = templates.select("host", F.col("template").alias("template_subtrees"))
    joined_df = left_join_lookup(
        pages_df, lookup_df, host=host(column(url_col)), spread_by=url_col
    )
    extract_udf = F.arrow_udf(
        _extract_batch, "blocks array<string>, template_subtrees bigint"
    )
    extracted_df = with_struct_fields(
        joined_df,
        extract_udf(text_or_empty(html_col), "template_subtrees"),
        *_EXTRACTION_TYPE.names,
    )
    return extracted_df.withColumn("text", F.array_join("blocks", " "))


def _count_subtrees(html_df: DataFrame) -> DataFrame:
    """Count `pages` per `host` and `digest`, setting `prose` if always prose and `slot` if always a layout block."""
    subtrees_ddl = "array<struct<digest: bigint, prose: boolean, slot: bigint>>"
    return (
        html_df.where("host IS NOT NULL")
        .mapInArrow(
            _list_subtrees, f"host string, article bigint, subtrees {subtrees_ddl}"
        )
        .select("host", "article", F.inline("subtrees"))
        .groupBy("host", "digest")
        .agg(
            F.count_distinct("article").alias("pages"),
            F.bool_and("prose").alias("prose"),
            F.when(F.bool_and(F.isnotnull("slot")), F.min("slot")).alias("slot"),
        )
    )


def _find_rotating_slots(counts_df: DataFrame) -> DataFrame:
    """Return each host's layout slots whose blocks mostly appear on more than one page."""
    repeat_ratio = F.sum(F.when(F.col("pages") > 1, F.col("pages"))) / F.sum("pages")
    slots_df = (
        counts_df.where("slot IS NOT NULL")
        .groupBy("host", "slot")
        .agg(repeat_ratio.alias("seen_again"))
    )
    return slots_df.where(F.col("seen_again") >= ROTATING_SLOT_THRESHOLD)


def _list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page. Each subtree list ends with a null sentinel used to count the host's pages."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["html"]):
            article_hashes, subtrees = [], []
            for page in map(Page, batch["html"][row_slice].to_pylist()):
                article_hashes.append(
                    xxh3_64_intdigest(" ".join(page.main_blocks()).encode()) >> 1
                )
                page_subtrees = [
                    (digest, *subtree) for digest, subtree in page.subtrees().items()
                ]
                subtrees.append([*page_subtrees, (None, None, None)])
            columns = {
                "host": batch["host"][row_slice],
                "article": article_hashes,
                "subtrees": pa.array(subtrees, _SUBTREES_TYPE),
            }
            yield pa.record_batch(columns)


def _extract_batch(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    chunks = [pa.array([], _EXTRACTION_TYPE)]
    for row_slice in iter_text_slices(htmls):
        rows = []
        for page, digests in zip(
            map(Page, htmls[row_slice].to_pylist()), templates[row_slice].to_pylist()
        ):
            matched_digests = page.subtrees().keys() & digests if digests else ()
            rows.append((page.main_blocks(matched_digests), len(matched_digests)))
        chunks.append(pa.array(rows, _EXTRACTION_TYPE))
    return pa.concat_arrays(chunks)
