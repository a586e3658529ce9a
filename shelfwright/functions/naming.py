"""Expressions for building asset paths, report names and model request URLs."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.ids import is_set, is_unset
from shelfwright.functions.rules import get_matching_rule_names
from shelfwright.functions.text import has_text
from shelfwright.functions.times import format_file_timestamp
from shelfwright.services.http import SUBJECT_PARAMETER, TEXT_PARAMETER

# Name templates for single-book, multi-book and unnamed reports.
SINGLE_BOOK_REPORT_FORMAT = "kitap_%d_%s"
MULTI_BOOK_REPORT_FORMAT = "kitaplar_%d_adet_%s"
DEFAULT_REPORT_FORMAT = "kitap_bilgileri_{:%Y%m%d_%H%M%S}"


@dataclass(frozen=True)
class AssetLayout:
    """Directory layout of the file share for publisher sites. Hub sites have no `httpdocs` directory."""

    root: str = r"\\files.example\sites"
    hub: str = "hub.example"
    assets: str = r"assets\zip"


def site_name(domain: Column) -> Column:
    """Return the site's directory name: the domain with every literal `www.` removed."""
    return F.replace(domain, F.lit("www."), F.lit(""))


def asset_path(layout: AssetLayout) -> Column:
    """Build a book's archive directory path, or null if `domain`, `book_id` or `zip_version` is missing."""
    site = site_name(F.col("domain"))
    site_folder = F.when(site == layout.hub, f"{layout.hub}\\{layout.hub}").otherwise(
        F.concat(site, F.lit("\\httpdocs"))
    )
    archive = F.concat_ws("-", "book_id", "zip_version")
    return F.when(
        has_text("domain") & is_set("book_id") & has_text("zip_version"),
        F.concat_ws(
            "\\", F.lit(layout.root), site_folder, F.lit(layout.assets), archive
        ),
    )


def missing_path_inputs() -> Column:
    """List the missing `asset_path` inputs by their catalog column names."""
    return get_matching_rule_names(
        {
            "Domain": ~has_text("domain"),
            "KitapId": is_unset("book_id"),
            "ZipVersiyon": ~has_text("zip_version"),
        }
    )


def report_name(book_count: Column, book_id: Column, timestamp: Column) -> Column:
    """Build a timestamped report name from the book ID for a single book, otherwise the book count."""
    suffix = format_file_timestamp(timestamp)
    return F.when(
        book_count == 1, F.format_string(SINGLE_BOOK_REPORT_FORMAT, book_id, suffix)
    ).otherwise(F.format_string(MULTI_BOOK_REPORT_FORMAT, book_count, suffix))


def model_url(endpoint: str) -> Column:
    """Build the model request URL for a document, with its full text form-encoded.

    These URLs are persisted, so the endpoint must not contain credentials, a query string or a fragment.
    """
    parts = urlsplit(endpoint)
    if "@" in parts.netloc or parts.query or parts.fragment:
        raise ValueError(
            "the model address must not hold credentials, a query or a fragment"
        )
    return F.concat(
        F.lit(f"{endpoint}?{TEXT_PARAMETER}="),
        F.url_encode("question_text"),
        F.lit(f"&{SUBJECT_PARAMETER}="),
        F.col("subject_id").cast("string"),
    )
