"""Classify files by name: their format, whether to skip them, and their merge group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from afluente.functions import urls
from afluente.functions.text import (
    blank_to_null,
    fold_accents,
    fold_text,
    join_with_underscores,
)

# File formats, identified by extension.
WORKBOOK_FORMATS = ("xlsx", "xls", "ods")
TABLE_FORMATS = ("csv", *WORKBOOK_FORMATS)
SUPPORTED_FORMATS = (*TABLE_FORMATS, "zip")

# Source kinds, the data dictionary keyword and the fallback group for files without a usable name.
# These values must match existing manifests and outputs.
KIND_ARCHIVE = "arquivo_zip"
KIND_TABLE_FILE = "arquivo_tabular"
KIND_FTP_FOLDER = "ftp_pasta"
KIND_HTTP_LISTING = "http_pagina"
DICTIONARY_KEYWORD = "dicionario"
NO_GROUP = "SEM_GRUPO"

# Matches the monthly files of a series: pda-<series>-<subject>[-...]-<yyyyMM>.
_MONTHLY_NAME_PATTERN = (
    r"(?s)\A_*[pP][dD][aA]_+([^_]+)_+([^_]+)_(?:.*_)?(\p{Nd}{4})\p{Nd}{2}_*\z"
)
_LAST_TOKEN_PATTERN = r"(?<![^_])[^_]++(?=_*\z)"


def file_format(path: Column | str) -> Column:
    """Return the lowercase extension of the last path segment, without the dot."""
    return F.substr(urls.suffix(urls.last_segment(path)), F.lit(2))


def is_supported(name: Column | str) -> Column:
    """Check whether a file name has a supported tabular or ZIP extension."""
    return F.rlike(name, F.lit(rf"(?is).\.(?:{'|'.join(SUPPORTED_FORMATS)})\z"))


def is_dictionary(path: Column | str) -> Column:
    """Check whether the file is a data dictionary rather than a data file. Directory names are ignored."""
    return F.contains(
        F.lower(fold_accents(urls.stem(urls.last_segment(path)))),
        F.lit(DICTIONARY_KEYWORD),
    )


def is_dictionary_name(name: str) -> bool:
    """Pure-Python equivalent of ``is_dictionary`` for a single file name."""
    return DICTIONARY_KEYWORD in fold_text(urls.split_name(name)[0]).lower()


def source_kind(url: Column | str) -> Column:
    """Classify a URL as an archive, table file, FTP folder or HTTP listing; null unless it is HTTP(S) or FTP."""
    name = urls.url_name(url)
    kind = (
        F.when(urls.suffix(name) == ".zip", KIND_ARCHIVE)
        .when(is_supported(name), KIND_TABLE_FILE)
        .when(urls.scheme(url) == "ftp", KIND_FTP_FOLDER)
        .otherwise(KIND_HTTP_LISTING)
    )
    return F.when(urls.scheme(url).isin("http", "https", "ftp"), kind)


def group_key(name: Column | str, default: Column | str | None = None) -> Column:
    """Return the merge group key for a file.

    A non-blank ``default`` takes precedence. Otherwise the monthly files of a series are grouped by year
    (``pda-117-rcc-202305.csv`` maps to ``117_RCC_2023``), and any other file is grouped by the last
    token of its stem (``SV_202401_HOSP_DET.zip`` maps to ``DET``).
    """
    normalized_stem = F.translate(
        fold_accents(urls.stem(urls.last_segment(name))), "-", "_"
    )
    # All hyphens were replaced above, so joining the yearly key with hyphens makes it match as a single token.
    last_token = F.regexp_substr(
        F.regexp_replace(normalized_stem, _MONTHLY_NAME_PATTERN, "$1-$2-$3"),
        F.lit(_LAST_TOKEN_PATTERN),
    )
    derived_key = F.coalesce(
        F.upper(F.translate(last_token, "-", "_")), F.lit(NO_GROUP)
    )
    return (
        derived_key
        if default is None
        else F.coalesce(blank_to_null(default), derived_key)
    )


def group_slug(group: Column | str) -> Column:
    """Return a group's output name. Groups that differ only in case, accents or separators share a slug."""
    return _slugify_folded(fold_accents(group))


def group_key_and_slug(
    name: Column | str, default: Column | str
) -> tuple[Column, Column]:
    """Return ``group_key`` and its ``group_slug``. Derived keys are already accent-folded, so one pass is enough."""
    explicit_key = blank_to_null(default)
    derived_key = group_key(name)
    return F.coalesce(explicit_key, derived_key), _slugify_folded(
        F.coalesce(fold_accents(explicit_key), derived_key)
    )


def _slugify_folded(folded: Column) -> Column:
    return F.coalesce(join_with_underscores(F.upper(folded)), F.lit(NO_GROUP))
