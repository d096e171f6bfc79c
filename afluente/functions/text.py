"""Accent folding, slugs and filesystem-safe names."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from afluente.session import ship_package

WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_UNSAFE_CHARACTERS = r"/\\:\x00-\x1f"


def fold_accents(text: Column | str) -> Column:
    """Normalize to NFKD and strip combining marks: ``n\u00ba \ufb01nal \u00e9`` becomes ``no final e``.

    Spark has no built-in Unicode normalization, and a call into Java blocks filter pushdown. This is
    therefore an Arrow UDF, which only processes non-ASCII values.
    """
    ship_package(SparkSession.active())
    return F.arrow_udf(_fold_column, StringType())(text)


def fold_accents_array(texts: Column | str) -> Column:
    """Apply ``fold_accents`` to each array element. Spark does not allow UDFs inside higher-order functions."""
    ship_package(SparkSession.active())
    return F.arrow_udf(_fold_accents_arrow_lists, ArrayType(StringType()))(texts)


def join_with_underscores(text: Column | str) -> Column:
    """Join the alphanumeric runs in ``text`` with underscores; null if there are none."""
    joined = F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
    return F.nullif(joined, F.lit(""))


def slug(text: Column | str) -> Column:
    """Convert free text to a folder or table name, preserving case; null if the result is empty."""
    return join_with_underscores(fold_accents(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITESPACE)), F.lit(""))


def safe_segment(name: Column | str) -> Column:
    """Sanitize ``name`` into a single non-hidden path segment, keeping distinct names distinct.

    Safe names are unchanged. A name that is empty, hidden, too long or open to path traversal
    is sanitized and prefixed with its hash; the extension is preserved.
    """
    is_safe = F.rlike(name, F.lit(rf"\A(?![_.])[^{_UNSAFE_CHARACTERS}]+\z")) & (
        F.octet_length(name) <= 200
    )
    sanitized = F.right(
        F.regexp_replace(name, f"[{_UNSAFE_CHARACTERS}]", "_"), F.lit(45)
    )
    escaped = F.concat(F.substring(F.md5(name), 1, 16), F.lit("-"), sanitized)
    return F.call_function("if", is_safe, name, escaped)


def fold_text(text: str) -> str:
    """Pure-Python equivalent of ``fold_accents`` for a single string."""
    return re.sub(
        r"[^\x00-\x7f]", _strip_combining_mark, unicodedata.normalize("NFKD", text)
    )


def _fold_column(texts: pa.Array) -> pa.Array:
    non_ascii_mask = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
    folded = pa.array(
        [fold_text(text) for text in texts.filter(non_ascii_mask).to_pylist()],
        texts.type,
    )
    return pc.replace_with_mask(texts, non_ascii_mask, folded)


def _fold_accents_arrow_lists(lists: pa.Array) -> pa.Array:
    offsets = np.append(0, np.cumsum(lists.value_lengths().fill_null(0)))
    return pa.ListArray.from_arrays(
        offsets, _fold_column(lists.flatten()), mask=lists.is_null()
    )


def _strip_combining_mark(match: re.Match) -> str:
    return "" if unicodedata.combining(match[0]) else match[0]


def to_folder_name(name: str) -> str:
    """Slugify a user-supplied job name. Raise ``ValueError`` if it has no alphanumeric characters."""
    words = re.findall(r"[^\W_]+", fold_text(name))
    if not words:
        raise ValueError(f"{name!r} has no letter or number to name a folder with")
    return "_".join(words)
