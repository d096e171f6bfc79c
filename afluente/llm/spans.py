"""Remove spans from documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm.batches import iter_slices
from afluente.llm.corpus import DOC_KEY, left_join_on_doc_key, unique_column_name
from afluente.session import ship_package

_SPANS_DDL = "array<struct<start:int,end:int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    content: Column,
    output_col: str,
    min_passage_length: int = 0,
) -> DataFrame:
    """Remove ``spans`` from ``content``, adding the result as ``output_col`` and the merged spans as ``removed_spans``.

    ``spans`` has the ``DOC_KEY`` columns, ``start`` and exclusive ``end``, and may contain duplicates and
    overlaps. Offsets are in code points if ``content`` is text, and in bytes if it is binary. Merged spans
    separated only by whitespace form a passage. A passage is kept if its spans total less than
    ``min_passage_length``, unless it is the entire content.
    """

    def remove_from_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for contents, span_lists in batches:
            yield from (
                _cut(contents[rows], span_lists[rows], min_passage_length)
                for rows in iter_slices(contents)
            )

    ship_package(docs.sparkSession)
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("removed_spans")
    )
    remove_udf = F.arrow_udf(
        remove_from_batches,
        f"runs {_SPANS_DDL}, rest {docs.select(content).dtypes[0][1]}",
    )
    temp_col = unique_column_name(docs, "_cut")
    result_df = left_join_on_doc_key(docs, spans_by_doc).withColumn(
        temp_col, remove_udf(content, "removed_spans")
    )
    return result_df.withColumns(
        {"removed_spans": F.col(temp_col).runs, output_col: F.col(temp_col).rest}
    ).drop(temp_col)


def _cut(contents: pa.Array, spans: pa.Array, min_passage_length: int) -> pa.Array:
    originals = contents.to_pylist()
    runs = [
        _filter_by_passage_length(
            content, _merge_spans(doc_spans or []), min_passage_length
        )
        for content, doc_spans in zip(originals, spans.to_pylist(), strict=True)
    ]
    remaining_contents = pa.array(
        map(_content_outside_spans, originals, runs), contents.type
    )
    return pa.StructArray.from_arrays(
        [pa.array(runs, _SPANS_ARROW_TYPE), remaining_contents], ["runs", "rest"]
    )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    runs = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def _filter_by_passage_length(
    content: str | bytes, runs: list[tuple[int, int]], min_length: int
) -> list[tuple[int, int]]:
    if not _content_outside_spans(content, runs).strip():
        return runs
    passages = []
    for start, end in runs:
        if not (passages and content[passages[-1][-1][1] : start].isspace()):
            passages.append([])
        passages[-1].append((start, end))
    return list(
        chain(
            *(
                passage
                for passage in passages
                if sum(end - start for start, end in passage) >= min_length
            )
        )
    )


def _content_outside_spans(
    content: str | bytes, runs: list[tuple[int, int]]
) -> str | bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(content)]
    return content[:0].join(
        content[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
