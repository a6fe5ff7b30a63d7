"""Remove word spans from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.arrays import chunks, merge_intervals, offsets
from millrace.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    limit_arrow_batch_size,
    temp_column_name,
)
from millrace.llm.words import Words, split_words

# A span is a half-open range ``[start, end)`` of zero-based word positions in a document.
SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
EDIT_TYPE = pa.struct(
    [
        ("text", pa.binary()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)


def remove_spans(
    docs: DataFrame, spans: DataFrame, report: str | None = None
) -> DataFrame:
    """Remove the words covered by ``spans``, which may overlap, from the ``text`` column of ``docs``.

    Whitespace following a span is also removed; all other text is preserved. Null texts stay null, and a text with all
    its words removed becomes empty. No rows are dropped and other columns are unchanged. ``report`` names a column to
    add or replace, containing the original ``n_words``, ``n_removed`` and the merged ``spans``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    key_col = temp_column_name()
    spans_col = temp_column_name()
    edit_col = temp_column_name()
    doc_spans = spans.groupBy(F.struct(*DOCUMENT_KEY_COLUMNS).alias(key_col)).agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    # Mark as nondeterministic, or a filter on the report would duplicate the UDF and need a second worker per task.
    remove_udf = F.arrow_udf(
        _remove_spans_from_batch, from_arrow_type(EDIT_TYPE)
    ).asNondeterministic()
    edited = docs.join(doc_spans, document_key() == F.col(key_col), "left").withColumn(
        edit_col, remove_udf("text", spans_col)
    )
    output_cols = {"text": F.coalesce(F.col(edit_col)["text"].cast("string"), "text")}
    if report:
        output_cols[report] = F.col(edit_col).dropFields("text")
    return edited.withColumns(output_cols).drop(key_col, spans_col, edit_col)


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    edits = map(
        _remove_spans_from_chunk,
        chunks([pa.record_batch({"text": texts, "spans": spans})]),
    )
    return pa.concat_arrays([pa.array([], EDIT_TYPE), *edits])


def _remove_spans_from_chunk(chunk: pa.RecordBatch) -> pa.Array:
    """Return an ``EDIT_TYPE`` struct for each row. Its text is null if nothing was removed."""
    words = split_words(chunk["text"])
    spans = chunk["spans"].flatten()
    rows = np.repeat(np.arange(len(chunk)), chunk["spans"].value_lengths().fill_null(0))
    rows, starts, ends = merge_intervals(
        rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
    bounds = offsets(np.bincount(rows, minlength=len(chunk)))
    texts = [
        (
            _remove_spans_from_text(words, row, starts[lo:hi], ends[lo:hi])
            if hi > lo
            else None
        )
        for row, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
    ]
    n_removed = np.diff(offsets(ends - starts)[bounds])
    merged_spans = pa.ListArray.from_arrays(
        bounds.astype(np.int32),
        pa.StructArray.from_arrays([starts, ends], fields=SPAN_TYPE),
    )
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()), words.counts, n_removed, merged_spans],
        fields=EDIT_TYPE,
    )


def _remove_spans_from_text(
    words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    text_end = words.byte_bounds[row + 1] - 1
    word_offsets = np.append(
        words.begin[words.bounds[row] : words.bounds[row + 1]], text_end
    )
    retained_ranges = zip(
        [words.byte_bounds[row], *word_offsets[ends]],
        [*word_offsets[starts], text_end],
        strict=True,
    )
    text = b"".join(words.data[start:end] for start, end in retained_ranges)
    return text.rstrip() if word_offsets[ends[-1]] == text_end else text
