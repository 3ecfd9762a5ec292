"""Count tokens per field or section, tokenizing each document once as a whole.

Tokenizing sections separately would produce different tokens from those a model sees. Instead, each token's character
span is joined with the section intervals, and tokens that cross a boundary are allocated by an attribution rule.

Sections are passed as an ``array<struct<name, length>>`` column of consecutive text spans, measured in characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from tiercast.functions.columns import bind
from tiercast.llm import corpus
from tiercast.llm.arrays import (
    sizes_to_offsets,
    ranges,
    sizes_to_row_indices,
    run_start_mask,
    slice_batches,
)
from tiercast.llm.encoder import Encoder, broadcast_encoder

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

_SECTIONS_SCHEMA = "array<struct<name: string, length: long>>"
_COUNTS_SCHEMA = "doc_id long, section long, name string, start long, end long, n_tokens double, n_crossing long"


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    vocabulary: str | None = None,
) -> DataFrame:
    """Return one row of token counts per document section.

    Output columns are ``doc_id``, ``section`` (0-based), ``name``, ``start``, ``end``, ``n_tokens`` and ``n_crossing``.

    ``rule`` assigns a token that overlaps several sections to the ``first``, the ``last``, the one with the
    ``majority`` of its characters (the earlier on a tie), or to all in ``proportional`` fractions. ``n_crossing``
    counts such tokens in every section they overlap. A document's ``n_tokens`` always sum to its total token count.

    Text after the last section forms an extra section with a null name. Sections are truncated at the end of the text,
    and null or negative lengths count as 0. A null or empty text without sections yields one empty section. Ids may be
    null or non-unique.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_section_tokens(batch, get_encoder(), rule)
            for batch in slice_batches(batches)
        )

    remainder = array(_make_section(None, F.length(corpus.valid_utf8_text())))
    all_sections = concat(
        coalesce(sections.cast(_SECTIONS_SCHEMA), array()), remainder
    ).alias("sections")
    counts = docs.select(
        corpus.doc_id(), corpus.valid_utf8_text(), all_sections
    ).mapInArrow(count_tokens, _COUNTS_SCHEMA)
    return (
        counts
        if rule == "proportional"
        else counts.withColumn("n_tokens", col("n_tokens").cast("long"))
    )


def sections_from_sentences(text: Column | str = "text") -> Column:
    """Build one section per line or sentence, with trailing whitespace. The first is ``lead``, the rest ``body``."""
    sentences = regexp_extract_all(text, lit(r"(?s).+?(?:[.!?]\s+|\n\s*|\z)"), 0)
    return transform(
        sentences,
        lambda sentence, i: _make_section(
            when(i == 0, "lead").otherwise("body"), F.length(sentence)
        ),
    )


def concat_fields_with_sections(
    *col_names: str, separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and its sections. Each includes its trailing separator; null fields are empty."""
    suffixes = [separator] * (len(col_names) - 1) + [""]
    fields = [
        concat_ws("", corpus.column(name), lit(suffix))
        for name, suffix in zip(col_names, suffixes)
    ]
    return concat(*fields), array(
        *(
            _make_section(name, F.length(field))
            for name, field in zip(col_names, fields)
        )
    )


def sections_from_spans(spans: Column | str) -> Column:
    """Convert ``array<struct<name, start, end>>`` to sections.

    Gaps become unnamed sections, and an overlapping span is truncated where the next one starts.
    """

    def build_sections(sorted_spans: Column) -> Column:
        def make_section_and_gap(span: Column, i: Column) -> Column:
            next_start = get(sorted_spans, i + 1)["start"]
            end = greatest(span["start"], least(span["end"], next_start))
            return array(
                _make_section(span["name"], end - span["start"]),
                _make_section(None, next_start - end),
            )

        sections = array_prepend(
            flatten(transform(sorted_spans, make_section_and_gap)),
            _make_section(None, get(sorted_spans, 0)["start"]),
        )
        return F.filter(
            sections,
            lambda section: section["name"].isNotNull() | (section["length"] > 0),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[field].alias(field) for field in ("start", "end", "name"))
        ),
    )
    return bind(
        sort_array(F.filter(sortable_spans, lambda span: span["start"] >= 0)),
        build_sections,
    )


def _make_section(name: Column | str | None, length: Column) -> Column:
    return struct(
        lit(name).cast("string").alias("name"), length.cast("long").alias("length")
    )


def _count_section_tokens(
    batch: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    token_starts, token_ends, text_offsets = encoder.spans(batch["text"])
    n_sections = batch["sections"].value_lengths().to_numpy()
    names, lengths = batch["sections"].flatten().flatten()
    row_idx = sizes_to_row_indices(n_sections)
    section_idx = ranges(0, n_sections)
    n_chars = np.diff(text_offsets)[row_idx]
    offsets = sizes_to_offsets(np.clip(lengths.fill_null(0).to_numpy(), 0, n_chars))
    doc_starts = offsets[sizes_to_offsets(n_sections)[row_idx]]
    starts = np.minimum(offsets[:-1] - doc_starts, n_chars)
    ends = np.minimum(offsets[1:] - doc_starts, n_chars)

    n_tokens, n_crossing = _allocate_tokens(
        token_starts,
        token_ends,
        starts + text_offsets[row_idx],
        ends + text_offsets[row_idx],
        rule,
    )
    columns = {
        "doc_id": batch["doc_id"].take(row_idx),
        "section": section_idx,
        "name": names,
        "start": starts,
        "end": ends,
    }
    is_empty_remainder = (
        (section_idx == n_sections[row_idx] - 1) & (section_idx > 0) & (starts == ends)
    )
    counts = pa.record_batch(
        {**columns, "n_tokens": n_tokens, "n_crossing": n_crossing}
    )
    return counts.filter(pa.array(~is_empty_remainder))


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Join sorted token spans with sorted, contiguous sections; return token and crossing-token counts per section."""
    first_section = np.searchsorted(ends, token_starts, "right")
    is_crossing = token_ends > ends[first_section]
    n_contained = np.bincount(first_section[~is_crossing], minlength=len(ends))

    token_starts = token_starts[is_crossing]
    token_ends = token_ends[is_crossing]
    first_section = first_section[is_crossing]
    n_spanned = np.searchsorted(ends, token_ends) - first_section + 1
    token_idx = sizes_to_row_indices(n_spanned)
    section_idx = ranges(first_section, n_spanned)
    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    token_idx = token_idx[overlap > 0]
    section_idx = section_idx[overlap > 0]
    overlap = overlap[overlap > 0]
    if rule == "proportional":
        n_allocated = np.bincount(
            section_idx, overlap / (token_ends - token_starts)[token_idx], len(ends)
        )
    else:
        sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[
            rule
        ]
        n_allocated = np.bincount(
            section_idx[np.lexsort((sort_key, token_idx))][run_start_mask(token_idx)],
            minlength=len(ends),
        )
    return (n_contained + n_allocated).astype(np.float64), np.bincount(
        section_idx, minlength=len(ends)
    )
