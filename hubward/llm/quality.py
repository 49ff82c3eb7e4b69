"""Classify lines as content or boilerplate and filter documents by content quality."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.llm.batches import sizes_to_offsets, sanitize_text, with_text_metrics
from hubward.llm.crf import LinearChainCRF, fit_crf
from hubward.llm.lines import N_FEATURES, Lines
from hubward.llm.sampling import sample_per_class
from hubward.llm.stock_lines import find_boilerplate_lines, with_boilerplate_lines
from hubward.sources.folders import materialize

CONTENT, BOILERPLATE = 0, 1
_QUALITY_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, boilerplate_lines ARRAY<INT>"""


@dataclass(frozen=True)
class LineModel:
    """A CRF over line features, including whether a line is a known header, footer or notice.

    ``stock_lines`` holds all known boilerplate lines, as a materialized DataFrame if they exceed
    the collect limit.
    """

    field: LinearChainCRF
    stock_lines: pa.Array | DataFrame


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 1500,
    max_doc_bytes: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LineModel:
    """Train a line classifier from document-level ``quality`` labels (1 = good, 0 = low quality).

    The training set is bounded: ``docs_per_label`` ids per label are sampled by id hash, and only
    texts of up to ``max_doc_bytes`` are used. Line labels are derived from document labels. Every
    line of a low-quality document is boilerplate. In a good document, a line is boilerplate only if
    it duplicates an earlier line or is shared by several otherwise different documents. Only the
    weights are fitted on the sample; shared lines are counted over all of ``docs``.

    Rows with a null id, label or text are excluded from training. Duplicate rows count once, an id
    with both labels is used for both, and an id with several texts uses the minimum. Without
    training data, the model classifies every line as content.
    """
    labeled_ids = labels.filter(F.isnotnull(id_column)).select(
        F.col(id_column).alias("id"),
        (F.col("quality").cast("int") > 0).alias("is_good"),
        F.xxhash64(id_column).alias("draw"),
    )
    sample = (
        docs.filter(F.octet_length(text_column) <= max_doc_bytes)
        .select(F.col(id_column).alias("id"), sanitize_text(text_column).alias("text"))
        .join(
            F.broadcast(
                sample_per_class(labeled_ids, "is_good", docs_per_label, max_classes=2)
            ),
            "id",
        )
        .groupBy("id", "is_good")
        .agg(F.min("text").alias("text"))
    )
    boilerplate = find_boilerplate_lines(docs, text_column)
    if needs_join := isinstance(boilerplate, DataFrame):
        sample = with_boilerplate_lines(
            materialize(sample), boilerplate, "text", "stock"
        )
    sample = sample.toArrow().sort_by([("id", "ascending"), ("is_good", "ascending")])
    lines = Lines(sample["text"].combine_chunks())
    known_lines = (
        sample["stock"].combine_chunks().flatten() if needs_join else boilerplate
    )
    is_low_quality = ~sample["is_good"].to_numpy()[lines.owners]
    targets = np.where(
        is_low_quality | lines.is_duplicate | lines.are_among(known_lines),
        BOILERPLATE,
        CONTENT,
    )
    return LineModel(
        fit_crf(lines.chains(known_lines), targets, N_FEATURES, 2), boilerplate
    )


def evaluate_quality(
    docs: DataFrame,
    model: LineModel,
    min_content_share: float = 0.4,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text_column: str = "text",
) -> DataFrame:
    """Add text metrics, line classifications and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in any 8-gram that occurs more than
    once in the text). ``base_failed`` flags texts with too few words or too many repeated words.

    Lines with at least one word are classified by Viterbi decoding. ``boilerplate_lines`` lists the
    zero-based indices of boilerplate lines among all lines, and ``content_share`` is the fraction
    of ``word_chars`` in content lines. ``kept`` is true if ``base_failed`` is false and
    ``content_share`` is at least ``min_content_share``.

    Null, empty or blank text gets zero for every metric and is not kept. Rows are evaluated
    independently, including duplicates. Input columns are preserved unless an output column has the
    same name. Empty input gives empty output.

    No shuffle is needed unless ``model.stock_lines`` is a DataFrame, which requires a join.
    """
    crf, boilerplate, extra_columns = model.field, model.stock_lines, []
    if isinstance(boilerplate, DataFrame):
        # Reuse an output column name for the joined lines so that the result overwrites them.
        column_name = "boilerplate_lines"
        docs = with_boilerplate_lines(
            docs.drop(column_name), boilerplate, text_column, column_name
        )
        boilerplate, extra_columns = None, [column_name]

    def compute_metrics(
        texts: pa.Array, joined_lines: pa.ListArray | None = None
    ) -> dict:
        lines = Lines(texts)
        counts = lines.text_counts()
        known_lines = boilerplate if joined_lines is None else joined_lines.flatten()
        is_content = crf.decode(lines.chains(known_lines)) == CONTENT
        share = lines.per_text(lines.chars * is_content) / np.maximum(
            counts["word_chars"], 1
        )
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        boilerplate_indices = pa.ListArray.from_arrays(
            sizes_to_offsets(lines.per_text(~is_content)),
            lines.numbers[~is_content].astype(np.int32),
        )
        return counts | {
            "base_failed": failed,
            "kept": ~failed & (share >= min_content_share),
            "content_share": share,
            "boilerplate_lines": boilerplate_indices,
        }

    return with_text_metrics(
        docs, text_column, _QUALITY_SCHEMA, lambda: compute_metrics, extra_columns
    )


def drop_low_quality(
    docs: DataFrame, model: LineModel, text_column: str = "text", **thresholds: float
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving the input schema."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return evaluate_quality(rows, model, **thresholds).filter("kept").select("row.*")
