"""Score documents with a class-based bigram model that supports any vocabulary size."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.llm.batches import sizes_to_offsets, sanitize_text, segment_sums
from hubward.llm.class_model import DEFAULT_COMMON_WORDS, ClassModel
from hubward.llm.lexicon import (
    Lexicon,
    build_top_frequency_filter,
    iter_class_transitions,
    look_up_words,
)

_PARTIAL_SCORE_SCHEMA = """
    doc_id BIGINT, n_known BIGINT, word_score DOUBLE, n_tokens BIGINT, class_score DOUBLE"""


def score_documents(
    docs: DataFrame,
    model: ClassModel,
    common_words: int = DEFAULT_COMMON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's log10 probability (``score``) and ``perplexity`` under the model.

    Also returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training) and ``unigram_score``, a baseline log10 probability from an add-one smoothed unigram
    model.

    At most ``common_words`` short words are sent to each task. All other words get their exact
    counts and classes from a join, with frequent out-of-vocabulary words salted, so
    ``common_words`` does not affect the result.

    Null or empty text is scored as the end token alone. Rows are scored independently, including
    those with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    is_common = build_top_frequency_filter(model.words, "word", common_words)
    common = model.words.filter(is_common).toArrow()
    rare = model.words.filter(~is_common)
    lexicon = Lexicon(model.units, model.unit_classes, common, rare)
    log_factors = model.tables.log_factors

    def add_class_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, prev_classes, curr_classes in iter_class_transitions(batch):
                chunk = batch[row_slice].drop_columns(["classes", "moves"])
                offsets = sizes_to_offsets(chunk["n_tokens"].to_numpy())
                scores = segment_sums(log_factors[prev_classes, curr_classes], offsets)
                yield chunk.append_column("class_score", pa.array(scores))

    texts = docs.select(F.col(id_column).cast("long"), sanitize_text(text_column))
    partial_scores = (
        look_up_words(texts.toDF("doc_id", "text"), lexicon)
        .withColumn("n_tokens", F.length("classes").cast("long") + 1)
        .mapInArrow(add_class_scores, _PARTIAL_SCORE_SCHEMA)
    )
    has_end_token = int(model.n_texts > 0)
    unigram_total = model.n_tokens + model.n_distinct_words + has_end_token + 1
    unigram_offset = math.log10(model.n_texts + 1) - F.col("n_tokens") * math.log10(
        unigram_total
    )
    scores = partial_scores.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + has_end_token).alias("n_known"),
        (F.col("word_score") + unigram_offset).alias("unigram_score"),
        (F.col("word_score") + F.col("class_score")).alias("score"),
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
