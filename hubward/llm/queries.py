"""Queries that run the text operators on full tables with production settings.

Each query takes a SparkSession and a directory with the Parquet tables ``documents`` (``doc_id``,
``text``, ``lang``), ``labels`` (``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``).
It returns metrics and checksums so that results can be audited without the full text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubward.llm.class_model import fit_class_model
from hubward.llm.columns import is_in_fold, text_or_empty
from hubward.llm.decontamination import find_contamination
from hubward.llm.language import fit_languages, identify_languages
from hubward.llm.packing import explode_pieces, pack_documents
from hubward.llm.perplexity import score_documents
from hubward.llm.quality import LineModel, fit_line_model, evaluate_quality
from hubward.llm.repeats import remove_duplicate_substrings
from hubward.llm.sharding import assign_shards
from hubward.llm.simhash import near_duplicate_groups
from hubward.llm.tokens import Vocabulary, count_tokens, tokenizer_path
from hubward.sources.tables import load_table

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1
TOKEN_LIMIT, SEQUENCE_LENGTH = 512, 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_SHARDS, ROW_OVERHEAD_BYTES = 40, 16
MIN_REPEAT_BYTES = 100


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or re-parameterized."""
    return find_contamination(
        _load_documents(spark, sf_dir), load_table(spark, sf_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on six of seven folds.

    ``base_score`` is the unigram baseline, which the model should outperform.
    """
    docs = _load_documents(spark, sf_dir)
    is_held_out = is_in_fold("doc_id", 2, 7)
    model = fit_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, content share and quality filter result."""
    texts = _load_documents(spark, sf_dir).select("doc_id", "text")
    evaluated = evaluate_quality(texts, fit_quality_model(spark, sf_dir))
    metrics = evaluated.withColumn(
        "n_boilerplate_lines", F.size("boilerplate_lines").cast("long")
    )
    return metrics.drop("text", "boilerplate_lines")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id among its near-duplicates."""
    groups = near_duplicate_groups(
        _load_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot in id order, balancing shards by byte size."""
    text_bytes = text_or_empty("text").cast("binary")
    sizes = _load_documents(spark, sf_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sort_keys = [F.col("doc_id"), F.col("text_crc32")]
    return assign_shards(sizes, NUM_SHARDS, F.col("size"), sort_keys).select(
        *sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the token limit."""
    vocabulary = Vocabulary.load(tokenizer_path(TOKENIZER_FILE))
    return count_tokens(_load_documents(spark, sf_dir), vocabulary).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and margin with a model trained on two of three folds.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = _load_documents(spark, sf_dir).withColumn(
        "held_out", is_in_fold("doc_id", 1, 3)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id",
        "held_out",
        F.col("best_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.expr("language <> best_language").alias("rejected"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(_load_documents(spark, sf_dir)).drop("token_ids")


def repeat_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a SHA-256 of the remaining bytes."""
    texts = _load_documents(spark, sf_dir).select("doc_id", "text")
    return remove_duplicate_substrings(texts, MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fit_quality_model(spark: SparkSession, sf_dir: str) -> LineModel:
    """Train the line classifier on the labeled documents in ``sf_dir``."""
    return fit_line_model(
        _load_documents(spark, sf_dir), load_table(spark, sf_dir, "labels")
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids and their checksum."""
    vocabulary = Vocabulary.load(tokenizer_path(TOKENIZER_FILE))
    return explode_pieces(
        pack_documents(docs, vocabulary, END_ID, SEQUENCE_LENGTH)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "documents")
