"""Identify a text's language by finding the dictionary that compresses it best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubward.errors import require_at_least
from hubward.llm.batches import MetricsFunction, sanitize_text, with_text_metrics
from hubward.llm.sampling import sample_per_class

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 400
# Compress in independent blocks so that a long text does not act as its own dictionary.
_BLOCK_BYTES = 2048
_MIN_MATCH_BYTES = 5
# Replace non-letter ASCII characters with spaces, since they carry no language signal.
_LETTERS_ONLY_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One zstandard raw-content dictionary (plain sample text) per language."""

    dictionaries: dict[str, bytes]


def fit_languages(
    labelled: DataFrame,
    excerpts_per_language: int = 400,
    max_languages: int = 256,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Build a dictionary for each language from a bounded sample of labelled texts.

    The text hash selects ``excerpts_per_language`` distinct texts and the offset of a
    400-character excerpt in each. To bound the model size, more than ``max_languages`` labels
    raises an error. Rows with a null label or no letters are skipped, duplicates count once, and
    other columns are ignored. Empty input produces a model with no languages.
    """
    require_at_least(1, excerpts_per_language=excerpts_per_language)
    texts_df = labelled.select(
        F.col(language_column).cast("string"), sanitize_text(text_column)
    )
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1)))
        + 1
    )
    excerpts = (
        texts_df.toDF("language", "text")
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .select("language", text_hash, F.substring("text", start, _EXCERPT_CHARS))
        .toDF("language", "draw", "excerpt")
    )
    sample = sample_per_class(
        excerpts, "language", excerpts_per_language, max_languages
    ).toArrow()
    sample = sample.sort_by([("language", "ascending"), ("draw", "ascending")])
    texts_by_language: dict[str, list[bytes]] = {}
    for language, text in zip(
        sample["language"].to_pylist(), _normalize_texts(sample["excerpt"]), strict=True
    ):
        texts_by_language.setdefault(language, []).append(text)
    return LanguageModel(
        {language: b" ".join(texts) for language, texts in texts_by_language.items()}
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Add ``best_language``, ``margin`` and ``language`` columns based on each full text.

    Each text is lowercased and stripped of non-letter ASCII characters and duplicate words, which
    compress equally well with any dictionary. It is then compressed with every dictionary.
    ``best_language`` gives the smallest output, with ties broken alphabetically. ``margin``, from
    0 to 1, is the relative size reduction over the runner-up, or over an empty dictionary if the
    model has only one language. ``language`` is the best language, or ``und`` if the margin is
    below ``min_margin``. No shuffle is required.

    Both language columns are ``und``, with margin 0, if the text is null or has no letters, or if
    the model has no languages. Rows are scored independently, including duplicates. Other columns
    are preserved unless they share an output column's name. Empty input produces empty output.
    """
    languages = sorted(model.dictionaries)
    labels = np.array(languages or [UNDETERMINED], object)
    dictionaries = [model.dictionaries[language] for language in languages]
    dictionaries += [b""] * (2 - len(dictionaries))

    def build_metrics_fn() -> MetricsFunction:
        compressors = [_build_compressor(dictionary) for dictionary in dictionaries]

        def compute_metrics(texts: pa.Array) -> dict:
            normalized = _normalize_texts(texts)
            sizes = np.array(
                [
                    [_size(text, compressor) for text in normalized]
                    for compressor in compressors
                ]
            )
            best_indices = sizes[: len(labels)].argmin(axis=0)
            text_indices = np.arange(len(texts))
            best_sizes = sizes[best_indices, text_indices]
            sizes[best_indices, text_indices] = np.iinfo(sizes.dtype).max
            margin = (sizes.min(axis=0) - best_sizes) / np.maximum(sizes.min(axis=0), 1)

            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            margin = np.where(has_letter, np.maximum(margin, 0), 0)
            best_language = np.where(has_letter, labels[best_indices], UNDETERMINED)
            accepted_language = np.where(
                margin >= min_margin, best_language, UNDETERMINED
            )
            return {
                "best_language": best_language,
                "margin": margin,
                "language": accepted_language,
            }

        return compute_metrics

    metrics_schema = "best_language STRING, margin DOUBLE, language STRING"
    return with_text_metrics(docs, text_column, metrics_schema, build_metrics_fn)


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    distinct_words = (
        dict.fromkeys(text.translate(_LETTERS_ONLY_TABLE).split())
        for text in lowercased
    )
    return [b" ".join([b"", *words, b""]) for words in distinct_words]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor for one dictionary, with fixed parameters and minimal frame headers.

    The fast strategy with a target length leaves literals uncompressed. With entropy-coded
    literals, short matches would save almost nothing and sizes would barely differ by language.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_MIN_MATCH_BYTES,
        hash_log=17,
        window_log=20,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    block_starts = range(0, len(text), _BLOCK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _BLOCK_BYTES]))
        for start in block_starts
    )
