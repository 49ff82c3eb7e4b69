"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubward.llm.columns import text_or_empty

# A token is a word, a number with its separators, or a currency, percent or degree sign.
_WORD = r"\p{L}[\p{L}\p{M}]*+"
_FIGURE = r"[0-9]++(?:[.,:/][0-9]++){0,8}"
TOKEN_PATTERN = rf"{_WORD}|{_FIGURE}|[\p{{Sc}}%°]"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, percentage and currency.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years
    mph kph
    ° degree degrees celsius fahrenheit kelvin
    % percent
    $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()

# Separators allowed within a multi-word name or number. Any other punctuation ends it.
RUN_SEPARATOR_PATTERN = r"[\h\v‐‑-]++"
_WORD_END_PATTERN = r"(?![\p{L}\p{M}])"
# A three-letter prefix check rejects most words much faster than trying every number word.
_NUMBER_WORD_PREFIX_PATTERN = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
_NUMBER_WORD_PATTERN = f"(?i:(?={_NUMBER_WORD_PREFIX_PATTERN})(?:{'|'.join(NUMBER_WORDS)})){_WORD_END_PATTERN}"
_AND_PATTERN = f"(?i:(?<=hundred|thousand|million|billion){RUN_SEPARATOR_PATTERN}and)(?={RUN_SEPARATOR_PATTERN}{_NUMBER_WORD_PATTERN})"
_NUMBER_PATTERN = f"(?:{_FIGURE}|{_NUMBER_WORD_PATTERN}(?:{_AND_PATTERN})?+)"
_MIXED_CASE_PATTERN = r"(?=[\p{Ll}\p{M}]*+\p{Lu})(?=[\p{Lu}\p{M}]*+\p{Ll})"
_NAME_PATTERN = f"{_MIXED_CASE_PATTERN}(?!{_NUMBER_WORD_PATTERN}|(?i:{'|'.join(UNITS)}){_WORD_END_PATTERN}){_WORD}"
# Match a full name or number, or else one token. Spaces and plain words are tested first for speed.
_RUN_PATTERN = (
    rf"(?! )(?:(?!{_NUMBER_WORD_PATTERN})\p{{Ll}}++{_WORD_END_PATTERN}"
    f"|{_NAME_PATTERN}(?:{RUN_SEPARATOR_PATTERN}{_NAME_PATTERN})*+|{_NUMBER_PATTERN}(?:{RUN_SEPARATOR_PATTERN}{_NUMBER_PATTERN})*+|{TOKEN_PATTERN})"
)

# Templates encode each placeholder as one of these codes, and each literal word as a negative hash.
NUMBER, UNIT, NAME = 0, 1, 2
_SIGN_BIT = -(2**63)


def tokenize_text(text_column: str, join_runs: bool = False) -> Column:
    """Tokenize a text, normalizing the sharp s to "ss" so that it matches its uppercase form, SS.

    With ``join_runs``, a multi-word name or number becomes a single token.
    """
    normalized = F.replace(text_or_empty(text_column), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(
        normalized, F.lit(_RUN_PATTERN if join_runs else TOKEN_PATTERN), 0
    )


def template_windows(
    texts: DataFrame, width: int, join_runs: bool = False
) -> DataFrame:
    """Return all sliding windows of ``width`` tokens from a DataFrame of ``key`` and ``text``.

    Each row has the ``key`` and ``n_tokens`` of its text, a zero-based ``start``, the lowercased
    ``words``, their template ``codes``, and a ``signature`` to use as a join key. The signature is
    a hash of the codes. A window with over 75% placeholders is too generic as a template, since
    any sequence of numbers would match it, so its signature is a hash of its words instead.
    """
    token_codes = F.zip_with(
        "tokens", "words", lambda token, word: _encode_token(token, word, join_runs)
    )
    templates = (
        texts.select("key", tokenize_text("text", join_runs).alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select("key", "words", token_codes.alias("codes"))
    )
    n_tokens, start = F.size("codes"), F.col("start")
    starts = F.when(n_tokens >= width, F.sequence(F.lit(0), n_tokens - width))
    codes = [F.get("codes", start + offset) for offset in range(width)]
    n_literals = functools.reduce(
        operator.add, (F.shiftrightunsigned(code, 63) for code in codes)
    )
    words = F.slice("words", start + 1, width)
    signature = F.when(4 * n_literals >= width, F.xxhash64(*codes)).otherwise(
        F.xxhash64(words)
    )
    return templates.withColumn("start", F.explode(starts)).select(
        "key",
        n_tokens.alias("n_tokens"),
        "start",
        words.alias("words"),
        F.slice("codes", start + 1, width).alias("codes"),
        signature.alias("signature"),
    )


def _encode_token(token: Column, word: Column, join_runs: bool) -> Column:
    """Encode a token as a placeholder code or a negative hash.

    Mixed-case words count as names in any position, since questions often start with a name.
    """
    word_hash = F.xxhash64(word)

    def is_in(words: list[str], word_hash: Column = word_hash) -> Column:
        """Test membership by hash; Spark searches integer sets several times faster than strings."""
        return word_hash.isin([F.expr(f"xxhash64('{w}')") for w in words])

    if join_runs:
        has_number_prefix = is_in(
            [w[:3] for w in NUMBER_WORDS], F.xxhash64(word.substr(1, 3))
        )
        is_number = has_number_prefix & word.rlike(f"^{_NUMBER_WORD_PATTERN}")
    else:
        is_number = is_in(NUMBER_WORDS)
    return (
        F.when(word.between("0", ":") | is_number, NUMBER)
        .when(is_in(UNITS), UNIT)
        .when((token != word) & (token != F.upper(token)), NAME)
        .otherwise(word_hash.bitwiseOR(F.lit(_SIGN_BIT)))
    )
