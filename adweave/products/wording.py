"""Product title tokenization, model code extraction and spelling normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from adweave.functions.text import normalize_text, word_set
from adweave.operators.skew import with_group_aggregates

# Measurement and packaging units. A number followed by a unit is a size, not a model code.
UNITS = "mm|cm|m|ml|cl|l|mg|g|kg|oz|lb|ft|w|v|mah|gb|tb|pk|pc|pcs|pack"
# A word is treated as a misspelling if a similar word is at least this many times as frequent.
MISSPELLING_FREQUENCY_RATIO = 5

_CODE_HYPHEN_PATTERN = r"(?<=\b[a-z]{1,3})-(?=\d)|(?<=\d)-(?=[a-z]{1,3}\b)"
_SPACE_BEFORE_UNIT_PATTERN = rf"(?<=\d) (?=(?:{UNITS})\b)"
_MODEL_CODE_PATTERN = rf"\A(?!\d\d?\z|(?:19|20)\d\d\z|\d+(?:x\d+)*(?:{UNITS})\z|.*[a-z]{{4}})[a-z]*\d[a-z\d]*\z"
_SPELLCHECK_WORD_PATTERN = r"\A\p{L}{4,40}\z"


def with_title_tokens(titles: DataFrame) -> DataFrame:
    """Add `model` (the title's sorted model codes, or '') and `words` (its remaining distinct tokens).

    A model code contains a digit, has at most three consecutive letters, and is not a size, a year
    or a number below 100. 'HX-900' and 'hx900' normalize to the same code.
    """
    tokens = word_set(
        regexp_replace(
            normalize_text(col("product_title")),
            f"{_CODE_HYPHEN_PATTERN}|{_SPACE_BEFORE_UNIT_PATTERN}",
            "",
        )
    )
    tokenized = titles.withColumn("words", tokens).withColumn(
        "model", F.filter("words", lambda word: word.rlike(_MODEL_CODE_PATTERN))
    )
    return tokenized.withColumn("words", array_except("words", "model")).withColumn(
        "model", array_join("model", " ")
    )


def find_canonical_spellings(vocabulary: DataFrame) -> DataFrame:
    """Map each (`brand`, `word`, `uses`) row to its canonical `spelling` and that spelling's `uses`.

    Two words are similar if deleting at most one letter from each yields the same string of at
    least four letters (symmetric delete matching).
    """
    word = col("word")

    def delete_char_at(index: Column) -> Column:
        return concat(left(word, index), substr(word, index + 2))

    deletion_variants = F.filter(
        transform(sequence(lit(0), length(word)), delete_char_at),
        lambda v: length(v) >= 4,
    )
    variant = explode(
        when(word.rlike(_SPELLCHECK_WORD_PATTERN), deletion_variants).otherwise(
            array(word)
        )
    )
    variants = vocabulary.withColumn("variant", variant)
    original = struct("uses", word.alias("spelling"))
    candidates = with_group_aggregates(
        variants, ["brand", "variant"], {"usual": F.max(original)}
    )
    canonical = when(
        col("usual.uses") >= MISSPELLING_FREQUENCY_RATIO * col("uses"), col("usual")
    ).otherwise(original)
    return (
        candidates.groupBy("brand", "word")
        .agg(F.max(canonical).alias("usual"))
        .select("brand", "word", "usual.*")
    )
