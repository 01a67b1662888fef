"""Text normalisation and tokenization for string matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "áàâãéêíóôõúüç"
_UNACCENTED = "aaaaeeiooouuc"


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text, then collapse and trim whitespace. Accents and Unicode form are preserved."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, removing punctuation and both precomposed and combining accents."""
    unaccented = translate(
        regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)
