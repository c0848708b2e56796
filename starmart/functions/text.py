"""String normalisation for names, codes and lists."""

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
    upper,
    when,
)


def city_name(text: Column | str) -> Column:
    """Convert to title case with only spaces as word boundaries, e.g. "Mogi-guaçu", "D'oeste"."""
    return initcap(text)


def normalize_state_code(text: Column | str) -> Column:
    """Convert to uppercase without trimming whitespace."""
    return upper(text)


def replace_values(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive matches; other values and nulls pass through."""
    result = value
    for old, new in replacements.items():
        result = when(value == old, new).otherwise(result)
    return result


def concat_sorted(values: Column, separator: str = ", ") -> Column:
    """Concatenate array elements in code point order. Empty or null arrays yield an empty string."""
    return concat_ws(separator, sort_array(values))


def spelling_key(text: Column | str) -> Column:
    """Build a match key by normalising case, accents, Unicode form, hyphens and spacing.

    Spark has no Unicode normalisation, so that step uses an Arrow UDF. Apply it to distinct values.
    """

    @arrow_udf("string")
    def normalize_nfd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    unaccented = regexp_replace(normalize_nfd(lower(text)), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, "[ -]+", " "))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase, NFC-normalised runs of letters, combining marks and digits."""

    @arrow_udf("string")
    def normalize_nfc(values: pa.Array) -> pa.Array:
        return pa.array(
            [v and unicodedata.normalize("NFC", v) for v in values.to_pylist()], "str"
        )

    return regexp_extract_all(
        normalize_nfc(lower(text)), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0
    )
