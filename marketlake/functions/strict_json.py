"""Strict JSON parsing that rejects truncated documents and trailing content.

On its own, ``from_json`` ignores content after the first value, returns partial results for
malformed documents and coerces numbers to strings if the schema asks for them. All three cases
must be detected when parsing captured network traffic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Captures everything up to the next unquoted NaN value, skipping over string literals.
_BARE_NAN_PATTERN = (
    r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)(?<=[\s\[,:])NaN(?=[\s\],}])'
)


def parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` into a one-element array, or an empty array unless it is one valid JSON value.

    Exploding the array parses each document once, regardless of the number of downstream filters.
    """
    # Trailing content cannot be valid in both a one-element array and an object, so check both.
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.when(is_single_value, F.concat(F.lit('{"value":'), text, F.lit("}")))
    parsed = F.from_json(
        wrapped, f"value {schema}, broken string", _STRICT_JSON_OPTIONS
    )
    return F.filter(
        F.array(parsed), lambda doc: doc.broken.isNull() & doc.value.isNotNull()
    ).value


def string_value(variant: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def number_value(variant: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including quoted numbers."""
    is_numeric = F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, variant.try_cast("double"))


def nan_placeholder(text: Column) -> Column:
    """Build a long integer sentinel from the text's hash to avoid collisions with its content."""
    return F.concat(F.lit("9" * 20), F.conv(F.hex(F.xxhash64(text)), 16, 10))


def replace_bare_nan(text: Column, placeholder: Column) -> Column:
    """Replace unquoted NaN values with ``placeholder`` to get valid JSON. Strings are unchanged."""
    return F.regexp_replace(
        text, F.lit(_BARE_NAN_PATTERN), F.concat(F.lit("$1 "), placeholder)
    )
