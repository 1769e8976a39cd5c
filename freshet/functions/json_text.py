"""Defensive parsing of JSON with an unreliable schema and inconsistent key casing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_contains_key,
    map_entries,
    reverse,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences."""
    return make_valid_utf8(payload.cast("string"))


def _parse_strict_object(text: Column) -> Column:
    """Parse the text to a map if it is exactly one complete JSON object; otherwise return null.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with a sentinel object, which must parse as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))

    def extract_if_valid(objects: Column) -> Column:
        return when(map_contains_key(get(objects, 1), sentinel), get(objects, 0))

    elements = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
    return transform(array(elements), extract_if_valid)[0]


def is_whole_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object; never null."""
    return _parse_strict_object(text).isNotNull()


def parse_object_fields(text: Column) -> Column:
    """Parse a complete JSON object to (key, text) structs in reverse order; null for other input.

    ASCII letters in the keys are lowercased.
    """

    def normalize_entry(entry: Column) -> Column:
        key = translate(entry["key"], ascii_uppercase, ascii_lowercase)
        return struct(key.alias("key"), entry["value"].alias("text"))

    return reverse(transform(map_entries(_parse_strict_object(text)), normalize_entry))


def field(fields: Column, key: str) -> Column:
    """Look up a lowercase key in ``parse_object_fields`` output, using its last occurrence."""
    return get(fields, array_position(fields["key"], key).cast("int") - 1)["text"]
