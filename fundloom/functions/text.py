"""Column expressions for article text and JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def article_text(
    title: ColumnOrName = "title",
    description: ColumnOrName = "desc",
    null_text: str = "",
) -> Column:
    """Concatenate the title and description with a space, replacing nulls with ``null_text``."""
    placeholder = F.lit(null_text)
    return F.concat(
        F.coalesce(title, placeholder), F.lit(" "), F.coalesce(description, placeholder)
    )


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return as_column(text).rlike(r"\P{IsWhite_Space}")


def count_occurrences(text: ColumnOrName, phrase: ColumnOrName) -> Column:
    """Count non-overlapping occurrences of a literal phrase, scanning from left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, phrase))
    return F.try_divide(removed_bytes, F.octet_length(phrase)).cast("bigint")


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse the given fields, or return null unless the text is exactly one JSON object.

    ``from_json`` ignores anything after the first value and cannot distinguish ``{}`` from malformed
    input. The text is therefore wrapped in an array and followed by a sentinel, which is only parsed
    if the object is complete and has no trailing content. The sentinel holds the hash of the text,
    so the text cannot contain it.
    """
    digest = F.sha2(text, 256)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"_end":"'), digest, F.lit('"}]'))
    values = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _end string>>", _STRICT_JSON_OPTIONS
    )

    def extract_object(parsed: Column) -> Column:
        has_sentinel = F.get(parsed, 1)["_end"] == digest
        return F.when((F.size(parsed) == 2) & has_sentinel, F.get(parsed, 0))

    # Bind the parsed array to a lambda variable so it is parsed once rather than at each reference.
    return F.transform(F.array(values), extract_object)[0]


def outlet_name(source: ColumnOrName) -> Column:
    """Return the ``name`` field if the source is a JSON object, otherwise the source unchanged."""
    source = as_column(source)
    parsed = F.when(source.rlike(r"\A\s*\{"), parse_json_object(source, "name string"))
    return F.when(parsed.isNull(), source).otherwise(parsed["name"])
