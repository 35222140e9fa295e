"""Strict parsing of JSON text containing a single array of objects or a single object."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.text import quoted
from starlens.sources.schemas import Table

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = "_seal"


def _parse_array(text: Column | str, element_type: str) -> Column:
    """Parse a JSON array, returning null unless the whole text is one array of objects.

    ``from_json`` alone accepts a bare object and ignores content after the first value. To detect
    this, the text is wrapped in two sentinels containing its hash. Both parse in the expected
    positions only if the text is a single complete array.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'[{{"{_SENTINEL_FIELD}":"'), digest, F.lit('"}]'))
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"parts array<array<{element_type}>>, corrupt string"

    def unwrap(document: Column) -> Column:
        parts = document["parts"]
        start_sentinel, elements, end_sentinel = (
            F.get(parts, position) for position in range(3)
        )
        is_valid = (
            document["corrupt"].isNull()
            & (F.size(parts) == 3)
            & (
                F.get(start_sentinel, 0)[_SENTINEL_FIELD]
                == F.get(end_sentinel, 0)[_SENTINEL_FIELD]
            )
            & F.forall(elements, F.isnotnull)
        )
        return F.when(is_valid, elements)

    # Transform a one-element array so the JSON is parsed once, not once per reference in unwrap.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def parse_records(json_col: str, table: Table) -> Column:
    """Parse a JSON array into structs of the table's fields; return null for invalid JSON.

    Values are read as strings so that one type mismatch doesn't invalidate the whole file.
    """
    element_type = f"struct<{_build_string_schema([*table.labels, _SENTINEL_FIELD])}>"
    return _parse_with_exact_keys(
        F.col(json_col), table, lambda source: _parse_array(source, element_type)
    )


def parse_object(text: Column, table: Table) -> Column:
    """Parse the leading JSON object into a struct of the table's fields, read as strings.

    The additional ``corrupt`` field is null unless the object is invalid.
    """
    schema = _build_string_schema([*table.labels, "corrupt"])
    return _parse_with_exact_keys(
        text,
        table,
        lambda source: F.array(F.from_json(source, schema, _STRICT_JSON_OPTIONS)),
    )[0]


def _build_string_schema(names: list[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def _parse_with_exact_keys(
    text: Column, table: Table, parse: Callable[[Column], Column]
) -> Column:
    """Parse JSON into an array of structs, reparsing if a bigint field may have lost precision.

    An unquoted number with a decimal point or an exponent is converted to a string via a double.
    """
    bigint_keys = [field.label for field in table.fields if field.type == "bigint"]
    if not bigint_keys:
        return parse(text)
    quoted_json = F.regexp_replace(
        text, rf'("(?:{"|".join(bigint_keys)})"\s*:\s*)([-+.\deE]+)', '$1"$2"'
    )

    def has_large_double(record: Column) -> Column:
        return F.concat_ws(" ", *(record[key] for key in bigint_keys)).contains("E1")

    def reparse_if_lossy(records: Column) -> Column:
        return F.when(
            F.exists(records, has_large_double), parse(quoted_json)
        ).otherwise(records)

    return F.transform(F.array(parse(text)), reparse_if_lossy)[0]


def record_field_names(json_col: str) -> Column:
    """Return the field names of each object in a JSON array, or null for invalid JSON."""
    return F.transform(_parse_array(json_col, "map<string,string>"), F.map_keys)
