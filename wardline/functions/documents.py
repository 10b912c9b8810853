"""Expressions for parsing and validating whole JSON documents stored in a string column.

A document is *valid* if it is an array of objects (one per record) or a single object. A
whitespace-only document has no records. Anything else is *corrupt*.

Each expression references its parser only once, so Catalyst inlining cannot cause repeated parsing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from wardline.schema import FIELDS, build_schema

_WHITESPACE = " \t\r\n"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Scans from colon to colon, which is several times faster than attempting a match at every character.
_HAS_UNQUOTED_FLOAT = (
    r"""^(?:[^:]*:(?: ?"|(?<=\d:)|(?!\s*(?:-?\d+[.eE]|-0))))*+[^:]*:"""
)
_UNQUOTED_FLOAT = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-0"
_AFTER_FEED_FIELD = "|".join(f'(?<="{name}")' for name in FIELDS)
_FIELD_WITH_UNQUOTED_FLOAT = (
    rf'"(?=\s*:\s*-?\d)(?:{_AFTER_FEED_FIELD})(\s*:\s*)({_UNQUOTED_FLOAT})(?=\s*[,}}])'
)

# Matches up to and including the next brace outside a string literal.
_UP_TO_NEXT_BRACE = r"""\G(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]"""


def _quote_floats(document: Column) -> Column:
    """Quote unquoted floats in feed fields to preserve their original formatting.

    Spark would otherwise reformat them: 7.50 as '7.5' and 18350127.0 as '1.8350127E7'.
    """
    quoted = F.regexp_replace(document, _FIELD_WITH_UNQUOTED_FLOAT, '"$1"$2"')
    return F.when(document.rlike(_HAS_UNQUOTED_FLOAT), quoted).otherwise(document)


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return `value` if it satisfies `condition`, else null, evaluating `value` only once."""
    return F.transform(F.array(value), lambda x: F.when(condition(x), x))[0]


def _wrap_in_array(col_name: str, text: Column) -> Column:
    """Wrap `text` in square brackets if the document in `col_name` is a single object."""
    is_object = F.ltrim(col_name, F.lit(_WHITESPACE)).startswith("{")
    return F.when(is_object, F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)


def _parse_json_array(
    col_name: str, record_type: DataType, text: Column | None = None
) -> Column:
    """Parse the document, or its rewritten `text`, as an array of `record_type`. Return null if invalid.

    After a syntax error inside a value, Spark may skip ahead and return a partial result. It reports
    the error only for a top-level object, so the array is wrapped in an envelope object before parsing.
    """
    json_array = _wrap_in_array(col_name, F.col(col_name) if text is None else text)
    envelope_schema = build_schema(
        {"records": ArrayType(record_type), "error": StringType()}
    )
    parsed = F.from_json(
        F.concat(F.lit('{"records":'), json_array, F.lit("}")),
        envelope_schema,
        _PARSER_OPTIONS,
    )
    return _null_unless(
        parsed,
        lambda result: result["error"].isNull()
        & F.forall(result["records"], F.isnotnull),
    )["records"]


def _string_struct(fields: Sequence[str]) -> DataType:
    return build_schema(dict.fromkeys(fields, StringType()))


def records(col_name: str, fields: Sequence[str] = FIELDS) -> Column:
    """Parse the document's records as structs of raw strings. Return null if the document is invalid.

    Field names must match exactly. Missing fields and JSON nulls become null, and unquoted values
    keep their original text.
    """
    return _parse_json_array(
        col_name,
        _string_struct(fields),
        _quote_floats(F.col(col_name)) if fields else None,
    )


def parse_records_unmodified(col_name: str, fields: Sequence[str]) -> Column:
    """Parse like `records`, but without quoting floats: nested values stay intact and floats are reformatted."""
    return _parse_json_array(col_name, _string_struct(fields))


def parse_records_with_quoted_floats(col_name: str) -> Column:
    """Apply `records` if the document has an unquoted float; otherwise skip parsing and return an empty array."""
    empty_array = F.array().cast(ArrayType(_string_struct(FIELDS)))
    return F.when(
        F.col(col_name).rlike(_HAS_UNQUOTED_FLOAT), records(col_name)
    ).otherwise(empty_array)


def parse_record_maps(col_name: str, value_type: DataType) -> Column:
    """Parse the document's records as maps of all their fields. Return null if the document is invalid."""
    return _parse_json_array(col_name, MapType(StringType(), value_type))


def parse_record_variants(col_name: str) -> Column:
    """Parse the document's records as a single variant array. Return null if the document is invalid."""
    return _null_unless(
        F.try_parse_json(_wrap_in_array(col_name, F.col(col_name))),
        lambda parsed: F.forall(
            parsed.try_cast("array<struct<any_field: variant>>"), F.isnotnull
        ),
    )


def record_count(col_name: str) -> Column:
    """Count the document's records without fully parsing their values. Return null if the document is invalid."""
    return F.array_size(_parse_json_array(col_name, _string_struct(FIELDS[:1])))


def completeness_flags(
    col_name: str, required_fields: Sequence[str] = FIELDS
) -> Column:
    """Return one flag per record, true if all required fields are non-null, or null if the document is invalid."""
    return F.transform(
        _parse_json_array(col_name, _string_struct(required_fields)),
        lambda record: F.forall(
            F.array(*(record[field] for field in required_fields)), F.isnotnull
        ),
    )


def is_corrupt(col_name: str, parsed_col_name: str) -> Column:
    """Return true if the document is not blank but its parsed column is null."""
    return F.col(parsed_col_name).isNull() & (
        F.ltrim(col_name, F.lit(_WHITESPACE)) != ""
    )


def is_truncated_array(col_name: str) -> Column:
    """Return true if the document starts as an array but is invalid, e.g. because it was truncated."""
    return F.col(col_name).rlike(r"^\s*\[") & record_count(col_name).isNull()


def repair_truncated_array(col_name: str) -> Column:
    """Trim a truncated JSON array to its complete elements and close it. Return null if there are none.

    The text is split at braces outside string literals. The last brace that brings the nesting
    depth back to zero marks the end of the last complete element.
    """

    def update_scan_state(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.endswith("{"), 1).otherwise(-1)
        offset = acc["read"] + F.length(token)
        last_complete_end = F.when(depth == 0, offset).otherwise(acc["end"])
        return F.struct(
            depth.alias("depth"), offset.alias("read"), last_complete_end.alias("end")
        )

    return F.aggregate(
        F.regexp_extract_all(col_name, F.lit(_UP_TO_NEXT_BRACE), 0),
        F.expr("named_struct('depth', 0, 'read', 0, 'end', CAST(NULL AS INT))"),
        update_scan_state,
        lambda acc: F.concat(F.substring(col_name, 1, acc["end"]), F.lit("]")),
    )
