"""Strict parsers for timestamps, numbers and JSON in untrusted text. Malformed input returns null and never raises."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.times import as_column

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
PARSER_LIMIT = 1000  # Spark's JSON parser limit on nesting depth and number length; its key length limit is far higher

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = rf"{_SPACE}({_STRING}|{JSON_NUMBER}|true|false|null|NaN|-?Infinity){_SPACE}"
_MEMBER = rf"{_SPACE}({_STRING}){_SPACE}:{_SCALAR}"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}"
_FLAT_ARRAY = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\]"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "fault",
}


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether `text` fully matches the regex `pattern`."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return number.isNotNull() & (F.abs(number) < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite values and turns the rest into NaN, so `number` is evaluated only once.
    """
    return F.nanvl(number % float("inf"), F.lit(None).cast("double"))


def parse_time(text: Column | str) -> Column:
    """Parse a valid timestamp in exactly the format yyyy-MM-dd HH:mm:ss."""
    return F.when(matches(text, TIME), as_column(text).try_cast("timestamp_ntz"))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. A plain cast would accept '1d'."""
    return F.when(
        matches(text, f" *+{DECIMAL} *+"),
        finite_or_null(as_column(text).try_cast("double")),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even in branches where Spark skips subexpression elimination."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse `fields` from exactly one JSON object. Return null on malformed input or a type mismatch."""
    return parse_json_value(text, f"struct<{fields}>")


def parse_json_value(text: Column | str, data_type: str) -> Column:
    """Parse exactly one JSON value of `data_type`. Return null for any other input.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in an object that ends
    with a checksum of the text, which the parser reaches only if there is no trailing content. Nonstandard spellings of
    infinity, which the parser accepts but JSON writers do not emit, are also rejected.
    """
    text = as_column(text)
    contains_inf = text.contains("INF") | text.contains("+Inf")
    has_invalid_inf = contains_inf & F.regexp_replace(text, _STRING, "").rlike(
        r"INF|\+Inf"
    )
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit('],"seal":'), checksum, F.lit("}")
    )
    parsed = F.from_json(
        wrapped, f"items array<{data_type}>, seal string, fault string", _JSON_OPTIONS
    )

    def extract_value(wrapper: Column) -> Column:
        is_valid = (
            wrapper["fault"].isNull()
            & (wrapper["seal"] == checksum)
            & (F.size(wrapper["items"]) == 1)
        )
        return F.when(is_valid & ~has_invalid_inf, F.get(wrapper["items"], 0))

    return let(parsed, extract_value)


def sanitize_json_object(text: Column | str) -> Column:
    """Reduce a JSON object of any size to fit the parser's limits. Return null if `text` is not a JSON object.

    Nested values are replaced with null, members with very long keys are dropped, and all other values become strings.
    """

    def collapse_innermost(state: Column, _: Column) -> Column:
        # Each match is a string (kept) or an innermost object or array (nulled). Both are first marked with a NUL.
        marked = F.regexp_replace(
            state["text"],
            rf"({_STRING})|(?!\A)(?:{_FLAT_OBJECT}|{_FLAT_ARRAY})",
            "$1\0",
        )
        collapsed = F.replace(
            F.replace(marked, F.lit('"\0'), F.lit('"')), F.lit("\0"), F.lit(" null ")
        )
        next_state = let(
            collapsed,
            lambda new: F.struct(
                new.alias("text"), (new == state["text"]).alias("done")
            ),
        )
        return F.when(state["done"], state).otherwise(next_state)

    def format_member(key: Column, value: Column) -> Column:
        quoted = F.when(value.startswith('"'), value).otherwise(
            F.concat(F.lit('"'), value, F.lit('"'))
        )
        return F.when(F.length(key) < PARSER_LIMIT, F.concat_ws(":", key, quoted))

    def rebuild_object(state: Column) -> Column:
        keys, values = (
            F.regexp_extract_all(state["text"], F.lit(_MEMBER), group)
            for group in (1, 2)
        )
        members = F.concat_ws(",", F.zip_with(keys, values, format_member))
        return F.when(
            matches(state["text"], _FLAT_OBJECT),
            F.concat(F.lit("{"), members, F.lit("}")),
        )

    text = F.btrim(text, F.lit(" \t\n\r"))
    initial_state = F.struct(text.alias("text"), F.lit(False).alias("done"))
    has_valid_strings = matches(
        text, rf'\{{(?:[^"\x00]++|{_STRING})*+'
    ) & text.endswith("}")
    return F.when(
        has_valid_strings,
        F.aggregate(
            F.split(text, r"[\[{]"), initial_state, collapse_innermost, rebuild_object
        ),
    )
