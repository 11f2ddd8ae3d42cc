"""JSON text to typed columns, through Spark's VARIANT type.

Parsing into VARIANT keeps every digit of large numbers (``from_json`` would
turn ``12345678901234567890.123`` into a double) and lets one parse serve
several field reads. All functions return Columns and run inside whole-stage
code generation; no Python is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from streamland.session import prepare

# JSON white space: space, tab, line feed, carriage return.
_WS = " \t\n\r"

_INTEGER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def trim_ws(c: Column) -> Column:
    """Strip JSON white space from both ends of a string column."""
    return F.btrim(c, F.lit(_WS))


def _one_value(t: Column) -> Column:
    """True when the JSON text ``t``, which starts with an object, holds nothing after it.

    Spark's readers stop at the end of the first value and ignore the rest.
    Where the first closing brace is also the last character there is no
    rest. Otherwise the text is read as the first item of an array whose
    second item is the text's own hash: only a single value leaves the hash
    in second place.
    """
    digest = F.xxhash64(t).cast("string")
    wrapped = F.concat(F.lit("["), t, F.lit(","), digest, F.lit("]"))
    return (F.instr(t, "}") == F.length(t)) | (F.get_json_object(wrapped, "$[1]") == digest)


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when its trimmed form is a JSON object, else null.

    Null text, malformed text, arrays, scalars and an object with more text
    after it all give null.
    """
    # Repeated keys must resolve to their last value; the parser reads that
    # choice from the session when the plan is built.
    session = SparkSession.getActiveSession()
    if session is not None:
        prepare(session)
    t = trim_ws(text)
    return F.when(
        t.startswith("{") & t.endswith("}") & _one_value(t), F.try_parse_json(t)
    ).otherwise(F.lit(None).cast("variant"))


_CORRUPT = "_corrupt_text"


def object_fields(text: Column, names: Sequence[str]) -> Column:
    """STRUCT of the top-level keys ``names`` as VARIANT values, or null.

    Null unless the trimmed text is one JSON object. One streaming pass
    reads only the requested keys, each into its own small VARIANT, which
    keeps JSON types (a string ``"7"`` and a number ``7`` stay different)
    and every digit of numbers. A missing key gives SQL null; a key holding
    JSON null gives a VARIANT null. Of repeated keys the last wins.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        prepare(session)
    t = trim_ws(text)
    ddl = ", ".join(f"`{n}` variant" for n in names) + f", `{_CORRUPT}` string"
    # Strict JSON: Spark's reader would otherwise accept single quotes and NaN.
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    parsed = F.from_json(t, ddl, options)
    ok = t.startswith("{") & t.endswith("}") & parsed[_CORRUPT].isNull() & _one_value(t)
    return F.when(ok, F.struct(*[parsed[n].alias(n) for n in names]))


def string_value(x: Column) -> Column:
    """The string held by VARIANT ``x``; null when it holds anything else."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def int_value(x: Column, sql_type: str = "bigint") -> Column:
    """Integer held by VARIANT ``x``: a JSON integer or a string of signed digits.

    Fractions, exponents, booleans and values outside the type give null.
    """
    kind = F.schema_of_variant(x)
    s = F.try_variant_get(x, "$", "string")
    return F.when(kind.isin(*_INTEGER_SCHEMAS), F.try_variant_get(x, "$", sql_type)).when(
        (kind == "STRING") & s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(sql_type)
    )


def is_json_null(x: Column) -> Column:
    """True when VARIANT ``x`` holds JSON null (false when ``x`` is SQL null)."""
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def field_variant(v: Column, name: str) -> Column:
    """The VARIANT value of top-level key ``name``; SQL null when missing."""
    return F.variant_get(v, _path(name), "variant")


def string_field(v: Column, name: str) -> Column:
    """String value of key ``name``; null when missing, JSON null or not a string."""
    x = field_variant(v, name)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def int_field(v: Column, name: str, sql_type: str = "bigint") -> Column:
    """Integer value of key ``name`` as ``sql_type``.

    Accepts a JSON integer, or a string holding an optionally signed run of
    digits. Anything else - fractions, exponents, booleans, values outside the
    type's range - gives null.
    """
    x = field_variant(v, name)
    kind = F.schema_of_variant(x)
    s = F.try_variant_get(x, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_SCHEMAS), F.try_variant_get(x, "$", sql_type))
        .when((kind == "STRING") & s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(sql_type))
    )


def json_value_text(x: Column) -> Column:
    """Text of a VARIANT value as a wide-column cell stores it.

    A string gives its content, unquoted; JSON null gives null; anything else
    its compact JSON text (numbers keep every digit).
    """
    return (
        F.when(F.is_variant_null(x), F.lit(None).cast("string"))
        .when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


# VARIANT holds up to 38 digits, and as a double any number with an exponent.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE+-])"
_ROUNDED = r"[0-9.]{39}|[0-9.]{16}[eE]|[0-9][eE][+-]?[0-9]{3}"
_LONG = rf"(?=-?[0-9.]*?(?:{_ROUNDED})){_NUMBER}"
_UP_TO_LONG = rf'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_LONG})[0-9.eE+-]++)*+'


def long_number_mark(text: Column) -> Column:
    """A prefix that marks the long numbers of ``text``; null when it can have none.

    The text's own hash is part of it, so no string in the text starts with it.
    """
    return F.when(text.rlike(_ROUNDED), F.concat(F.lit("number:"), F.xxhash64(text).cast("string"), F.lit(":")))


def mark_long_numbers(text: Column, mark: Column) -> Column:
    """JSON text whose long numbers are strings, so that parsing keeps every digit.

    Long are numbers that VARIANT would round. Each becomes a string of
    ``mark`` and the number as written. Numbers inside strings stay as they
    are, and so does the whole text where ``mark`` is null.
    """
    marked = F.concat(F.lit('$1"'), mark, F.lit('$2"'))
    return F.when(
        mark.isNotNull(), F.regexp_replace(text, F.lit(rf"(?s)\G({_UP_TO_LONG})({_LONG})"), marked)
    ).otherwise(text)


def unmark_long_numbers(text: Column, mark: Column) -> Column:
    """Turn marked strings in a value's text back into the numbers as written."""
    pattern = F.concat(F.lit('"?'), mark, F.lit('([0-9.eE+-]++)"?'))
    return F.when(text.contains(mark), F.regexp_replace(text, pattern, F.lit("$1"))).otherwise(text)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"
