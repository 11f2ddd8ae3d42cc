"""Text to numbers with the strictness of Java's ``parseInt``/``parseDouble``.

Spark's casts trim white space and accept forms Java rejects (and the other
way round), so each parser guards the cast with a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
_NAN_TEXT = r"^[+-]?(?i:nan)\z"
# Java's String.trim removes every character up to and including the space.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def parse_java_int(s: Column, sql_type: str = "int") -> Column:
    """Signed digits only - no spaces, no exponent - within the type's range."""
    return F.when(s.rlike(_INT_TEXT), s.try_cast(sql_type))


def parse_java_double(s: Column) -> Column:
    """Trimmed decimal with optional exponent, or NaN / Infinity / inf, signed."""
    t = F.regexp_replace(s, _EDGE_CONTROL, "")
    return (
        F.when(t.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(_DOUBLE_TEXT), t.try_cast("double"))
    )


def double_text_ok(s: Column) -> Column:
    """True when ``parse_java_double`` accepts the text."""
    t = F.regexp_replace(s, _EDGE_CONTROL, "")
    return F.coalesce(t.rlike(_DOUBLE_TEXT) & parse_java_double(s).isNotNull(), F.lit(False))


def int_text_ok(s: Column, sql_type: str = "int") -> Column:
    """True when ``parse_java_int`` accepts the text."""
    return F.coalesce(parse_java_int(s, sql_type).isNotNull(), F.lit(False))
