"""JSON decoding and encoding of topic payloads as column expressions.

Payloads are parsed once with ``from_json`` into a struct whose members are
``VARIANT``. That keeps each member's JSON type, so a member is taken only when
it has the type the field needs: a text field must be a JSON string, a price a
JSON number (``NaN`` and ``Infinity`` allowed), a volume a JSON integer. So
``"open": "1.5"`` and ``"volume": 100.0`` decode to null, as does ``"symbol": NaN``.
A payload is parsed as the first of two elements of an array. The second is a mark, which
must be there, so text before or after the object, several objects and a payload that is
not an object all give a null struct.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")


def variant_schema(fields: Iterable[str]) -> T.StructType:
    """A struct of ``VARIANT`` members."""
    return T.StructType([T.StructField(name, T.VariantType()) for name in fields])


# Follows each payload; the parser stops at the first closing bracket, so it's missing where a payload has one too many.
_END = T.StructField("_end", T.StringType())
_MARK = "end of payload"


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct of ``schema`` (with one more member); null for other text."""
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END.name}":"{_MARK}"}}]'))
    rows = F.from_json(marked, T.ArrayType(T.StructType([*schema.fields, _END])), {"allowSingleQuotes": "false"})
    return F.when((F.size(rows) == 2) & (F.get(rows, F.lit(1))[_END.name] == _MARK), F.get(rows, F.lit(0)))


def parse_members(text: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of the named members, each a ``VARIANT``; null for other text."""
    return parse_object(text, variant_schema(fields))


def json_kind(member: Column) -> Column:
    """The JSON type of a parsed member, e.g. ``STRING``, ``BIGINT``, ``DECIMAL(6,4)``."""
    return F.schema_of_variant(member)


def json_text(member: Column) -> Column:
    """The member's text when it is a JSON string, else null."""
    return F.when(json_kind(member) == "STRING", F.variant_get(member, "$", "string"))


def json_number(member: Column) -> Column:
    """The member as a double when it is a JSON number (NaN and Infinity included)."""
    kind = json_kind(member)
    is_number = kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")
    return F.when(is_number, F.variant_get(member, "$", "double"))


def json_whole(member: Column) -> Column:
    """The member as a long when it is a JSON integer within 64-bit range, else null."""
    return F.when(json_kind(member).isin(*_INTEGER_KINDS), F.variant_get(member, "$", "bigint"))


def json_scalar_text(member: Column) -> Column:
    """The member as text whatever its scalar type: strings as is, numbers as written."""
    kind = json_kind(member)
    return F.when(
        kind.isNotNull() & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY") & (kind != "VOID"),
        F.variant_get(member, "$", "string"),
    )


PRICE_TEXT_FIELDS = ("date", "symbol", "processed_at", "source")
PRICE_NUMBER_FIELDS = ("open", "high", "low", "close")
PRICE_FIELDS = ("date", "symbol", "open", "high", "low", "close", "volume", "processed_at", "source")


def decode_price_members(parsed: Column) -> list[Column]:
    """The nine typed price-message columns from a parsed payload struct."""
    out = []
    for name in PRICE_FIELDS:
        member = parsed[name]
        if name in PRICE_TEXT_FIELDS:
            out.append(json_text(member).alias(name))
        elif name in PRICE_NUMBER_FIELDS:
            out.append(json_number(member).alias(name))
        else:
            out.append(json_whole(member).alias(name))
    return out


def json_string_literal(col: Column) -> Column:
    """JSON text of a string column (quoted and escaped), or ``null``."""
    wrapped = F.to_json(F.array(col))
    return wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))


def json_number_literal(col: Column) -> Column:
    """JSON text of a double, writing non-finite values as bare ``NaN``/``Infinity``."""
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(F.isnan(col), F.lit("NaN"))
        .when(col == float("inf"), F.lit("Infinity"))
        .when(col == float("-inf"), F.lit("-Infinity"))
        .otherwise(col.cast("string"))
    )


def json_long_literal(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def encode_price_message(row: dict[str, Column]) -> Column:
    """UTF-8 JSON bytes of one price message: all nine members, nulls written out."""
    parts = []
    for name in PRICE_FIELDS:
        col = row[name]
        if name in PRICE_TEXT_FIELDS:
            text = json_string_literal(col)
        elif name in PRICE_NUMBER_FIELDS:
            text = json_number_literal(col)
        else:
            text = json_long_literal(col)
        parts.append(F.concat(F.lit(f'"{name}": '), text))
    return F.encode(F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}")), "UTF-8")
