"""Text decoding and tidying."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_utf8(col: Column | str) -> Column:
    """Binary message bytes to text.

    Each invalid UTF-8 byte sequence becomes U+FFFD; null stays null and
    empty stays empty.
    """
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def tidy_text(col: Column | str) -> Column:
    """Strip outer U+0020 spaces, then capitalise each space-separated word.

    The first character and every character after a space are upper-cased,
    all others lower-cased. Tabs, inner spaces and combining marks are kept
    and no Unicode normalisation happens, so ``o'BRIEN smith-JONES`` becomes
    ``O'brien Smith-jones``. Null stays null; blank text becomes ``''``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.trim(c))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, kind: str | T.DataType) -> Column:
    """``text`` as one JSON object of type ``kind``; null for anything else.

    Read as the only element of an array, so that text after the object counts as
    an error. A tail that begins by closing the array would pass; where a bracket
    follows a brace, the text must therefore also be the only field of an object.
    Quotes must be double and numbers finite.
    """
    wrapped = F.array(F.from_json(F.concat(F.lit("["), text, F.lit("]")), array_of(kind), STRICT_JSON))
    found = F.get(F.transform(wrapped, lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v map<string,string>", STRICT_JSON)["v"]
    return F.when(~text.rlike(r"\}\s*\]") | field.isNotNull(), found)


def array_of(kind: str | T.DataType) -> str | T.DataType:
    return f"array<{kind}>" if isinstance(kind, str) else T.ArrayType(kind)
