"""JSON inspection on Spark's VARIANT type.

A line is parsed once into a VARIANT; keys, value types and numbers are then
read from the binary form without reparsing the text. Invalid JSON gives a
NULL variant, and anything that is not an object gives a NULL object map.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "end of text"

# Scalar type names that schema_of_variant reports for JSON numbers.
_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FRACTIONAL = ["DOUBLE", "FLOAT"]


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT, NULL when the text is not one valid JSON value.

    The parser stops after the first value. So the text is parsed as the first
    of two elements of an array: with anything behind the value, the second one
    is missing or not the last. The array is bound to a lambda variable, or the
    text would be parsed again for each use of it.
    """
    def only_value(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == _END) & F.try_variant_get(pair, "$[2]", "string").isNull()
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))), only_value)[0]


def _unique(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("a key is repeated")
    return found


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


#: Reads the same texts as parse(), with every number as a float.
_DECODER = json.JSONDecoder(object_pairs_hook=_unique, parse_int=float, parse_constant=_no_number)


def read_object(text: str | None) -> dict | None:
    """The JSON object in a text, for functions that run in Python; None where parse() finds no object."""
    try:
        found = None if text is None else _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    return found if type(found) is dict else None


def with_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the JSON object in column ``text`` as map<string, variant>, NULL if it is none.

    The value comes out of a generator, so that it is computed once for each row.
    As a plain expression it would be copied into each later filter and column.
    """
    return df.select("*", F.explode(F.array(as_object(parse(F.col(text))))).alias(name))


def as_object(v: Column) -> Column:
    """The top level of a VARIANT as map<string, variant>; NULL unless it is an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def json_type(v: Column) -> Column:
    """Coarse JSON type of a VARIANT value.

    One of 'object', 'array', 'string', 'boolean', 'null', 'integer' (a whole
    number written without fraction or exponent) or 'fraction' (any other
    number); NULL for a NULL variant.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.isin(_INTEGRAL), F.lit("integer"))
        .when(s.isin(_FRACTIONAL) | s.startswith("DECIMAL"), F.lit("fraction"))
        .otherwise(F.lit("other"))
    )


def is_number(v: Column) -> Column:
    """True when a VARIANT value is a JSON number."""
    s = F.schema_of_variant(v)
    return s.isin(_INTEGRAL + _FRACTIONAL) | s.startswith("DECIMAL")


def is_object(v: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def numeric_entries(obj: Column) -> Column:
    """Entries of a map<string, variant> whose values are numbers, as map<string, double>."""
    kept = F.map_filter(obj, lambda k, x: is_number(x))
    return F.transform_values(kept, lambda k, x: F.try_variant_get(x, "$", "double"))

