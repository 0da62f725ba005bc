"""JSON columns: whole response bodies and JSON-array cells of the film exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bracketed(c: Column | str) -> Column:
    """The text as the only element of a JSON array. Parsing this rejects what a plain parse lets
    pass: Spark stops reading a bare value at its end and never sees the junk behind it."""
    return F.concat(F.lit("["), _col(c), F.lit("]"))


def _ends_with(c: Column | str, mark: str) -> Column:
    """Whether ``mark`` is the last character that is not white space, so that the text cannot close
    the added bracket by itself."""
    return F.rtrim(_col(c), F.lit(" \t\r\n")).endswith(mark)


def _reader(kind: T.DataType) -> Callable[[Column], Column]:
    return lambda value: _from_variant(value, kind)


def _from_variant(value: Column, kind: T.DataType) -> Column:
    """A variant as ``kind``, made of structs and texts; anything else in place of an object is null."""
    if isinstance(kind, T.StructType):
        fields = [_from_variant(F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in kind]
        return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.struct(*fields))
    return F.try_variant_get(value, "$", kind.simpleString())


def _with_odd_lists(doc: Column, text: Column, schema: T.StructType) -> Column:
    """Fill in the lists of objects that the parser gave up because an element is no object.

    Such elements become null and the others stay. Only documents without a list are read again.
    """
    for field in schema:
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StructType):
            elements = F.try_variant_get(F.try_parse_json(text), f"$.{field.name}", "array<variant>")
            again = F.transform(elements, _reader(field.dataType.elementType))
            doc = doc.withField(field.name, F.coalesce(doc[field.name], again))
    return doc


def json_objects(df: DataFrame, column: str, schema: T.StructType, keep: Sequence[str], alias: str = "doc") -> DataFrame:
    """The rows of ``df`` whose ``column`` is one JSON object and nothing else: ``keep`` columns plus
    ``alias``, the object parsed with ``schema``.

    Inside the object parsing is tolerant: a nested value of another type than the schema's becomes
    null and leaves the rest of the document alone, as does an element of a list that is no object.

    Each text is parsed exactly once. The parse is projected on its own, and invalid rows are dropped
    inside a generator (an explode of an array of one element or none) rather than by a filter:
    Catalyst moves filters below projections by copying the projected expression into the filter,
    which would run the parser a second time, but it does not move them across a generator.
    """
    text = F.when(_ends_with(column, "}"), _bracketed(column))
    parsed = df.select(*keep, F.col(column).alias("_text"), F.from_json(text, T.ArrayType(schema)).alias("_parsed"))
    found = F.when(F.size("_parsed") == 1, F.filter("_parsed", lambda doc: doc.isNotNull()))
    whole = F.transform(found, lambda doc: _with_odd_lists(doc, F.col("_text"), schema))
    return parsed.select(*keep, F.explode(whole).alias(alias))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one JSON object and nothing else, false for other text, null for null.

    ``json_array_length`` walks the whole text once and builds no parsed struct.
    """
    starts = F.ltrim(_col(c), F.lit(" \t\r\n")).startswith("{")
    return starts & _ends_with(c, "}") & F.coalesce(F.json_array_length(_bracketed(c)) == 1, F.lit(False))


def parse_json_array(c: Column | str, schema: T.ArrayType) -> Column:
    """Parse a JSON-array cell into an array of structs; fields not in ``schema`` are ignored.

    Null, empty, malformed or cut-off cells, cells with anything before or after the array, and cells
    that are not an array, give null, so exploding them yields no rows.
    """
    return F.get(F.from_json(F.when(_ends_with(c, "]"), _bracketed(c)), T.ArrayType(schema)), 0)


def json_array_size(c: Column | str) -> Column:
    """Number of elements of a JSON-array cell; null where :func:`parse_json_array` finds no array."""
    return F.when(F.json_array_length(_bracketed(c)) == 1, F.json_array_length(_col(c)))
