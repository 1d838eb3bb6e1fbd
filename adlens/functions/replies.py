"""Column helpers over reverse-geocoder JSON replies.

Replies are parsed once into Spark's VARIANT type with ``try_parse_json``;
malformed text becomes NULL.  Fields are then read with ``try_variant_get``,
which tolerates irregular shapes such as ``[]`` where an object was expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_reply(body: Column) -> Column:
    """VARIANT of the reply text, NULL when the text is not valid JSON."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object; never NULL."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the variant holds a JSON string; never NULL."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def status_ok(doc: Column) -> Column:
    """Status is non-zero; a number counts as its integer value, quoted or not, anything else as 0."""
    is_flag = F.schema_of_variant(F.try_variant_get(doc, "$.status", "variant")) == "BOOLEAN"
    value = F.when(~is_flag, F.try_variant_get(doc, "$.status", "bigint"))
    return F.coalesce(value, F.lit(0)) != 0


def non_empty_object(doc: Column, path: str) -> Column:
    """The value at ``path`` is an object with at least one field."""
    fields = F.try_variant_get(doc, path, "map<string,variant>")
    return F.coalesce(F.size(fields) > 0, F.lit(False))


def elements(doc: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>; NULL when absent or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def non_empty_array(doc: Column, path: str) -> Column:
    return F.coalesce(F.size(elements(doc, path)) > 0, F.lit(False))


def reply_valid(doc: Column) -> Column:
    """A usable reply: parsed, non-zero status and a non-empty ``regeocode`` object."""
    return F.coalesce(doc.isNotNull() & status_ok(doc) & non_empty_object(doc, "$.regeocode"), F.lit(False))


def string_field(v: Column, field: str) -> Column:
    """The named field of an object when it is a JSON string, else NULL."""
    value = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(is_string(value), F.try_variant_get(v, f"$.{field}", "string"))


def business_area_names(doc: Column) -> Column:
    """Names of the business areas of a reply, in order; empty for an invalid reply."""
    path = "$.regeocode.addressComponent.businessAreas"
    valid = (
        reply_valid(doc)
        & non_empty_object(doc, "$.regeocode.addressComponent")
        & non_empty_array(doc, path)
    )
    names = F.transform(
        F.filter(elements(doc, path), lambda x: is_object(x)),
        lambda x: string_field(x, "name"),
    )
    return F.when(valid, F.filter(names, lambda n: n.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )


def poi_objects(doc: Column) -> Column:
    """The object elements of ``regeocode.pois`` of a valid reply; empty otherwise."""
    valid = reply_valid(doc) & non_empty_array(doc, "$.regeocode.pois")
    return F.when(
        valid, F.filter(elements(doc, "$.regeocode.pois"), lambda x: is_object(x))
    ).otherwise(F.array().cast("array<variant>"))


def poi_business_areas(objects: Column) -> Column:
    """One entry per point-of-interest object: its business area if a string, else NULL."""
    return F.transform(objects, lambda x: string_field(x, "businessarea"))


def poi_types(objects: Column) -> Column:
    """Category strings of point-of-interest objects, unsplit; objects without one are skipped."""
    types = F.transform(objects, lambda x: string_field(x, "type"))
    return F.filter(types, lambda t: t.isNotNull())
