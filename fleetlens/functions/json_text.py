"""Reading JSON text by the standard's own rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Key of the object that marks the end of a text while it is read.
END = "_end"


def strict_json(text: Column, schema: str) -> Column:
    """``text`` parsed as ``schema``, a struct or a map with text keys, when it is exactly one JSON object, else null.

    Spark's reader stops after the first value and takes single quotes and bare NaN. Here the
    text is read as the first of two elements of an array. The second holds a hash of the text, so
    it is only found where the text is one whole value, whatever brackets follow that. A struct
    comes back with one more field, which is null.
    """
    fields = f"{schema[:-1]}, {END}: string>" if schema.startswith("struct") else schema
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]')), f"array<{fields}>", STRICT)
    whole = lambda values: (F.size(values) == 2) & F.coalesce(F.get(values, 1)[END].cast("string") == mark, F.lit(False))
    return F.get(F.get(F.filter(F.array(parsed), whole), 0), 0)


def last_of_each_key(entries: Column) -> Column:
    """A map whose keys may repeat, with the last value of each key."""

    def distinct(map_: Column) -> Column:
        keys = F.map_keys(map_)
        return F.map_from_entries(F.filter(F.map_entries(map_), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"])))

    # As the element of an array, the map is computed once, not again for every key.
    return F.get(F.transform(F.array(entries), distinct), 0)
