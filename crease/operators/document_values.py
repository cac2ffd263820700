"""What match documents hold, value by value, whether or not the match tables read it.

Documents may nest to any depth, which a fixed number of SQL generators cannot
follow.  Tasks walk them one at a time and return only what is asked for: a
count per field, or the places where two files differ.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "list", str: "text", Decimal: "number", bool: "boolean", type(None): "null"}


def read_value(text: str) -> object:
    return json.loads(text, parse_int=Decimal, parse_float=Decimal, strict=False)


def values_inside(value: object, place: str = "", entry: str = "[{}]") -> Iterator[tuple[str, object]]:
    """Every value inside ``value`` with its place; ``entry`` spells a list's entries."""
    if isinstance(value, dict):
        inner = ((f"{place}.{name}" if place else name, x) for name, x in value.items())
    elif isinstance(value, list):
        inner = ((place + entry.format(i), x) for i, x in enumerate(value))
    else:
        return
    for own, x in inner:
        yield own, x
        yield from values_inside(x, own, entry)


def value_text(value: object) -> str:
    if isinstance(value, str):
        return value
    if isinstance(value, Decimal):
        whole = value.to_integral_value()
        return f"{whole if whole == value else value:f}"
    return json.dumps(value)


def changed_values(old: str, new: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Places where two documents differ, with both values as text; None where there is no value."""
    before, after = (
        {place: (type(x), x) for place, x in values_inside(read_value(text)) if not (isinstance(x, dict | list) and x)} for text in (old, new)
    )
    for place in {**before, **after}:
        if before.get(place) != after.get(place):
            yield place, *(value_text(side[place][1]) if place in side else None for side in (before, after))


def field_counts(text: str) -> Iterator[tuple[str, str, int]]:
    """How many values of each kind stand at each path of a document."""
    found = Counter((path, KINDS[type(x)]) for path, x in values_inside(read_value(text), entry="[]"))
    return ((*key, n) for key, n in found.items())


def _for_each(rows: DataFrame, texts: list[str], find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Call ``find`` on the ``texts`` of each row; its results, as ``schema``, follow the row's other columns."""
    kept = [c for c in rows.columns if c not in texts]
    names = [*kept, *(x.split()[0] for x in schema.split(", "))]
    types = [{"string": pa.string(), "bigint": pa.int64()}[x.split()[1]] for x in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(find(*(batch.column(c)[i].as_py() for c in texts)))
                if found:
                    same = pa.array([i] * len(found))
                    results = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).take(same) for c in kept), *results], names)

    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(kept).schema)
    return rows.mapInArrow(task, f"{own}, {schema}")


def document_fields(documents: DataFrame) -> DataFrame:
    """Every path and kind of value in ``documents`` (file_name, modified, content), with its counts and first and last appearance."""
    # reading a document at its root spells it in strict JSON, whatever the parser put up with
    texts = documents.select("modified", F.get_json_object("content", "$").alias("text"))
    return _for_each(texts, ["text"], field_counts, "path string, kind string, found bigint").groupBy("path", "kind").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("found").alias("occurrences"),
        F.min("modified").alias("first_modified"), F.max("modified").alias("last_modified"),
    )


def reupload_changes(documents: DataFrame) -> DataFrame:
    """Where each re-uploaded document (``<x>-1.json``) differs from its original (``<x>.json``)."""
    text = F.get_json_object("content", "$")
    originals = documents.select(F.col("file_name").alias("original_file"), text.alias("old"))
    again = documents.where(F.col("file_name").endswith("-1.json")).select(
        F.col("file_name").alias("source_file"), F.regexp_replace("file_name", r"-1\.json$", ".json").alias("original_file"), text.alias("new")
    )
    pairs = again.join(originals, "original_file").select("source_file", "original_file", "old", "new")
    return _for_each(pairs, ["old", "new"], changed_values, "place string, old_value string, new_value string")
