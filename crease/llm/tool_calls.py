"""Training records from tool calls: linked, ordered, validated, in canonical JSON.

Calls and results meet in a hash join on their identifier.  A call may build on
an earlier one; following those references doubles its reach with every join,
so a chain of a thousand calls takes ten.  Arguments are checked against the
tool's parameters, and records are written with sorted keys and no spare space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.numbering import number_within

_KEY = ["conv_id", "call_id"]


def _with_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per identifier, the first by turn; rows without one count as equal only if all values are."""
    own = F.concat(F.lit("no id "), F.md5(F.to_json(F.struct(*columns))))
    first = F.min_by(F.struct(*columns), F.struct(F.coalesce("turn", F.lit(2**62)), F.to_json(F.struct(*columns))))
    keyed = df.select("conv_id", F.coalesce(F.col("call_id").cast("string"), own).alias("call_id"), *columns)
    return keyed.groupBy(*_KEY).agg(first.alias("row")).select(*_KEY, "row.*")


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls each call builds on, one after the other; null if they form a circle.

    ``calls`` has one row per (conv_id, call_id) with a ``parent_id``; a parent
    that is not among them counts as none.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("known"))
    nodes = calls.select(*_KEY, "parent_id").join(ids, ["conv_id", "parent_id"], "left").select(
        *_KEY, F.when(F.col("known"), F.col("parent_id")).alias("up"), F.coalesce(F.col("known").cast("int"), F.lit(0)).alias("depth")
    )
    open_before = None
    while True:
        nodes = nodes.checkpoint()
        open_now = nodes.where("up IS NOT NULL").count()
        if open_now in (0, open_before):  # chains shorten each time; what stays is circular
            return nodes.select(*_KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
        open_before = open_now
        above = nodes.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        nodes = nodes.join(above, ["conv_id", "up"], "left").select(
            *_KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), "integer")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))
    )


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON text of arguments, given the tool's (parameter, type, required) entries."""
    given = F.from_json(arguments, "map<string, variant>")

    def check(p: Column) -> Column:
        kind = _json_type(given[p["parameter"]])
        fits = (kind == p["type"]) | ((p["type"] == "number") & (kind == "integer"))
        return (
            F.when(given[p["parameter"]].isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"]))
            .when(given[p["parameter"]].isNotNull() & ~fits, F.concat(p["parameter"], F.lit(" is not "), p["type"]))
        )

    known = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(given), known), lambda name: F.concat(F.lit("unknown "), name))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(F.concat(F.array_compact(F.transform(parameters, check)), unknown)))
    )


def tool_records(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One record per tool call, in an order where each follows the call it builds on.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), parent_id.
    ``results``: conv_id, call_id, turn, content.  ``schemas``: tool,
    parameter, type (a JSON type), required.  Of calls or results that repeat
    an identifier, the first by turn counts.  ``status`` is linked, unanswered,
    orphan (a result without a call) or circular; circular calls and orphans
    come last.
    """
    asked = _with_key(calls, ["turn", "tool", "arguments", "parent_id"]).checkpoint()
    answered = _with_key(results, ["turn", "content"]).select(*_KEY, F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    parameters = schemas.groupBy("tool").agg(F.sort_array(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters"))
    linked = (
        asked.withColumn("asked", F.lit(True))
        .join(call_depths(asked), _KEY, "left")
        .join(answered.hint("shuffle_hash"), _KEY, "full")
        .join(parameters, "tool", "left")
    )
    status = (
        F.when(F.col("asked").isNull(), "orphan").when(F.col("depth").isNull(), "circular")
        .when(F.col("answered"), "linked").otherwise("unanswered")
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments")))
    record = F.to_json(F.struct(
        arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")
    ))
    rows = linked.select(
        *_KEY, "tool", status.alias("status"), "depth", F.coalesce("turn", "result_turn").alias("turn"),
        F.when(F.col("asked"), argument_errors(F.col("arguments"), F.col("parameters"))).alias("errors"),
        record.alias("record"),
    )
    order = [F.col("depth").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("call_id")]
    return number_within(rows, ["conv_id"], order, "position")
