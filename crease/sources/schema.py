"""Declared layout of a landed match document.

Only the fields that later steps read are declared, so the JSON parser skips
everything else and the parsed table stays narrow.  Unknown extra fields in a
document are ignored.  Numeric leaves are typed; a leaf whose JSON value has
the wrong type (for example an empty string where a number belongs) parses to
NULL while the rest of the document is kept.  ``match_number`` is declared as
text and converted later, because it arrives both as a number and as a string.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_TEXTS = ArrayType(StringType())

FIELDER = _struct(("name", StringType()), ("substitute", BooleanType()))

WICKET = _struct(
    ("player_out", StringType()),
    ("kind", StringType()),
    ("fielders", ArrayType(FIELDER)),
)

DELIVERY = _struct(
    ("batter", StringType()),
    ("bowler", StringType()),
    ("non_striker", StringType()),
    ("runs", _struct(("batter", LongType()), ("extras", LongType()), ("total", LongType()))),
    (
        "extras",
        _struct(
            ("wides", LongType()),
            ("noballs", LongType()),
            ("byes", LongType()),
            ("legbyes", LongType()),
            ("penalty", LongType()),
        ),
    ),
    ("wickets", ArrayType(WICKET)),
)

OVER = _struct(("over", LongType()), ("deliveries", ArrayType(DELIVERY)))

INNINGS = _struct(
    ("team", StringType()),
    ("super_over", BooleanType()),
    ("overs", ArrayType(OVER)),
)

INFO = _struct(
    ("city", StringType()),
    ("venue", StringType()),
    ("dates", _TEXTS),
    ("event", _struct(("name", StringType()), ("match_number", StringType()))),
    (
        "officials",
        _struct(
            ("umpires", _TEXTS),
            ("tv_umpires", _TEXTS),
            ("reserve_umpires", _TEXTS),
            ("match_referees", _TEXTS),
        ),
    ),
    (
        "outcome",
        _struct(
            ("winner", StringType()),
            ("eliminator", StringType()),
            ("result", StringType()),
            ("by", _struct(("runs", IntegerType()), ("wickets", IntegerType()))),
        ),
    ),
    ("player_of_match", _TEXTS),
    ("teams", _TEXTS),
    ("toss", _struct(("winner", StringType()), ("decision", StringType()))),
)

META = _struct(("revision", IntegerType()))

# Name of the parser's column that receives the raw text of a document it
# could not read completely.
CORRUPT_COLUMN = "_unreadable"

DOCUMENT = StructType(
    [
        StructField("meta", META, True),
        StructField("info", INFO, True),
        StructField("innings", ArrayType(INNINGS), True),
    ]
)

DOCUMENT_WITH_CORRUPT = StructType(DOCUMENT.fields + [StructField(CORRUPT_COLUMN, StringType(), True)])

# Schema of the landed-files table: one row per landed file.
LANDED_FILE = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("modified", TimestampType(), True),
        StructField("content", StringType(), True),
    ]
)
