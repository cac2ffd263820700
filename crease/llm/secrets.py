"""Secrets in texts: known shapes, and strings too random to be prose.

Three patterns find assignments, access keys and hexadecimal keys.  Besides,
every long string of letters and digits is scanned with a sliding window.  The
window's Shannon entropy follows from the counts of the two characters that
change with each step, and each class of characters has its own limit, which
99 % of windows of random characters of that class reach.  All of
it happens within a document's row, as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SECRET_LENGTH = 6

#: Strings worth scanning: 20 characters or more.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that 99 % of the windows of random characters reach, by the first class that fits the string.
LIMITS = (
    (r"[0-9]+", 2.5),
    (r"[0-9a-f]+|[0-9A-F]+", 2.88),
    (r"[a-z]+|[A-Z]+", 3.2),
    (r"[a-z0-9]+|[A-Z0-9]+", 3.38),
    (r"[A-Za-z]+", 3.58),
    (r"[a-z0-9+/_=-]*[a-z0-9]{20}[a-z0-9+/_=-]*|[A-Z0-9+/_=-]*[A-Z0-9]{20}[A-Z0-9+/_=-]*", 3.38),  # a key behind a prefix
    (r"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+", 4.0),  # short parts in one case are names and paths; random characters have both cases
    (r".+", 3.64),
)
#: Random-looking strings that are no secrets: UUIDs, placeholders, alphabets, dates and versions in file names, and
#: words joined by capitals or by signs.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme|x{6}|0123456789|abcdefghij",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"^([a-z]{2,})?([A-Z][a-z]{2,})++$",
    r"^[+/_=-]*+(([A-Z]?[a-z]{1,19}|[A-Z]{1,19}|[0-9]{1,19})([+/_=-]+|$)){2,}+$",
)

_SPAN = "array<struct<start: int, kind_order: int, end: int, kind: string>>"


def _spans(text: Column, pattern: str, order: int, kind: str, accepted=None) -> Column:
    """Where ``pattern`` matches, in code points; ``accepted`` judges each match and its last group."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == "assign" else 0)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["before"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))
        ok = x["match"].isNotNull() if accepted is None else x["match"].isNotNull() & accepted(x)
        return F.struct(end.alias("at"), F.when(ok, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda acc: acc["spans"])).otherwise(F.array().cast(_SPAN))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``window`` neighbouring characters of ``value``.

    The window moves one character at a time.  What it carries along are its
    own characters and the sum of n * log2(n) over their counts, which changes
    only for the character that leaves and the one that enters.  So the work
    grows with the length of ``value`` alone.
    """
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    count = lambda inside, c: F.length(inside) - F.length(F.replace(inside, c, F.lit("")))

    def slide(acc: Column, entering: Column) -> Column:
        full = F.length(acc["inside"]) == window
        gone = F.substring(acc["inside"], 1, 1)
        n_gone = F.when(full, count(acc["inside"], gone)).otherwise(0)
        inside = F.when(full, F.substring(acc["inside"], 2, window)).otherwise(acc["inside"])
        n_new = count(inside, entering)
        total = acc["sum"] - F.when(full, weight(n_gone) - weight(n_gone - 1)).otherwise(0.0) + weight(n_new + 1) - weight(n_new)
        moved = F.concat(inside, entering)
        bits = F.log2(F.lit(window)) - total / window
        best = F.when(F.length(moved) == window, F.greatest(acc["best"], bits)).otherwise(acc["best"])
        return F.struct(moved.alias("inside"), total.alias("sum"), best.alias("best"))

    first = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.split(value, ""), first, slide, lambda acc: acc["best"])


def _random(match: Column, allowed: tuple[str, ...]) -> Column:
    limit = F.lit(LIMITS[-1][1])
    for pattern, bits in reversed(LIMITS[:-1]):
        limit = F.when(match.rlike(f"^({pattern})$"), bits).otherwise(limit)
    suspect = F.lit(True)
    for pattern in allowed:
        suspect = suspect & ~match.rlike(pattern)
    return F.when(suspect, highest_entropy(match) >= limit).otherwise(False)


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with the column ``secrets``: an array of spans (start, kind_order, end, kind) in order of start.

    Kinds are ``assign``, ``access`` and ``hex``, and ``entropy`` for random
    strings that none of those covers and no pattern in ``allowed`` excuses.  A
    null text is empty.  A column ``secrets`` of the input gives way to the new one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    known = F.concat(
        _spans(text, ASSIGN, 0, "assign", lambda x: F.length(x["value"]) >= SECRET_LENGTH),
        _spans(text, ACCESS, 1, "access"),
        _spans(text, HEX, 2, "hex"),
    )
    random = _spans(text, CANDIDATE, 3, "entropy", lambda x: _random(x["match"], allowed))
    found = docs.select(row, known.alias("known"), random.alias("random"))
    covered = lambda s: F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    spans = F.array_sort(F.concat("known", F.filter("random", lambda s: ~covered(s))))
    return found.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != "secrets"), spans.alias("secrets"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by kind, all spans as text, and a digest of the known shapes."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("entropy"),
    )
