"""Quality rules whose cutoffs come with a bound on rejecting good documents.

Fixed rules reject texts that are too short or repeat themselves.  Further
measures (shares of symbols, capitals, repeated lines and words) get cutoffs
for each language from labelled documents.  Half of the labels propose sets of
cutoffs, from loose to strict, each measure giving up an equal share of the good
documents.  The other half tests every set as a whole: as long as an exact
binomial test shows that its measures together reject fewer than
FALSE_REJECTIONS of the good documents, the next set is tried.  The error is
shared out among the languages.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.sources.sinks import storage_root

MIN_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5
FALSE_REJECTIONS = 0.01  # of a language's good documents, by all measures together
ERROR = 0.05  # chance that any language's cutoffs break that promise
GIVEN_UP = (0.0002, 0.0005, 0.001, 0.0015, 0.002, 0.003, 0.004, 0.006, 0.01)  # of the good documents, by each measure of a set
MEASURES = ("symbols", "capitals", "repeated_lines", "repeated_words")

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def measured(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, and ``rules``: counts of the words, symbols and repetitions of its whole ``text``.

    A null text has no words.  ``repeated_words`` counts the words inside
    windows of five words that occur more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    split = docs.select(row, F.array_remove(F.split(text, _SPACE), "").alias("words"), worded.alias("lines"))
    n = F.size("words")
    windows = F.when(
        n >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select("row", n.alias("n_words"), F.array_join("words", "").alias("joined"), "lines", windows.alias("windows"))

    # equal windows are neighbours once sorted; each covers five words
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = hashed.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered).alias("ordered"))
    same = lambda x, k: F.coalesce(F.get(F.col("ordered"), k)["h"] == x["h"], F.lit(False))
    again = F.filter("ordered", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.flatten(F.transform(again, lambda x: F.sequence(x["i"], x["i"] + WINDOW - 1)))
    without = lambda pattern: F.length("joined") - F.length(F.regexp_replace("joined", pattern, ""))
    # exploding one value keeps later filters from being moved below the measures and repeating them
    return repeats.select(
        "row",
        F.explode(F.array(F.struct(
            F.col("n_words").cast("bigint").alias("n_words"),
            F.length("joined").cast("bigint").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("bigint").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("bigint").alias("n_repeat_words"),
            without(r"[A-Z]+").cast("bigint").alias("n_capitals"),
            F.size("lines").cast("bigint").alias("n_lines"),
        ))).alias("rules"),
    )


def _shares() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"rules.{part}"), F.col(f"rules.{whole}")), F.lit(0.0))
    return dict(zip(MEASURES, (
        share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
    ), strict=True))


def measurements(docs: DataFrame) -> DataFrame:
    """(doc_id, language, rules) of ``docs`` (doc_id, text, lang), stored: numbers only, so that no later step moves texts."""
    storage_root(docs.sparkSession)
    own = docs.select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("language"))
    return measured(own).select("row.doc_id", "row.language", "rules").checkpoint()


def log_binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Log of the chance of at most ``k`` hits in ``n`` tries at ``rate``."""
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log(F.lit(1 - rate))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        high = F.greatest(acc["all"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(-F.abs(acc["all"] - term)))).alias("all"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("all")), add)["all"]


def safe_cutoffs(numbers: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs (language, measure -> share) that reject bad documents and provably few good ones, by all labels.

    ``numbers`` are ``measurements``.  Of the sets of cutoffs that pass the
    test, the one that rejects most of the bad documents is taken, the loosest
    of equals.  A language with too few labels for a proof has none.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("good"))
    labelled = numbers.join(known, "doc_id").select(
        "language", (F.col("good") == 1).alias("good"), F.array(*_shares().values()).alias("shares"), (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("proposes")
    )
    quantiles = [F.percentile_approx(F.col("shares")[m], [1 - g for g in GIVEN_UP], 100_000) for m in range(len(MEASURES))]
    proposed = labelled.where("proposes AND good").groupBy("language").agg(F.array(*quantiles).alias("levels"))
    tested = labelled.where("NOT proposes").join(proposed, "language")

    def rejected(level: int) -> Column:
        over = [F.col("shares")[m] > F.col("levels")[m][level] for m in range(len(MEASURES))]
        return over[0] | over[1] | over[2] | over[3]

    counts = tested.groupBy("language", "levels").agg(
        F.count_if("good").alias("n"),
        F.array(*(F.struct(
            F.lit(i).alias("order"), F.count_if(F.col("good") & rejected(i)).alias("good"), F.count_if(~F.col("good") & rejected(i)).alias("bad")
        ) for i in range(len(GIVEN_UP)))).alias("tests"),
    )
    families = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    tests = counts.withColumn("families", families).select("language", "levels", "n", "families", F.inline("tests"))
    # with the expected number of rejections or more, the chance is about a half: no need to add up millions of terms
    few = F.col("good") < F.col("n") * FALSE_REJECTIONS
    passed = F.when(few, log_binomial_tail(F.col("good"), F.col("n"), FALSE_REJECTIONS) <= F.log(F.lit(ERROR) / F.col("families"))).otherwise(False)
    looser = Window.partitionBy("language").orderBy("order")
    allowed = tests.withColumn("passed", F.every(passed).over(looser)).where("passed AND bad > 0")
    best = allowed.groupBy("language", "levels").agg(F.max_by("order", F.struct("bad", -F.col("order"))).alias("best"))
    chosen = F.transform("levels", lambda x: F.get(x, F.col("best")))
    return best.select("language", F.map_from_arrays(F.array(*map(F.lit, MEASURES)), chosen).alias("cutoffs"))


def with_verdicts(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``rows`` (language, rules) with two verdicts in ``rules``.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated
    windows.  ``kept``: not failed, and no measure above its language's cutoff.
    """
    rules = F.col("rules")
    failed = (rules["n_words"] < MIN_WORDS) | (100 * rules["n_repeat_words"] > REPEATED_PERCENT * rules["n_words"])
    over = [F.coalesce(share > F.col("cutoffs")[name], F.lit(False)) for name, share in _shares().items()]
    verdict = rules.withField("base_failed", failed).withField("kept", ~failed & ~(over[0] | over[1] | over[2] | over[3]))
    # a language with cutoffs has hundreds of labels, so there are few of them
    return rows.join(F.broadcast(cutoffs), "language", "left").withColumn("rules", verdict).drop("cutoffs")


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) as ``row``, with their measures and verdicts in ``rules``."""
    cutoffs = safe_cutoffs(measurements(docs), labels)
    rows = measured(docs).withColumn("language", F.coalesce(F.col("row.lang").cast("string"), F.lit("")))
    return with_verdicts(rows, cutoffs).select("row", "rules")


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the rules reject."""
    return judged(docs, labels).where("rules.kept").select("row.*")


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdicts for all documents, each measured once."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    numbers = measurements(read("documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return with_verdicts(numbers, safe_cutoffs(numbers, read("labels"))).select("doc_id", *(f"rules.{c}" for c in counts))
