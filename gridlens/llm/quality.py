"""Quality rules: text statistics and robust multivariate outliers.

Fixed rules reject texts of fewer than ten words and those in which over a
fifth of the words lie in repeated five-word passages. All other texts are
compared with what is usual for their language and source: their transformed
statistics form a vector, and a minimum-covariance-determinant estimate of its
centre and spread is computed for each language and source. Each step of the
estimate keeps the three quarters of the rows nearest to the centre so far and
takes centre and spread of those anew, which never enlarges the determinant.
Texts with a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gridlens.llm.storage import written

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
WINDOW = 5


def repeated_words(words: list[bytes]) -> int:
    """Words in five-word windows that occur twice or more, first ones included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    code = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Exact window numbers by doubling: 2 words, 4 words, then 4 and 1.
    two = np.unique(code[:-1] * len(number) + code[1:], return_inverse=True)[1]
    four = np.unique(two[:-2] * len(words) + two[2:], return_inverse=True)[1]
    _, five, times = np.unique(four[:n] * len(number) + code[WINDOW - 1:], return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[five] > 1)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def count_text(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    words = text.encode().split()
    chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return (len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            repeated_words(words), len(lines))


def text_counts(text: Column) -> Column:
    """struct of COUNTS over a whole text; all 0 for a null text."""
    kind = pa.struct([(c, pa.int64()) for c in COUNTS])

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(kind))

    return counted(text)


#: Transformed statistics, and the spread below which a deviation means nothing:
#: many sources have no repeated line at all, and one more is no outlier.
FEATURES = {
    "log(greatest(word_chars, 1) / greatest(n_words, 1))": 0.08,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.05,
    "sqrt(n_dup_lines / greatest(n_lines, 1))": 0.15,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.10,
}
D = len(FEATURES)
PAIRS = list(combinations_with_replacement(range(D), 2))
#: Estimates that may be sent to all tasks, some 25 MB; more are joined by group.
MOST_SENT = 100_000
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567


@F.arrow_udf(ArrayType(DoubleType()))
def _precision(spread: pa.Array) -> pa.Array:
    """Inverse of each covariance matrix, given and returned by PAIRS."""
    out = []
    for row in spread.to_pylist():
        m = np.diag(np.square(list(FEATURES.values())))
        for (i, j), v in zip(PAIRS, row):
            m[i, j] = m[j, i] = (v or 0.0) + m[i, j]
        inverse = np.linalg.inv(m)
        out.append([float(inverse[i, j]) for i, j in PAIRS])
    return pa.array(out, pa.list_(pa.float64()))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(D)]
    terms = [gap[i] * gap[j] * F.col("precision")[n] * (1 if i == j else 2) for n, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def robust_estimates(rows: DataFrame, core: float = 0.75, steps: int = 4) -> DataFrame:
    """(g, centre, precision, scale) per group of ``rows`` (g, x)."""
    x = [F.col("x")[i] for i in range(D)]
    middle = rows.groupBy("g").agg(*(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, v in enumerate(x)))
    width = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0) for i, j in PAIRS]
    now = written(middle.select("g", F.array(*(F.col(f"q{i}")[1] for i in range(D))).alias("centre"),
                                _precision(F.array(*width)).alias("precision")), "quality-estimates")
    # One short row per group: sent to all tasks, so that no large group meets in one.
    sent = F.broadcast if now.count() <= MOST_SENT else lambda table: table
    for _ in range(steps):
        placed = rows.join(sent(now), "g").select("g", "x", _distance().alias("d"))
        limit = placed.groupBy("g").agg(F.percentile_approx("d", core, 1000).alias("most"))
        near = rows.join(sent(now.join(limit, "g")), "g").where(_distance() <= F.col("most"))
        moments = near.groupBy("g").agg(F.array(*(F.avg(v) for v in x)).alias("centre"),
                                        F.array(*(F.covar_pop(x[i], x[j]) for i, j in PAIRS)).alias("spread"))
        now = written(moments.select("g", "centre", _precision("spread").alias("precision")), "quality-estimates")
    scale = rows.join(sent(now), "g").groupBy("g").agg((F.percentile_approx(_distance(), 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return now.join(scale, "g")


def judge(docs: DataFrame, cutoff: float = 40.0, least_rows: int = 60) -> DataFrame:
    """(doc_id, COUNTS, base_failed, distance, kept) for every document.

    ``kept`` is false where a fixed rule fails or the squared Mahalanobis
    distance exceeds ``cutoff`` (chi-squared with four degrees of freedom
    exceeds 40 less than once in ten million rows). Sources with fewer than
    ``least_rows`` rows that pass the fixed rules are judged with the others of their
    language, and languages with fewer by an estimate over all passing rows; only if
    the whole table has fewer, nothing sets a standard and all are kept. A null language
    or source is a value like any other; a null or blank text has 0 words and fails.
    Rows with a null or repeated id are judged one by one.
    """
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c")).select(
        "doc_id", "lang", "source", "c.*")
    counted = counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    counted = written(counted.withColumn("x", F.array(*(F.expr(f).cast("double") for f in FEATURES))), "quality-counts")

    # Group names: JSON keeps null apart from any text.
    own, language = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    passed = counted.where("not base_failed")
    size = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    size = size.withColumn("g", F.when(F.col("n") >= least_rows, own).otherwise(language))
    pooled = size.groupBy("g").agg(F.sum("n").alias("total"))
    named = size.join(pooled, "g").select(
        "lang", "source", F.when(F.col("total") >= least_rows, F.col("g")).otherwise("all").alias("g"))
    named = written(named, "quality-groups")

    same = [counted.lang.eqNullSafe(named.lang), counted.source.eqNullSafe(named.source)]
    placed = counted.join(named, same, "left").select(counted["*"], F.coalesce("g", F.lit("all")).alias("g"))
    sound = placed.where("not base_failed")
    rows = sound.where("g <> 'all'").select("g", "x")
    if (size.agg(F.sum("n")).first()[0] or 0) >= least_rows:
        rows = rows.union(sound.select(F.lit("all"), "x"))
    found = written(robust_estimates(rows), "quality-estimates")
    if found.count() <= MOST_SENT:
        found = F.broadcast(found)
    judged = placed.join(found, "g", "left").withColumn("distance", _distance() / F.greatest("scale", F.lit(1.0)))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))
