"""Quality rules per document and per host.

Each document is measured and tested against fixed rules.  Failures are then
counted per host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts themselves, and documents of
hosts whose shrunken rate is too high are rejected as well.  A host with few
documents therefore needs more evidence than a large one.

All measures are built-in column expressions over one row, so text is never
shuffled; hosts are aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import SPACE_PATTERN, WHITE_SPACE
from tickline.session import materialize

WINDOW = 5


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, in the struct ``others``, plus per document ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those that equal an
    earlier line) and ``n_repeat_words`` (words inside five-word windows that occur more than
    once in the text).  Null text has no words."""
    measures = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rest = ["others"]
    docs = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    bare = F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    words = docs.select(
        *rest,
        F.coalesce("text", F.lit("")).alias("text"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_PATTERN + "+")).alias("words"),
    )
    worded_lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    window_at = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    windows = words.select(
        *rest,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        worded_lines.alias("lines"),
        F.when(F.size("words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window_at)).alias("windows"),
    )
    # Only texts with a repeated window sort their windows to find the places.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.select(
        *rest, "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeated, placed).alias("placed"),
    )
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    twins = F.filter(
        "placed",
        lambda w, j: same(w, F.get("placed", j + 1)) | ((j > 0) & same(w, F.get("placed", F.greatest(j - 1, F.lit(0))))),
    )
    starts = ordered.select(
        *rest, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.when(F.col("placed").isNotNull(), F.sort_array(F.transform(twins, lambda w: w["i"]))).alias("starts"),
    )
    # A window covers five words, or fewer where the next one begins sooner.
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).cast("long").alias("n"), i.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return starts.select(
        *rest, *measures[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")
    )


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_symbol_percent: int = 10,
    max_dup_line_percent: int = 30,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """One row per document: its other columns, the measures of ``measure``,
    ``base_failed`` (too few words, or too many repeated ones),
    ``rule_failed`` (that, or too many symbols or repeated lines),
    ``host_rate`` (the host's shrunken failure rate) and ``kept``.

    A document is kept unless ``base_failed`` or its host's rate is above
    ``max_host_rate``; the other rules count against the host only.  Null is
    a host of its own.  An empty table gives an empty result.  Results replace
    columns of ``docs`` with their names.
    """
    measured = measure(docs)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    noisy = (100 * F.col("n_symbols") > max_symbol_percent * F.col("word_chars")) | (
        100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines")
    )
    measured = materialize(measured.withColumn("base_failed", base).withColumn("rule_failed", base | noisy), "rules")
    hosts = measured.groupBy(F.col("others")[host].alias("of_host")).agg(
        F.count(F.lit(1)).alias("of_docs"), F.sum(F.col("rule_failed").cast("long")).alias("of_failed")
    )
    alpha, beta = _beta_prior(hosts)
    rates = hosts.select("of_host", ((F.col("of_failed") + alpha) / (F.col("of_docs") + alpha + beta)).alias("host_rate"))
    judged = (
        measured.join(rates, F.col("others")[host].eqNullSafe(F.col("of_host")), "left")
        .drop("of_host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
    )
    results = [c for c in judged.columns if c != "others"]
    others = [c for c in docs.columns if c != "text" and c not in results]
    return judged.select(*[F.col("others")[c].alias(c) for c in others], *results)


def _beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta prior whose mean and variance match the hosts' failure rates
    (method of moments, less the variance that counting alone brings)."""
    rate = F.col("of_failed") / F.col("of_docs")
    row = hosts.agg(
        (F.sum("of_failed") / F.sum("of_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("of_docs")).alias("noise"),
    ).first()
    if row.mean is None:
        return 1.0, 1.0
    mean = min(max(row.mean, 0.001), 0.999)
    room = mean * (1 - mean)
    between = min(max(row.spread - room * row.noise, room / 1000), room / 2)
    strength = room / between - 1
    return mean * strength, (1 - mean) * strength
