"""Quality rules kept as a ledger: measurements and one failure bit per rule.

Every rule is evaluated once.  A policy is a named set of rules; applying another
policy, or asking what one rule alone rejects, reads the stored bits and not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import evaluated_once, small_side

BLANKS = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"
#: words of the windows that count as repeated within a text
REPEAT_WORDS = 8

#: rule names in the order of their bits, with the condition under which a text fails
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_line_words > 3 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: policies by version: the rules that reject a text
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _next(items: str, distance: int) -> Column:
    return F.slice(items, distance + 1, F.greatest(F.size(items) - distance, F.lit(0)))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements the rules read; null text has no words.

    Added: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_dup_line_words`` (the words in them, as one short line can be a third of the lines
    of a long text) and ``n_repeat_words`` (words in windows of ``REPEAT_WORDS`` words that
    the text has twice or more).  Columns of these names are replaced.
    """
    own = docs.columns
    text = F.btrim(F.coalesce(text_col, F.lit("")), F.lit(BLANKS))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    different = F.btrim(F.array_join(F.array_distinct("_lines"), "\n"), F.lit(BLANKS))
    rows = (
        docs.withColumn("_text", text)
        .withColumn("_words", F.split("_text", _GAP))
        .withColumn("n_words", F.when(F.col("_text") == "", 0).otherwise(F.size("_words")).cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"))
        # the untrimmed text decides which lines are equal
        .withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn(
            "n_dup_line_words",
            F.when(F.col("n_dup_lines") > 0, F.col("n_words") - F.size(F.split(different, _GAP))).otherwise(0).cast("long"),
        )
        .withColumn("_hash", F.transform("_words", lambda word: F.xxhash64(word)))
    )
    # hashes of two, four and eight consecutive words
    for distance in (1, 2, 4):
        rows = rows.withColumn(
            "_hash", F.zip_with("_hash", _next("_hash", distance), lambda a, b: F.xxhash64(a, b))
        )
    rows = rows.withColumn(
        "_hash", F.slice("_hash", 1, F.greatest(F.col("n_words") - (REPEAT_WORDS - 1), F.lit(0)).cast("int"))
    ).withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_hash")) < F.size("_hash"),
            F.array_sort(F.transform("_hash", lambda h, at: F.struct(h.alias("h"), at.alias("at")))),
        ),
    )

    def same(item: Column, at: Column, step: int) -> Column:
        return F.coalesce(F.get("_sorted", at + step)["h"] == item["h"], F.lit(False))

    repeated = F.filter("_sorted", lambda item, at: same(item, at, -1) | same(item, at, 1))
    rows = rows.withColumn("_at", F.array_sort(F.transform(repeated, lambda item: item["at"])))
    covered = F.zip_with(
        "_at", _next("_at", 1), lambda a, b: F.least(F.lit(REPEAT_WORDS), F.coalesce(b - a, F.lit(REPEAT_WORDS)))
    )
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_dup_line_words"]
    return rows.select(
        *[c for c in own if c not in {*added, "n_repeat_words"}],
        *added,
        F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``measure(docs)`` with ``failures``: bit ``i`` is set if the text fails rule ``i``."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return measure(docs, text_col).withColumn("failures", evaluated_once(total.cast("long")))


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a text breaks no rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: the texts that fail it, and those that only it rejects.

    The ledger is first counted by its bits, so at most one row per combination of
    failures is left for the rules to be compared on.
    """
    mask = policy_mask(policy)
    counts = small_side(
        ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(
            F.count("*").alias("rows")
        )
    )
    names = list(RULES)
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]
    )
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("bits", "rows", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("rows")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("rows")).otherwise(0)).alias("only_this"),
        )
    )
