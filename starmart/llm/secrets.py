"""Secret scans that read a trigram index first and verify only candidate texts.

Each rule's regular expression gives a Boolean trigram query.  An inverted index
lists, for each trigram the queries need, the texts that hold it; intersecting its
postings leaves the candidates.  Rules without a mandatory trigram scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import evaluated_once, small_side
from starmart.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: the rules in the order that breaks ties between spans of equal start
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", min_chars=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``texts(text)``: ``(trigram, key)``, ``key`` being the text's hash."""
    lower = texts.select(_key(F.col("text")).alias("key"), F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.col("lower").contains(t), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "key")


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(key, rules)``: texts whose trigrams satisfy the query of a rule, as bits by rule number."""
    members = [
        (trigram, clause_no, rule_no, 1 << at, (1 << len(clause)) - 1)
        for rule_no, rule in enumerate(rules)
        for clause_no, clause in enumerate(trigram_query(rule.pattern) or [])
        for at, trigram in enumerate(sorted(clause))
    ]
    session = texts.sparkSession
    clauses = session.createDataFrame(
        members, "trigram string, clause int, rule int, bit long, whole long"
    )
    found = postings(texts, sorted({m[0] for m in members}))
    return (
        found.join(F.broadcast(clauses), "trigram")  # as many rows as the rules have trigrams
        .groupBy("key", "rule", "clause", "whole")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = whole")
        .groupBy("key")
        .agg(F.bit_or(F.expr("shiftleft(1L, rule)")).alias("rules"))
    )


def _spans(rule: Rule, number: int) -> Column:
    """Spans of the matches in column ``text``: the pieces between them give their places."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda piece: F.length(piece))
    sizes = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.length(m))
    checked = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda m: F.length(m))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        kept = F.when(match["checked"] >= rule.min_chars, F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), kept.otherwise(state["found"]).alias("found"))

    matches = F.filter(
        F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), checked.alias("checked")),
        lambda m: m["size"].isNotNull(),
    )
    return F.aggregate(
        matches, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda state: state["found"]
    )


def find_secrets(
    docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``docs`` with ``spans``: an array of ``(start, kind, end)`` sorted by start, then kind.

    ``kind`` is the number of the rule; places count code points, the end is exclusive.
    Matches of one rule never overlap.  Null and empty texts have no spans, repeated rows
    have equal ones, and a column named ``spans`` is replaced.
    """
    own = [F.col(f"_doc.{c}").alias(c) for c in docs.columns if c != "spans"]
    rows = docs.select(F.struct("*").alias("_doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("key", _key(F.col("text")))
    found = small_side(candidates(rows.select("text"), rules))
    rows = rows.join(found, "key", "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = []
    for number, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            wanted = F.coalesce(F.col("rules"), F.lit(0)).bitwiseAND(F.lit(1 << number)) != 0
        else:
            wanted = F.col("text").rlike(rule.pattern)
        spans.append(F.when(wanted, _spans(rule, number)).otherwise(none))
    return rows.select(*own, evaluated_once(F.array_sort(F.concat(*spans))).alias("spans"))


def span_list(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def redacted(text_col: str = "text", spans_col: str = "spans", mark: str = "<secret>") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    text = F.col(text_col)

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), out.otherwise(state["out"]).alias("out")
        )

    done = F.aggregate(
        spans_col,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        add,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans_col) > 0, done).otherwise(text)
