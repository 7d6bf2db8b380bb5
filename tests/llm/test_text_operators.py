"""Each operator against a plain version of what it computes."""

from __future__ import annotations

import re
from collections import Counter

import pytest
import xxhash
from starmart.llm import mixing, quality, secrets, simhash, substring
from starmart.llm.trigrams import trigram_query

BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def plain_spans(text: str | None) -> str:
    found = []
    for number, rule in enumerate(secrets.RULES):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.min_chars:
                found.append((match.start(), number, match.end()))
    return ",".join(f"{secrets.RULES[n].kind}:{start}:{end}" for start, n, end in sorted(found))


def test_redaction_covers_overlapping_spans(spark):
    # a password made up for the test
    text = "é password=" + "ab12" * 9 + " end"
    rows = secrets.find_secrets(spark.createDataFrame([(text,), (None,), ("ok",)], "text string"))
    assert [r[0] for r in rows.select(secrets.redacted()).collect()] == ["é <secret> end", None, "ok"]


def test_trigram_queries():
    assert trigram_query("abc|xbcd") == [frozenset({"abc"}), frozenset({"xbc", "bcd"})]
    assert trigram_query("(?i)KEY[0-9]+") == [frozenset({"key"})]
    assert trigram_query("ab?c") is None
    assert trigram_query("ab?c[xy]") == [frozenset(c) for c in (["abc", "bcx"], ["abc", "bcy"], ["acx"], ["acy"])]
    assert trigram_query("[0-9]{9}") is None
    assert trigram_query("(foo|[0-9]+)bar") == [frozenset({"bar"})]
    assert trigram_query("(one)*two") == [frozenset({"two"})]


def plain_fingerprint(text: str | None, k: int) -> int:
    words = BLANK.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits: dict[int, int], most: int) -> dict[int, int]:
    component = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= most and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


@pytest.mark.parametrize("bucket_rows", [3, 1_000])
def test_links_connect_chains_and_dense_groups(spark, bucket_rows):
    centre = 0x0123456789ABCDEF
    bits = {centre ^ (1 << i) ^ (1 << j) for i in range(0, 64, 5) for j in range(0, 64, 7)}
    bits |= {(1 << n) - 1 for n in range(0, 64, 4)} | {(n * 0x9E3779B97F4A7C15) % 2**64 for n in range(60)}
    nodes = {n: b for n, b in enumerate(sorted(bits))}
    table = spark.createDataFrame([(b - 2**64 if b >> 63 else b, n) for n, b in nodes.items()], "bits long, node long")
    links = simhash.near_duplicate_links(table, 4, bucket_rows)
    from starmart.llm.components import connected_components

    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: found.get(n, n) for n in nodes} == plain_components(nodes, 4)


def plain_measures(text: str | None) -> tuple:
    words = BLANK.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if BLANK.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    again = [line for i, line in enumerate(lines) if line in lines[:i]]
    held = sum(len(BLANK.findall(line)) for line in again)
    return len(words), sum(map(len, words)), symbols, len(again), held, len(covered)


def test_repeated_lines_are_judged_by_their_words(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts_kept = {f"see the notes\n{long}\nsee the notes": True, f"{long}\n{long}\nsee the notes": False}
    ledger = quality.ledger(spark.createDataFrame([(text,) for text in texts_kept], "text string"))
    bit = 1 << list(quality.RULES).index("repeated_lines")
    assert {r.text: not r.failures & bit for r in ledger.collect()} == texts_kept
    assert {r.text: r.kept for r in ledger.select("text", quality.passes("v1").alias("kept")).collect()} == texts_kept


def plain_removal(rows: list, size: int) -> dict:
    ordered = sorted({(r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows})
    seen: dict[tuple, tuple] = {}
    kept = {}
    for unnamed, doc_id, text in ordered:
        words = BLANK.findall(text)
        gone, own = set(), {}
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in own or window in seen:
                gone.update(range(i, i + size))
            own[window] = i
        if not unnamed:
            seen.update(own)
        kept[None if unnamed else doc_id, text] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return kept


@pytest.mark.parametrize("text", ["", None, "ten words are too few to hold even one window"])
def test_texts_without_a_window_stay_whole(spark, text):
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = substring.remove_repeated_windows(table).first()
    assert (row.n_words, row.n_removed, row.kept) == (len((text or "").split()), 0, text or "")


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        whole = sum(w for s, w in weight.items() if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / whole for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_heavier_documents_are_drawn_first(spark):
    rows = [(i, ("fine words here " if i % 2 else "#1 $2 %3 ") * 5, "a" if i < 4_000 else "b") for i in range(8_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.mix_sources(docs, weights=(1.5, 0.5)).where("source = 'b' AND epochs = 1").collect()
    fine = sum(r.doc_id % 2 for r in drawn)
    assert fine > 0.6 * len(drawn) > 0
