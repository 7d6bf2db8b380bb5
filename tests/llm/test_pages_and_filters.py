"""Main texts, conversation prefixes and filter interactions against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import groupby, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.llm import pages, prefixes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

# ---- main texts -------------------------------------------------------------

ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="ad">Buy</div>
<article><header><h1>Big &amp; small</h1></header><p>One<br>two <b>th</b>ree&nbsp;four<p>next
line<form><input>mail</form><script>var t="</p>";</script><table><tr><td>a<td>b</tr></table>
<section id="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; X</footer>"""


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (ARTICLE, ["Big & small", "One two three four", "next line", "a b"]),
        ("<nav>Menu<article><p>in an unclosed menu", ["in an unclosed menu"]),
        ("<main><p>kept</p><div class='cookie-notice'>We use</div></main><p>outside", ["kept"]),
        ("<!-- <article>no</article> --><p class=ad>buy<p>text &lt;b&gt; <", ["text <b> <"]),
        ("<div hidden>x</div><div role=navigation>y</div>plain <i title='a>b'>text</i>", ["plain text"]),
        ("<article><div class=address>kept</div><svg><path/>x</svg></article>", ["kept"]),
        ("", []),
    ],
)
def test_article_of_a_page(html, expected):
    blocks, marked = pages.page_blocks(html)
    assert [text for text, place in blocks if place == (2 if marked else 1)] == expected


def test_runs_that_a_host_repeats_are_removed(spark):
    menu = "Home News Sport Weather About us Contact Help and terms"
    rows = [
        (1, "http://a.example/1", f"<div>{menu}</div><div>only here, a text of this page</div>"),
        (2, "http://a.example/2", f"<div>{menu}</div><div>{'another text ' * 6}</div>"),
        # the same page at two addresses does not make its own text boilerplate
        (3, "http://a.example/2?ref=x", f"<div>{menu}</div><div>{'another text ' * 6}</div>"),
        (4, "http://b.example/1", f"<div>{menu}</div>"),
        (5, "http://c.example/1", f"<nav>{menu}</nav><article>{menu}</article>"),
        (6, "http://c.example/2", f"<nav>{menu}</nav><article>{menu}</article><p>more"),
        (7, None, None),
        (8, "http://[broken", "<p>x"),
        (9, "http://a.example/3", f"<p>new start {menu} and new end"),
    ]
    table = spark.createDataFrame([*rows, rows[0]], "page_id int, url string, html string").withColumn("text", F.lit(0))
    found = pages.main_texts(table.repartition(4)).collect()
    assert len(found) == len(rows) + 1
    assert {r.page_id: r.text for r in found} == {
        1: "only here, a text of this page",
        2: ("another text " * 6).strip(),
        3: ("another text " * 6).strip(),
        4: menu,
        5: menu,
        6: menu,
        7: "",
        8: "x",
        9: "new start and new end",
    }
    assert pages.main_texts(table.limit(0)).count() == 0


def runs_in_suffix_array(texts: list[list[str]]) -> list[set[int]]:
    """Places in each text that are in a run another text has too, by sorting all suffixes."""
    suffixes = sorted((text[i:], page, i) for page, text in enumerate(texts) for i in range(len(text)))
    covered = [set() for _ in texts]
    for _, group in groupby((s for s in suffixes if len(s[0]) >= pages.RUN_WORDS), lambda s: s[0][: pages.RUN_WORDS]):
        neighbours = list(group)
        for _, page, i in neighbours:
            if any(texts[other] != texts[page] for _, other, _ in neighbours):
                covered[page].update(range(i, i + pages.RUN_WORDS))
    return covered


def test_repeated_runs_are_those_of_a_sorted_suffix_array(spark):
    rng = np.random.default_rng(5)
    rows, expected, found_runs = [], {}, 0
    for host in range(12):
        frames = [[f"f{w}" for w in rng.integers(0, 9, size)] for size in rng.integers(3, 25, 4)]
        texts = []
        for _ in range(rng.integers(2, 9)):
            own = [frames[rng.integers(4)][rng.integers(3) :] if rng.random() < 0.6 else [f"w{rng.integers(10**6)}"] * 3 for _ in range(5)]
            texts.append([word for part in own for word in part])
        for text, gone in zip(texts, runs_in_suffix_array(texts), strict=True):
            expected[len(rows)] = " ".join(word for i, word in enumerate(text) if i not in gone)
            rows.append((len(rows), f"http://h{host}.example/{len(rows)}", " ".join(text)))
            found_runs += bool(gone)
    assert found_runs > 20
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in pages.main_texts(table.repartition(5)).collect()} == expected


def test_blocks_that_most_articles_of_a_host_hold_are_removed(spark):
    notice = "Read every new story first: our free letter comes each Monday morning"
    quoted = "a sentence that some of the articles here quote from one another"
    rows, expected = [], {}
    for host in ("a.example", "b.example"):
        for i in range(24):
            own = [f"Title {i}", " ".join(f"{host[0]}{i}w{j}" for j in range(5 + i)), *[quoted] * (i < 11)]
            # a block of the article ends with the notice's words, which stay there
            own += [f"{i} {notice}"] * (i == 3)
            held = host == "a.example" and i % 4 != 0
            blocks = own[:2] + [notice, "Sign up"] * held + own[2:]
            rows.append((len(rows), f"http://{host}/{i}", f"<nav>{notice}</nav><article><p>{'<p>'.join(blocks)}</article>"))
            expected[rows[-1][0]] = "\n\n".join(own)
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    assert {r.page_id: r.text for r in pages.main_texts(table.repartition(3)).collect()} == expected


# ---- conversation prefixes --------------------------------------------------


def plain_tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        words = len(WORDS.findall(node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * words
    return [
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
        for node, own in members.items()
    ]


def test_prefix_tree(spark):
    # chat turns made up for the test
    says = ["hello there", "how are you", "", "one two three", "bye"]
    rng = np.random.default_rng(3)
    talks = {i: [("user", says[w]) for w in rng.integers(0, 3, rng.integers(1, 7))] for i in range(2, 90)}
    talks |= {i: [("user", "hello there"), ("assistant", "fine")] for i in range(100, 160)}
    talks |= {500: [("user", "a b")] * 40, 501: [("user", "a b")] * 39}
    rows = [(c, t, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(600, None, None, "first"), (600, 0, "user", None), (None, 1, "user", "lost")]
    talks[600], talks[700] = [("", "first"), ("user", "")], []
    table = spark.createDataFrame([(*row, "x")[:5] for row in rows], "conv_id long, turn long, role string, text string, words string")
    ids = spark.createDataFrame([(700,), (600,)], "conv_id long")
    found = [tuple(r) for r in prefixes.prefix_tree(table.repartition(5), ids).collect()]
    assert Counter(found) == Counter(plain_tree(talks))
    assert prefixes.prefix_tree(table.limit(0)).count() == 0


def test_repeated_turns_are_turns_of_their_own(spark):
    rows = [(1, 0, "user", "x"), (1, 0, "user", "x"), (2, 0, "user", "x")]
    found = prefixes.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in found.collect()) == [(0, 2), (1, 2), (2, 1)]


def test_slots_are_minimal_and_verified():
    one, two = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    one[:100] = one[0]  # told apart by their second half
    table = prefixes.SlotTable(one, two)
    assert sorted(table(one, two).tolist()) == list(range(5000))
    with pytest.raises(ValueError, match="not in the table"):
        table(one[:1], two[:1] + np.uint64(1))


# ---- filter interactions ----------------------------------------------------


def plain_audit(rows: list[tuple], good: set, toxic: set) -> dict:
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    failed = []
    for doc_id, given, source in rows:
        text = given or ""
        words = WORDS.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        failed.append((source or "", doc_id, {name for name, fail in fails.items() if fail}))
    counts, shares = Counter(), Counter()
    for order in permutations("ABCDE"):
        for part, doc_id, fails in failed:
            gone = False
            for step, name in enumerate(order, start=1):
                key = (part, "".join(order), step)
                if name in fails:
                    found = [2] if gone else [1, *[4] * (doc_id in good), *[5] * (doc_id in toxic)]
                    counts.update((key, at) for at in found)
                    shares[part, name] += not gone
                    gone = True
                counts[key, 3] += fails == {name}
                counts[key, 0] += not gone
    keys = {key for key, _ in counts}
    return {key: (*(counts[key, at] for at in range(6)), shares[key[0], key[1][key[2] - 1]]) for key in keys}
