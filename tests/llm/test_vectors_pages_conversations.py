"""Clusters, page texts and conversation tries against brute-force versions on small made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from candlewick.llm import centroid_clusters, main_text, prefix_trie
from candlewick.llm.example_pages import example_page
from candlewick.llm.page_trees import page_tree


def clusters_by_hand(vectors, k, rounds):
    kept = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v in vectors if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids, values = np.array([v for _, v in first]), np.array([v for _, v in kept])
    for round_ in range(rounds + 1):
        far = ((values[:, None] - centroids) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        for c in set(cluster) if round_ < rounds else ():
            centroids[c] = values[cluster == c].sum(axis=0) // (cluster == c).sum()
    return sorted((i, c, far[n, c], far[cluster == c, c].sum(), far.min(axis=1).sum(), tuple(centroids[c])) for n, ((i, _), c) in enumerate(zip(kept, cluster)))


def test_clusters_equal_plain_distances(spark):
    # Made-up vectors: hot copies, large components, and rows that no cluster can take.
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 40 if i % 7 == 0 else 0.3, 64).tolist()) for i in range(300)]
    rows += [(300 + i, [0.5] * 64) for i in range(150)]
    rows += [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = [tuple(r)[:5] + (tuple(r.centroid),) for r in centroid_clusters.cluster_vectors(table, k=6).collect()]
    assert sorted(found) == clusters_by_hand(rows, 6, 3)


def test_few_or_no_vectors_and_null_keys(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroid_clusters.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    found = centroid_clusters.cluster_vectors(spark.createDataFrame([(None, [1.0] * 64), (1, [1.0] * 64), (1, [2.0**40] * 64)], schema)).collect()
    assert len(found) == 3 and {r.vec_id for r in found} == {None, 1}


# A made-up page with what extraction must cope with: broken markup, references, and text that no reader wants.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{x:">"}</style><script>var t="<p>no</p>";</script></head><body>
<header class="site-header"><a href=/>Logo</a></header><nav><ul><li><a href="/a">Menu</a><li><a href="/b">More</a></ul></nav>
<div id="cookie-banner" role="dialog">We use cookies.<button>Accept</button></div><!-- <p>no</p> -->
<article><h1>Fish &amp; chips&nbsp; today</h1><p title='a > b'>First   line<br>second <b>bo<i>ld</i></b>.<p>It&#39;s 1 < 2 &copy; here, and the text goes on for a while.
<div class="ad">Buy this now.</div><ul><li>One item of the list.<li>Another item of the list.</ul><noscript>no</noscript>
<section class="comments"><h3>Comments</h3><div class="comment">I like this very much, thank you for it.</div></section></article>
<aside class="sidebar"><a href="/x">Related</a></aside><form class="newsletter"><label>Mail</label><input></form><footer>&copy; Us</footer>"""
TEXT = "Fish & chips today First line second bold. It's 1 < 2 © here, and the text goes on for a while. One item of the list. Another item of the list."


@pytest.fixture(scope="module")
def page_model(spark):
    return main_text.example_model(spark)


def test_the_article_alone_is_extracted_from_whole_and_odd_pages(spark, page_model):
    long_ = "<p>" + "A sentence of many. " * 40_000 + "</p>"
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<article>" + long_), (5, PAGE), (None, PAGE), (6, "<div>" * 3000 + "<p>Deep down there is a line of text.")]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, html string, text string")
    found = sorted(main_text.main_text(pages, page_model).collect(), key=lambda r: r.page_id or 0)
    assert [r.text for r in found[:4]] == [TEXT, TEXT, "", ""] and found[5].text == TEXT
    assert found[4].text == " ".join(long_[3:-4].split())


def test_held_out_example_pages_are_told_apart(page_model):
    right = total = 0
    for number in range(10**6, 10**6 + 200):
        tree = page_tree(example_page(number))
        length = np.array([len(text or "") for text in tree.texts])
        found = main_text.main_probabilities([tree], page_model) >= 0.5
        right, total = right + length[found == main_text.labels(tree)].sum(), total + length.sum()
    assert right / total > 0.95


def test_messages_give_exact_probabilities(page_model):
    tree = page_tree("<div class=post><p>Some text here.</p><div><a>Link</a></div></div><ul><li>More")
    n = len(tree.parents)
    weights = {}
    for number in range(1 << n):  # every way to label the nodes
        main = [number >> i & 1 for i in range(n)]
        above = [1] + [main[tree.parents[i]] for i in range(1, n)]
        if all(a or not m for a, m in zip(above, main)):
            score = sum(page_model[f % len(page_model), main_text.BOTH if m else main_text.PARENT if a else main_text.NEITHER] for i, (a, m) in enumerate(zip(above, main)) for f in tree.features[i])
            weights[number] = np.exp(score)
    total = sum(weights.values())
    expected = [sum(w for number, w in weights.items() if number >> i & 1) / total for i in range(n)]
    assert np.allclose(main_text.main_probabilities([tree, tree], page_model), expected * 2, atol=1e-9)


def trie_by_hand(rows, ids):
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple((role, text) for *_, role, text in sorted(own)) for conv, own in turns.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node)) for node, own in members.items()}
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, own in members.items()
    }


@pytest.mark.parametrize("subtree", [250_000, 40])
def test_tries_equal_counting_by_hand(spark, monkeypatch, subtree):
    monkeypatch.setattr(prefix_trie, "SUBTREE_TURNS", subtree)
    # Made-up turns: a hot opening, a long conversation, conversations without turns, nulls and conversations that are equal.
    rng = random.Random(2)
    rows = [(c, t, "user" if t % 2 else None, rng.choice("ab") if t > 1 else "é start") for c in range(120) for t in range(rng.randint(1, 7))]
    rows += [(500, t, "user", "x" * (t % 5)) for t in range(300)] + [(501, None, None, None), (None, 1, "user", "lost")]
    table = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(700,), (3,), (None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(table, ids).collect()]
    expected = trie_by_hand(rows, [700, 3])
    assert len(found) == len(expected) and set(found) == expected


def test_a_trie_of_nothing_has_no_rows(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
