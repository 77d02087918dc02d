"""Licenses, quality rules, fingerprints, near-duplicates and classifiers against brute force and held-out labels."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import fingerprints, labels, license_scan, near_duplicates, quality_classifier, quality_rules, toxicity
from candlewick.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(request, spark, data_root):
    return read_table(spark, f"{data_root}/{request.param}", "documents").withColumnRenamed("lang", "label").cache()


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def test_license_phrases_stand_where_a_plain_search_finds_them(documents, texts):
    for row in license_scan.scan_licenses(documents).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (i, label) for phrase, label in license_scan.PHRASES.items()
            for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_notices_match_by_containment(spark):
    label, notice = license_scan.NOTICES[0]
    words = notice.split()
    rows = [(1, "x " * 90 + notice.upper()), (2, " ".join(words[: len(words) // 2])), (3, None), (None, notice), (1, "other text")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.labels, r.score) for r in found) == [(0, label, 1.0), (1, "", 0.0), (1, label, 1.0), (2, "", 0.0), (3, "", 0.0)]


def test_license_scan_takes_odd_and_repeated_rows(spark):
    notice = license_scan.NOTICES[1][1]
    rows = [(None, None), (1, ""), (1, " .,- "), (2, f"--{notice}!"), (2, f"--{notice}!"), (2, notice.replace(" ", ", ")), (None, "\u00c9t\u00e9 (2)")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.labels, r.score) for r in found) == [
        (0, 0, "", 0.0), (0, 2, "", 0.0), (1, 0, "", 0.0), (1, 0, "", 0.0), *[(2, 8, "mit", 1.0)] * 3
    ]


def test_license_scan_cleans_a_text_once_a_pass(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    plan = license_scan.scan_licenses(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1 and plan.count("split(") == 1


def test_notices_that_differ_in_a_name_are_told_apart(spark):
    notices = {label: text for label, text in reversed(license_scan.NOTICES)}
    cases = {
        "released under the terms of the BSD license": "", "released under the terms of the MIT license": "mit",
        "This library is free: " + notices["gpl"]: "gpl", notices["lgpl"]: "lgpl", notices["lgpl"].replace("lesser", "library"): "lgpl",
        notices["cc-by"]: "cc-by", notices["mpl-2"].replace("mozilla", "eclipse"): "",
        notices["cc-by"].replace("attribution", "Attribution-NonCommercial"): "cc-by,cc-by-nc",
        notices["cc-by"].replace("attribution", "Attribution-Non-Commercial-Share-Alike"): "cc-by,cc-by-nc,cc-by-sa",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_quality_measures_equal_a_plain_count(documents, texts):
    for row in quality_rules.judge(documents).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_verdicts_follow_from_the_measures(documents):
    rows = quality_rules.judge(documents).collect()

    def vote(rule, row):
        if not row.n_words:
            return 0
        value = eval(rule.measure, {"ln": math.log, "abs": abs}, row.asDict())
        return 1 if value <= rule.good else -1 if value >= rule.bad else 0

    votes = [tuple(vote(rule, row) for rule in quality_rules.RULES) for row in rows]
    start, weights = quality_rules.log_odds(quality_rules.estimate(sorted(Counter(votes).items())))
    for row, own in zip(rows, votes):
        good = start + sum(w[v] for w, v in zip(weights, own)) >= 0
        assert row.kept == (good and not row.base_failed)


def test_votes_alone_separate_good_from_bad():
    # Made-up votes: three rules that often fire together on bad documents.
    good, bad = (1,) * len(quality_rules.RULES), (-1, -1, -1) + (1,) * (len(quality_rules.RULES) - 3)
    start, weights = quality_rules.log_odds(quality_rules.estimate([(good, 900), (bad, 100)]))
    odds = lambda votes: start + sum(w[v] for w, v in zip(weights, votes))
    assert odds(good) > 2 and odds(bad) < -2
    start, weights = quality_rules.log_odds(quality_rules.estimate([(good, 900)]))
    assert odds(good) > 2


def test_fingerprints_follow_the_text(documents, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(documents).collect()}
    order = sorted(texts)
    prints = {}
    for here, following in zip(order, order[1:] + order[:1]):
        text, half, row = texts[here], len(texts[here]) // 2, rows[here]
        edited = text[: len(text) - half] + texts[following][:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_next <= 1 and (edited != text or row.near_edited == 1)
    long = [r for r in rows.values() if r.n_chars > 1000]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.2


def test_fingerprints_hold_the_whole_text_in_order(spark):
    # Made-up texts of numbered words.
    words = [f"w{i}" for i in range(3000)]
    repeated = words[:20]
    texts = {
        "whole": words, "late edit": words[:2400] + [f"x{i}" for i in range(600)], "inserted": ["new"] * 3 + words,
        "shuffled": [w for i in np.random.default_rng(3).permutation(300) for w in words[10 * i : 10 * i + 10]],
        "other": [f"v{i}" for i in range(3000)], "twice": repeated * 40, "once": repeated * 20,
    }
    docs = spark.createDataFrame([(name, " ".join(text)) for name, text in texts.items()], "name string, text string")
    prints = docs.withColumn("fingerprint", fingerprints.fingerprint("text")).cache()
    anchors = {r.name: r.fingerprint.split() for r in prints.collect()}
    assert 0.35 < len(anchors["whole"]) / len(words) < 0.45 and all(len(set(a)) == len(a) for a in anchors.values())
    start = prints.where("name = 'whole'").select("fingerprint").first()[0]
    alike = {r.name: r.x for r in prints.select("name", fingerprints.likeness(F.lit(start), F.col("fingerprint")).alias("x")).collect()}
    assert alike["whole"] == 1 and alike["inserted"] > 0.98 and alike["other"] == 0
    assert abs(alike["late edit"] - 2400 / 3600) < 0.03
    shared = len(set(anchors["whole"]) & set(anchors["shuffled"])) / len(set(anchors["whole"]) | set(anchors["shuffled"]))
    assert alike["shuffled"] < shared - 0.1
    assert len(anchors["twice"]) > 1.9 * len(anchors["once"])


def test_outlying_and_missing_keys_leave_documents_spread(spark):
    # Made-up keys: most lie close together, one far away, and many are missing.
    keys = [*range(3000), 2**62, *[None] * 1000]
    rows = [(k, f"text {i} of many") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    placed = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "text")
    assert fingerprints.in_ranges(placed).groupBy("bucket").count().agg(F.max("count")).first()[0] < 1000
    order = sorted((-(2**63) if k is None else k, text) for k, text in rows)
    following = {here[1]: after[1] for here, after in zip(order, order[1:] + order[:1])}
    assert {r.text: r.next_text for r in fingerprints.with_next(placed).collect()} == following


def brute_force_classes(texts):
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        sets[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter([text])
    for i in texts:
        for j in texts:
            if i < j and sets[i].keys() & sets[j].keys():
                shared = (sets[i] & sets[j]).total()
                if shared >= 0.8 * (sets[i].total() + sets[j].total() - shared):
                    a, b = sorted((root(i), root(j)))
                    parent[b] = a
    return {i: root(i) for i in texts}


def test_near_duplicate_classes_equal_brute_force(spark):
    # Made-up texts: a hot group of copies with one to forty changed words, repeated passages, and texts without words.
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in rng.integers(0, 90, 150)]
    texts = {0: "", 1: "", 2: "...", 3: "one two", 4: "One, two!", 5: "a b " * 100, 6: "a b " * 95}
    for i in range(7, 160):
        words = list(base)
        for k in rng.integers(0, 150, rng.integers(1, 12)):
            words[k] = f"x{i}-{k}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, node int").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == brute_force_classes(texts)


def test_signatures_estimate_weighted_similarity():
    one, other = np.arange(400, dtype=np.uint64), np.arange(100, 500, dtype=np.uint64)
    counts = np.where(np.arange(500) % 5 == 0, 6, 1)
    rows = np.repeat([0, 1], 400)
    found = near_duplicates.signatures(rows, np.concatenate((one, other)), np.concatenate((counts[:400], counts[100:])), 2, 2048)
    true = counts[100:400].sum() / counts.sum()
    assert abs((found[0] == found[1]).mean() - true) < 0.05


def test_classifiers_hold_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, marks = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    known = docs.join(marks, "doc_id").where(labels.held_out())
    quality = quality_classifier.score_quality(known, quality_classifier.fit_quality(docs, marks)).join(marks, "doc_id").toPandas()
    assert ((quality.score >= 0.7) == (quality.quality == 1)).mean() > 0.97
    toxic = toxicity.score_toxicity(known, toxicity.fit_toxicity(docs, marks)).join(marks, "doc_id").toPandas()
    assert toxic.score[toxic.toxic == 1].ge(0.3).mean() > 0.8 and toxic.score[toxic.toxic == 0].ge(0.3).mean() < 0.06


def test_classifiers_take_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (
        quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, marks)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks)),
    ):
        assert all(0 <= r.score <= 1 for r in scores.collect()) and scores.count() == 3


def test_all_text_operators_take_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (license_scan.scan_licenses, quality_rules.judge, fingerprints.compare_with_edits, near_duplicates.near_duplicate_classes):
        assert operator(none).count() == 0


def test_documents_with_equal_ids_are_told_apart_and_links_counted(spark):
    # Made-up texts: two unrelated documents share an id, one of them has a near copy.
    words = [f"w{i}" for i in range(100)]
    near = " ".join(words[:99] + ["new"])
    rows = [(1, " ".join(words)), (1, "something else"), (2, near), (None, near), (None, "alone")]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.n_links) for r in found) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]
    assert sum(r.is_first for r in found) == 3 and sum(r.class_id == 1 for r in found) == 4
