"""Quality rules as weak supervision: rules vote or abstain, and their votes are weighed by estimated accuracies.

Demanding that a document pass every rule throws good text away for one odd measure.
Here each rule votes for good or for bad quality, or abstains between its two limits.
Expectation-maximisation then estimates, without any labels, how often each rule votes
which way on good and on bad documents, and each document gets the probability that it is good.
Texts are measured, voted on and judged with built-in functions and aggregates. The estimation needs
only how many documents cast each pattern of votes: a handful of patterns in practice, and never more than
three to the power of the number of rules.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.stored import stored

BLANKS = " \t\n\x0b\f\r"
BLANK = r"[\x20\x09-\x0D]"
NO_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


class Rule(NamedTuple):
    """A measure that speaks for a good document up to ``good`` and for a bad one from ``bad`` on."""

    name: str
    measure: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.3),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1, 0.35),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.05, 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.4),
    Rule("shouting", "n_exclamations / n_words", 0.05, 0.3),
    Rule("few_letters", "1 - n_letters / word_chars", 0.1, 0.2),
    Rule("lone_signs", "n_lone_signs / n_words", 0.02, 0.15),
    Rule("odd_word_length", "abs(ln(word_chars / n_words / 5.5))", 0.4, 0.9),
)
ITERATIONS = 50
# A priori, how often rules vote "bad" on good and on bad documents, with the weight of a share of all documents.
PRIOR_ON_GOOD, PRIOR_ON_BAD, PRIOR_WEIGHT = 0.005, 0.3, 0.02
# A rule that fires on more good documents than this is measuring bad quality: its surplus belongs to bad documents.
MOST_ON_GOOD = 0.02
# At least half of all documents count as good, since votes alone do not say which of two groups is the good one. In a corpus
# that is mostly junk the start of the log-odds is therefore too high, and junk needs clearer votes to be dropped.
LEAST_GOOD_SHARE, MOST_GOOD_SHARE = 0.5, 0.99


def repeated_words(words: str) -> Column:
    """How many words lie in windows of three words that the text has twice or more.

    Each window's hash and place share one number, the place in as many low bits as it needs; after
    sorting, equal windows are neighbours. Places in order then give the words that they cover.
    """
    bits = f"cast(ceil(log2(size({words}) + 1)) as int)"
    keys = f"transform(slice({words}, 1, size({words}) - {WINDOW - 1}), (w, i) -> shiftleft(xxhash64(w, {words}[i + 1], {words}[i + 2]), {bits}) | i)"
    same = f"shiftrightunsigned(x, {bits}) = shiftrightunsigned(get(k, {{}}), {bits})"
    repeated = f"filter(k, (x, i) -> coalesce({same.format('i - 1')}, false) or coalesce({same.format('i + 1')}, false))"
    places = f"sort_array(transform({repeated}, x -> x & (shiftleft(1L, {bits}) - 1)))"
    covered = f"aggregate(p, struct(0L as total, -{WINDOW}L as last), (a, x) -> struct(a.total + least({WINDOW}L, x - a.last) as total, x as last), a -> a.total)"
    # One-element arrays name the sorted keys and the places, so that each is computed once.
    return F.expr(
        f"case when size({words}) < {WINDOW + 1} then 0L else "
        f"transform(transform(array(sort_array({keys})), k -> {places}), p -> {covered})[0] end"
    )


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count words, symbols, repeats, lines and capitals of every whole text. A null text has none of them."""
    texts = docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(BLANKS))
    split = texts.select(
        "key",
        "text",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    only = lambda signs: F.length(F.regexp_replace("text", f"[^{signs}]+", "")).cast("long")
    return split.select(
        F.col("key").alias(key),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only(SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"),
        only(r"\p{Lu}").alias("n_capitals"),
        only("!").alias("n_exclamations"),
        only(r"\p{L}").alias("n_letters"),
        F.regexp_count("text", F.lit(rf"(?<!{NO_BLANK})[^\p{{L}}\p{{N}}\x20\x09-\x0D]+(?!{NO_BLANK})")).cast("long").alias("n_lone_signs"),
    )


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for an abstention; texts without words abstain."""
    value = F.expr(f"case when n_words > 0 then {rule.measure} end")
    return F.when(value <= rule.good, 1).when(value >= rule.bad, -1).otherwise(0)


class Accuracies(NamedTuple):
    """The share of good documents, and how often each rule votes "bad" on good and on bad ones when it votes."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]


def log_odds(accuracies: Accuracies) -> tuple[float, list[dict[int, float]]]:
    """What the share of good documents and each rule's possible votes add to the log-odds of good quality."""
    start = math.log(accuracies.good_share / (1 - accuracies.good_share))
    return start, [
        {-1: math.log(good / bad), 0: 0.0, 1: math.log((1 - good) / (1 - bad))}
        for good, bad in zip(accuracies.on_good, accuracies.on_bad)
    ]


def estimate(patterns: list[tuple[tuple[int, ...], int]]) -> Accuracies:
    """Expectation-maximisation over vote patterns with their numbers of documents.

    The priors and bounds keep "bad" votes speaking for bad documents, also where nearly all documents are good.
    """
    found = Accuracies(0.8, (PRIOR_ON_GOOD,) * len(RULES), (PRIOR_ON_BAD,) * len(RULES))
    total = sum(n for _, n in patterns)
    extra = PRIOR_WEIGHT * total + 1
    for _ in range(ITERATIONS if total else 0):
        start, weights = log_odds(found)
        good = [1 / (1 + math.exp(-start - sum(w[v] for w, v in zip(weights, votes)))) for votes, _ in patterns]

        def against(rule: int, share: list[float], prior: float) -> float:
            voted = [(votes[rule], n * p) for (votes, n), p in zip(patterns, share) if votes[rule]]
            return (sum(n for vote, n in voted if vote < 0) + extra * prior) / (sum(n for _, n in voted) + extra)

        bad = [1 - p for p in good]
        on_good = tuple(min(against(k, good, PRIOR_ON_GOOD), MOST_ON_GOOD) for k in range(len(RULES)))
        on_bad = tuple(max(against(k, bad, PRIOR_ON_BAD), on_good[k]) for k in range(len(RULES)))
        share = sum(n * p for (_, n), p in zip(patterns, good)) / total
        found = Accuracies(min(max(share, LEAST_GOOD_SHARE), MOST_GOOD_SHARE), on_good, on_bad)
    return found


def posterior(accuracies: Accuracies) -> Column:
    """The probability that a document with its votes is good."""
    odds, weights = log_odds(accuracies)
    terms = [F.when(F.col(r.name) == -1, w[-1]).when(F.col(r.name) == 1, w[1]).otherwise(0.0) for r, w in zip(RULES, weights)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(odds))))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, votes, the probability of good quality and the verdict, one row for each document.

    ``base_failed`` marks texts with fewer than 50 words or with more than half of their words in repeated
    windows; ``kept`` is false for them and otherwise says whether good quality is the likelier. Null and
    empty texts fail. Repeated rows get equal results and an empty table gives no rows. Other columns are left out.
    """
    names = [rule.name for rule in RULES]
    measured = stored(measure(docs, key, text).select("*", *(vote(rule).alias(rule.name) for rule in RULES)), "quality-measures")
    accuracies = estimate([(tuple(row)[:-1], row["n"]) for row in measured.groupBy(*names).agg(F.count("*").alias("n")).collect()])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("good_probability", posterior(accuracies)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    )
