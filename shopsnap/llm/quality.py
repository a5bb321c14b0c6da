"""Quality filtering by rules that vote, with accuracies estimated from their agreement.

Each rule looks at one property of a text and votes good or bad, or abstains when the property says little.
No labels are used: expectation-maximisation over the vote patterns of all documents estimates how often each
rule votes each way on good and on bad texts. The posterior probability of being good then decides, so
one mistaken rule does not reject a text that the others vouch for. There are at most 3^8 patterns.

A text also fails outright with fewer than 50 words, or if more than half of its words stand in
three-word runs that the text repeats. So null and empty texts fail. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import quoted, stored

SPACE = r"\x20\x09-\x0D"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
KEPT_FROM = 0.5  # posterior probability of being good


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns and the struct ``measures``: counts that the rules and the basic filter use."""
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    left = lambda signs: F.length(F.regexp_replace(body, f"[^{signs}]+", "")).cast("long")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    docs = docs.withColumn("__words", F.array_remove(F.split(body, f"[{SPACE}]+"), "")).withColumn("__lines", lines)
    count = F.size("__words")
    # A code for each three-word run, mixed from the codes of its words.
    rest = lambda values, k: F.slice(values, k, F.greatest(F.size(values), F.lit(1)))
    mixed = lambda k: lambda a, b: a.bitwiseXOR(F.shiftleft(b, k))
    docs = docs.withColumn("__codes", F.transform("__words", lambda word: F.xxhash64(word)))
    pairs = F.zip_with("__codes", rest("__codes", 2), mixed(1))
    docs = docs.withColumn("__codes", F.slice(F.zip_with(pairs, rest("__codes", 3), mixed(2)), 1, F.greatest(count - 2, F.lit(0))))
    # Only where runs repeat are they sorted, each with its place in the low part of its code.
    repeats = F.size(F.array_distinct("__codes")) < F.size("__codes")
    docs = docs.withColumn("__runs", F.size("__codes").cast("long")).withColumn(
        "__codes",
        F.when(repeats, F.sort_array(F.transform("__codes", lambda x, k: F.shiftright(x, 1) - F.pmod(F.shiftright(x, 1), F.col("__runs")) + k))),
    )
    place = lambda x: F.pmod(x, F.col("__runs"))
    same = lambda a, b: F.when(a - place(a) == b - place(b), F.array(place(a), place(b)))
    twice = F.filter(F.zip_with("__codes", rest("__codes", 2), same), lambda x: x.isNotNull())
    docs = docs.withColumn("__twice", F.sort_array(F.array_distinct(F.flatten(twice))))
    covered = F.aggregate(
        F.zip_with("__twice", rest("__twice", 2), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    )
    measures = F.struct(
        count.cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        left(r"#*$%&|<>").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        left("A-Z").alias("n_capitals"),
        left("!").alias("n_shouts"),
        left(".?").alias("n_stops"),
    )
    return docs.withColumn("measures", measures).drop("__words", "__lines", "__runs", "__codes", "__twice")


def rule_votes(m: Column) -> list[Column]:
    """1 for good, 0 for bad and null for an abstention, one column per rule."""
    vote = lambda bad, good: F.when(bad, F.lit(0)).when(good, F.lit(1)).cast("int")
    words, chars = m.n_words, m.word_chars
    return [
        vote(20 * m.n_symbols > words, 100 * m.n_symbols < words),
        vote(5 * m.n_symbols > words, 20 * m.n_symbols < words),
        vote(3 * m.n_repeat_words > words, 10 * m.n_repeat_words < words),
        vote(5 * m.n_dup_lines > 2 * m.n_lines, 5 * m.n_dup_lines < m.n_lines),
        vote(5 * m.n_capitals > chars, 10 * m.n_capitals < chars),
        vote(10 * m.n_shouts > words, 50 * m.n_shouts < words),
        vote(200 * m.n_stops < words, (50 * m.n_stops > words) & (2 * m.n_stops < words)),
        vote((chars < 3 * words) | (chars > 15 * words), (chars > 4 * words) & (chars < 10 * words)),
    ]


#: How often rules are first thought to vote bad, abstain and vote good on bad and on good texts.
FIRST_GUESS = ({0: 0.3, None: 0.1, 1: 0.6}, {0: 0.02, None: 0.08, 1: 0.9})


def estimate_accuracies(patterns: dict[tuple[int | None, ...], int], rounds: int = 50) -> dict[tuple, float]:
    """The posterior probability of a good text for each vote pattern, given how often each occurs.

    A rule never counts as voting bad on good texts more often than first guessed: a fault that
    is common in the collection stays a fault.
    """
    size, total = len(next(iter(patterns), ())), sum(patterns.values())
    good, chance = 0.8, [FIRST_GUESS] * size
    posterior: dict[tuple, float] = {}
    for _ in range(rounds if patterns else 0):
        for votes in patterns:
            odds = [share * prod(c[kind][v] for v, c in zip(votes, chance)) for kind, share in ((0, 1 - good), (1, good))]
            posterior[votes] = odds[1] / sum(odds)
        good = min(0.99, max(0.5, sum(n * posterior[v] for v, n in patterns.items()) / total))
        chance = [tuple(_vote_shares(patterns, posterior, k, kind) for kind in (0, 1)) for k in range(size)]
        for _, good_text in chance:
            good_text[0] = min(good_text[0], FIRST_GUESS[1][0])
    return posterior


def _vote_shares(patterns: dict[tuple, int], posterior: dict[tuple, float], rule: int, kind: int) -> dict:
    """How often a rule votes each way on texts of a kind; ten imagined texts follow the first guess."""
    cast = {vote: 10 * share for vote, share in FIRST_GUESS[kind].items()}
    for votes, n in patterns.items():
        cast[votes[rule]] += n * (posterior[votes] if kind else 1 - posterior[votes])
    return {vote: n / sum(cast.values()) for vote, n in cast.items()}


def judge_quality(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of all rows with ``measures``, ``base_failed``, ``quality`` and ``kept``."""
    measured = text_measures(docs, text).select(*map(quoted, keep), "measures")
    measured = stored(measured.withColumn("votes", F.array(*rule_votes(F.col("measures")))), "quality-votes")
    patterns = {tuple(row.votes): row["count"] for row in measured.groupBy("votes").count().collect()}
    posterior = estimate_accuracies(patterns)
    kind = "struct<votes: array<int>, quality: double>"
    table = docs.sparkSession.createDataFrame([([*v], p) for v, p in posterior.items()], kind)
    m = F.col("measures")
    failed = (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED * m.n_words)
    key = lambda votes: F.concat_ws(",", F.transform(votes, lambda v: F.coalesce(v.cast("string"), F.lit("-"))))
    table = table.select(key(F.col("votes")).alias("__key"), "quality")
    judged = measured.withColumn("__key", key(F.col("votes"))).join(F.broadcast(table), "__key", "left")
    return judged.drop("__key", "votes").withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("quality") >= KEPT_FROM)
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns, whatever their names."""
    packed = docs.select(F.struct("*").alias("__document"), "text")
    return judge_quality(packed, ["__document"]).where("kept").select("__document.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic measures of every document, whether it fails outright, and whether it is kept."""
    basic = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    return judged.select("doc_id", *(f"measures.{c}" for c in basic), "base_failed", "kept", "quality")
