"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes good, votes bad or abstains.
No rule decides alone.  Expectation-maximisation over the counts of all vote
patterns estimates how often each rule is right and how common good documents
are, without labels, and a document's verdict is its posterior probability of
being good.  Two base rules stand before the vote: documents with very few words
or dominated by repeated passages are never kept.

Measures, votes and verdicts are built-in Spark expressions.  The estimation
reads one row per vote pattern, at most 3 to the power of the number of rules,
whatever the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.workspace import Workspace

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the and of to is in that with for it this are as be by from on at "
    "le la les des et en un une que pour dans est du au par sur "
    "der die das und ist den von mit für auf ein nicht sich zu im "
    "el los las del una con por su al para se lo como es y"
).split()


class Rule(NamedTuple):
    """Votes on a measure: good up to ``good``, bad beyond ``bad``, none between them or without a measure."""

    name: str
    measure: Column
    good: float
    bad: float


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count(text: Column, characters: str) -> Column:
    """Number of characters of a regular-expression class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated_words(words: Column) -> Column:
    """Number of words in runs of five words that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        def spans(ranked: Column) -> Column:
            def same(x: Column, at: Column) -> Column:
                return F.coalesce(F.get(ranked, at)["h"] == x["h"], F.lit(False))

            repeated = F.filter(ranked, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.aggregate(
                F.sort_array(F.transform(repeated, lambda x: x["at"])),
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
                lambda s, at: F.struct((at + WINDOW).alias("end"), (s["total"] + at + WINDOW - F.greatest(at, s["end"])).alias("total")),
                lambda s: s["total"],
            )

        ranked = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(ranked, spans)).otherwise(0)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    return F.when(
        F.size(words) >= WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), covered))
    ).otherwise(0)


def text_measures() -> Column:
    """Measures of the whole ``text``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))

    def measures(words: Column) -> Column:
        lines = F.filter(F.transform(F.split(text, "\n", -1), lambda x: F.when(x.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(x))), lambda x: x.isNotNull())
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _count(text, r"#*$%&|<>").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            _count(text, r"\p{Lu}").alias("n_capitals"),
            _count(text, r"\p{L}\p{M}\p{N}").alias("n_alphanumerics"),
            F.regexp_count(text, F.lit(r"[.!?](?=[\x20\x09-\x0D]|$)")).alias("n_sentences"),
            _count(text, "!").alias("n_exclamations"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, FUNCTION_WORDS)))).alias("n_function_words"),
        )

    words = F.filter(F.split(text, SPACE, -1), lambda w: w != "")
    return _let(words, measures)


def rules() -> list[Rule]:
    """The voting rules, each on a measure that is low for ordinary prose."""
    def per_word(name: str) -> Column:
        return F.col(f"_m.{name}") / F.greatest(F.col("_m.n_words"), F.lit(1))

    letters = F.greatest(F.col("_m.word_chars"), F.lit(1))
    long_text = F.col("_m.n_words") >= 50
    return [
        Rule("symbols", per_word("n_symbols"), 0.02, 0.1),
        Rule("alphanumerics", 1 - F.col("_m.n_alphanumerics") / letters, 0.08, 0.12),
        Rule("shouting", F.greatest(F.col("_m.n_capitals") / letters, 2 * F.col("_m.n_exclamations") / letters), 0.15, 0.3),
        Rule("sentence_length", F.when(long_text, F.col("_m.n_words") / F.greatest(F.col("_m.n_sentences"), F.lit(1))), 40, 100),
        Rule("repetition", F.greatest(per_word("n_repeat_words"), 5 * per_word("n_dup_lines")), 0.1, 0.2),
        Rule("function_words", F.when(long_text, -F.col("_m.n_function_words")), -3, -1.5),
    ]


class Accuracies(NamedTuple):
    """Share of good documents, and each rule's odds for each vote."""

    share: float
    #: For each rule, the chances of a bad and a good vote when it votes on a good or on a bad document.
    good: list[list[float]]
    bad: list[list[float]]

    def evidence(self, rule: int, vote: int) -> float:
        """Log odds that a vote adds in favour of good; an abstention adds none."""
        return math.log(self.good[rule][vote > 0] / self.bad[rule][vote > 0]) if vote else 0.0

    def posterior(self, votes: list[int]) -> float:
        """Probability that a document with these votes is good."""
        score = math.log(self.share / (1 - self.share)) + sum(self.evidence(j, v) for j, v in enumerate(votes))
        return 1 / (1 + math.exp(-score))


def estimate_accuracies(patterns: list[tuple[list[int], int]], rounds: int = 200) -> Accuracies:
    """Share of good documents and accuracy of each rule, by expectation-maximisation.

    ``patterns`` holds vote lists (1 good, -1 bad, 0 abstains) with their number
    of documents.  The first round doubts every document with a bad vote; later
    rounds believe each rule as far as it agrees with the others.  Counts are smoothed, so unseen
    votes and an empty table leave finite odds.
    """
    rules_ = len(patterns[0][0]) if patterns else 0
    belief = [0.1 if -1 in votes else 0.95 for votes, _ in patterns]
    for _ in range(rounds):
        good = [[0.1, 1.0] for _ in range(rules_)]
        bad = [[1.0, 1.0] for _ in range(rules_)]
        kept, total = 0.9, 1.0
        for (votes, n), p in zip(patterns, belief, strict=True):
            kept, total = kept + n * p, total + n
            for j, v in enumerate(votes):
                if v:
                    good[j][v > 0] += n * p
                    bad[j][v > 0] += n * (1 - p)
        found = Accuracies(kept / total, *([[x / sum(row) for x in row] for row in side] for side in (good, bad)))
        before, belief = belief, [found.posterior(votes) for votes, _ in patterns]
        if max((abs(a - b) for a, b in zip(before, belief, strict=True)), default=0) < 1e-6:
            break
    return found


def _judged(docs: DataFrame, carried: Column, min_words: int, max_repeated_percent: int, least: float) -> DataFrame:
    """The given column of every row as ``carried``, with measures, votes and verdict in ``_verdict``."""
    work = Workspace(docs.sparkSession, "quality-rules")
    measured = docs.select(carried.alias("carried"), text_measures().alias("_m"))
    votes = [F.when(r.measure <= r.good, 1).when(r.measure > r.bad, -1).otherwise(0).alias(r.name) for r in rules()]
    stored = work.store(measured.withColumn("_votes", F.struct(*votes)))
    patterns = stored.where("_m.n_words > 0").groupBy("_votes").count().collect()
    found = estimate_accuracies([(list(row["_votes"]), row["count"]) for row in patterns])
    score = F.lit(math.log(found.share / (1 - found.share)))
    for j, rule in enumerate(rules() if patterns else []):
        score += F.element_at(F.array(*(F.lit(found.evidence(j, x)) for x in (-1, 0, 1))), F.col(f"_votes.{rule.name}") + 2)
    quality = 1 / (1 + F.exp(-score))
    n, repeated = F.col("_m.n_words"), F.col("_m.n_repeat_words")
    failed = (n < min_words) | (100 * repeated > max_repeated_percent * n)
    measures = [F.col(f"_m.{c}").cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdict = F.struct(*measures, failed.alias("base_failed"), (~failed & (quality >= least)).alias("kept"), quality.alias("quality"), F.col("_votes").alias("votes"))
    return stored.select("carried", verdict.alias("_verdict"))


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20, least: float = 0.5) -> DataFrame:
    """Measures, votes and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, the measures, ``base_failed``, ``kept``, ``quality`` (posterior
    probability of being good) and ``votes`` (1 good, -1 bad, 0 none).  ``kept``
    is false for documents that fail a base rule and else says whether
    ``quality`` reaches ``least``.  A null or blank text has no words and fails.
    An empty table gives an empty result.
    """
    return _judged(docs, F.col("doc_id"), min_words, max_repeated_percent, least).select(F.col("carried").alias("doc_id"), "_verdict.*")


def keep_good(docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return _judged(docs, F.struct("*"), min_words, max_repeated_percent, least).where("_verdict.kept").select("carried.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
