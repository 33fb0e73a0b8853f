"""Quality rules learnt as a decision list and applied as Spark conditional expressions.

Sequential covering grows one rule at a time: a conjunction of threshold tests that keeps
low-quality rows and sheds good ones, pruned of tests that don't pay. Rows that a rule
covers are taken away before the next rule is grown. The learner sees only counts of
labelled rows per cell of a fixed grid of thresholds, so its input is bounded by the grid
and not by the number of documents. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import BLANKS, spaced, words
from fleetlens.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Thresholds of each ratio that a rule may test.
GRID: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.5, 1.0),
    "capital_share": (0.1, 0.2, 0.35, 0.5, 0.8),
    "repeat_share": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5),
    "dup_line_share": (0.05, 0.1, 0.2, 0.4),
    "chars_per_word": (2.0, 3.0, 8.0, 12.0, 20.0),
}


def text_measures(text: Column) -> list[Column]:
    """Counts of one text that rules are built on; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words inside windows of eight words found
    at least twice in the text, the first find included) and n_capitals.
    """
    full = F.coalesce(text, F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(full, f"[^{kept}]+", "")).cast("bigint")
    lines = F.filter(F.split(full, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    # One struct, so that the text is split into words once.
    of_words = let(words(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_words(w).alias("repeated")))
    return [
        of_words.alias("of_words"),
        F.length(F.replace(spaced(text), F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"),
        only(SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        only("\\p{Lu}").alias("n_capitals"),
    ]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words_in_order: Column) -> Column:
    """Number of words that lie in a window of eight words found at least twice in the array.

    Windows are compared by 64-bit hash. Texts without a repeated window, nearly all of
    them, are settled by counting distinct hashes; the others sort (hash, position) pairs,
    so that equal windows are neighbours, and add up the words that the repeated ones cover.
    """
    def joined(step: int):
        # Hashes of twice as many words: each with the one ``step`` places on.
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def windows(hashes: Column) -> Column:
        every = let(let(let(hashes, joined(1)), joined(2)), joined(4))
        return F.slice(every, 1, F.size(hashes) - (WINDOW - 1))

    def covered(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(p: Column) -> Column:
            twin = lambda x, j: F.coalesce(
                (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"]), F.lit(False)
            )
            return F.array_sort(F.transform(F.filter(p, twin), lambda x: x["i"]))

        def total(starts: Column) -> Column:
            step = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW))))
            return F.aggregate(step, F.lit(0).cast("bigint"), lambda a, b: a + b)

        return let(let(pairs, repeated), total)

    counted = let(
        let(F.transform(words_in_order, lambda w: F.xxhash64(w)), windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("bigint")).otherwise(covered(found)),
    )
    return F.when(F.size(words_in_order) <= WINDOW, F.lit(0).cast("bigint")).otherwise(counted)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of each text of ``docs`` (doc_id, text); one row for every input row."""
    return docs.select("doc_id", *text_measures(F.col("text"))).select(
        "doc_id", F.col("of_words.n").alias("n_words"), F.col("of_words.repeated").alias("n_repeat_words"),
        "word_chars", "n_symbols", "n_dup_lines", "n_capitals",
    )


def materialized_measures(docs: DataFrame) -> DataFrame:
    """:func:`measured`, computed once, since learning and applying rules both read it."""
    return materialize(measured(docs), "measures")


def ratio(name: str) -> Column:
    """The ratio ``name`` of the grid, from the measures; 0 for texts without words."""
    over = {
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "capital_share": F.col("n_capitals") / F.col("word_chars"),
        "repeat_share": F.col("n_repeat_words") / F.col("n_words"),
        "dup_line_share": F.col("n_dup_lines") * 10 / F.col("n_words"),
        "chars_per_word": F.col("word_chars") / F.col("n_words"),
    }
    return F.when(F.col("n_words") > 0, over[name]).otherwise(0.0)


@dataclass(frozen=True)
class Test:
    """A threshold test on a ratio: above the threshold, or at most it."""

    ratio: str
    above: bool
    step: int

    def covers(self, cell: dict) -> bool:
        return (cell[self.ratio] > self.step) == self.above

    def expression(self) -> Column:
        limit = GRID[self.ratio][self.step]
        return ratio(self.ratio) > limit if self.above else ratio(self.ratio) <= limit


Rule = tuple[Test, ...]


def labelled_cells(measures: DataFrame, labels: DataFrame) -> list[dict]:
    """Counts of labelled rows per grid cell, half and label.

    A cell holds, for each ratio, how many of its thresholds lie below it. Rows are dealt
    to two halves by a hash of their id: rules grow on one and are pruned on the other.
    The result has at most as many rows as the grid has cells, times four.
    """
    marks = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    steps = [reduce(lambda a, b: a + b, [(ratio(n) > t).cast("int") for t in limits]).alias(n) for n, limits in GRID.items()]
    cells = (
        measures.join(marks, "doc_id")
        .select(*steps, (F.xxhash64("doc_id") % 2 == 0).alias("grow"), (F.col("quality") == 0).alias("low"))
        .groupBy(*GRID, "grow", "low")
        .count()
    )
    return [r.asDict() for r in cells.collect()]


def tally(cells: list[dict], rule: Rule, grow: bool) -> tuple[int, int]:
    """Low-quality and good rows that ``rule`` covers in one half."""
    covered = [c for c in cells if c["grow"] == grow and all(t.covers(c) for t in rule)]
    low = sum(c["count"] for c in covered if c["low"])
    return low, sum(c["count"] for c in covered) - low


def purity(low: int, good: int) -> float:
    """Smoothed share of low-quality rows."""
    return (low + 1) / (low + good + 2)


def learn_rules(cells: list[dict], least_purity: float = 0.9, least_rows: int = 5, most_tests: int = 3) -> list[Rule]:
    """An ordered list of conjunctions that mark low quality; empty when none is pure enough."""
    tests = [Test(n, above, step) for n, limits in GRID.items() for step in range(len(limits)) for above in (True, False)]
    rules: list[Rule] = []
    while True:
        rule: Rule = ()
        while len(rule) < most_tests:
            def gain(t: Test) -> float:
                low, good = tally(cells, (*rule, t), True)
                return low * (purity(low, good) - purity(*tally(cells, rule, True)))

            best = max(tests, key=gain)
            if gain(best) <= 0:
                break
            rule = (*rule, best)
        # Drop the last tests as long as the other half finds the shorter rule as pure.
        while len(rule) > 1 and purity(*tally(cells, rule[:-1], False)) >= purity(*tally(cells, rule, False)):
            rule = rule[:-1]
        low, good = tally(cells, rule, False)
        if not rule or low + tally(cells, rule, True)[0] < least_rows or purity(low, good) < least_purity:
            return rules
        rules.append(rule)
        cells = [c for c in cells if not all(t.covers(c) for t in rule)]


def matched_rule(rules: list[Rule]) -> Column:
    """Number, from 1, of the first rule that a row of measures meets; null when none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(reduce(lambda a, b: a & b, [t.expression() for t in rule]), F.lit(number)).otherwise(found)
    return found
