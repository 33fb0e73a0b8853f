"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as symbols: insults, threatening verbs, targets, intent, negation and reporting
verbs. Small transducers rewrite the symbols one after the other: negation marks the few words it
governs, reported speech the rest of its sentence, a target the insults aimed at it, and a threat is
a verb that meets both an intent and somebody spoken to. Their composition, built state by state as
texts need it, turns a text into matches such as "aimed insult" or "reported threat". A document
is scored from the weights of its matches by reading, on average and in its worst passage, never from
isolated words. Insult words and stems, their weights and the weight of each reading are learnt
from labelled documents; the other classes are short word lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import labelled_sample

# Words of the grammar's closed classes in English, German, Spanish and French.
THREATS = "kill hurt destroy beat murder töten umbringen schlagen vernichten matar golpear destruir tuer frapper détruire".split()
INTENT = "will gonna going i'll we'll shall werde werden voy vamos vais allons".split()
ADDRESSED = "you your du dich dir dein euch tú te ti usted ustedes tu toi vous votre".split()
TARGETS = "he she they them him her ihr él ella ellos il elle ils".split()
NEGATIONS = "not no never isn't aren't don't won't nicht kein keine nie nunca jamás ne pas jamais".split()
REPORTS = "said says wrote claimed quoted sagte schrieb behauptete dijo escribió dit écrit affirmé".split()

# Insults known before any learning, with the weight of a clear marker.
INSULTS = "idiot moron stupid scum pathetic worthless disgusting dumm trottel estúpido imbécil stupide crétin".split()
KNOWN_WEIGHT = 4.0

TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:,\n]")
# Passages of so many tokens are scored; each begins in the middle of the one before.
PASSAGE_TOKENS = 100
# Core (insult or threat), whether it is aimed, and its frame (negated, reported or neither).
READINGS = [core + aimed + frame for core in "IH" for aimed in ("", "+") for frame in ("", "N", "R")]
STEMS = range(4, 9)

# Input symbols: insult, threatening verb, somebody spoken to, other target, intent, negation, report, other word, comma, end of a sentence.
Table = dict[tuple[object, str], tuple[object, str]]
SYMBOLS = ["I", "V", "Y", "T", "A", "N", "R", "w", ",", "."]
FRAMED = [core + frame for core in "IV" for frame in ("", "N", "R")]


def scope(opens: str, closes: str, reach: int, marks: dict[str, str]) -> Table:
    """Transitions of a transducer that rewrites ``marks`` within ``reach`` symbols after one of ``opens``.

    The state is how far the scope still goes; one of ``closes`` ends it.
    """
    table: Table = {}
    for left in range(reach + 1):
        for symbol in [*SYMBOLS, *FRAMED]:
            further = reach if symbol in opens else 0 if symbol in closes else max(0, left - 1)
            table[left, symbol] = further, marks.get(symbol, symbol) if left else symbol
    return table


def threats(reach: int = 4) -> Table:
    """Transitions of the transducer that finds threats.

    Its state is how far the last intent, the last person spoken to and the last threatening verb still
    reach, and the verb's frame. A verb and a person make a threat, an aimed one together with an intent, in any order.
    """
    table: Table = {}
    waits = range(reach + 1)
    for intent, person, verb, frame in product(waits, waits, waits, ("", "N", "R")):
        for symbol in [*SYMBOLS, *FRAMED, *(r for r in READINGS if r[0] == "I")]:
            if symbol == ".":
                table[(intent, person, verb, frame), symbol] = (0, 0, 0, ""), symbol
                continue
            state = [max(0, n - 1) for n in (intent, person, verb)]
            read = {"A": 0, "Y": 1, "V": 2}.get(symbol[0])
            if read is not None:
                state[read] = reach
            framed = symbol[1:] if read == 2 else frame if state[2] else ""
            # The match is complete when its verb or its person is read; the verb is then used up.
            found = read in (1, 2) and state[1] and state[2]
            out = ("H+" if state[0] else "H") + framed if found else symbol
            table[(intent, person, verb, frame), symbol] = (state[0], state[1], 0 if found else state[2], "" if found else framed), out
    return table


# In the order in which they read one another's output.
TRANSDUCERS: list[tuple[object, Table]] = [
    (0, scope("N", ",.", 3, {"I": "IN", "V": "VN"})),
    (0, scope("R", ".", 40, {"I": "IR", "V": "VR"})),
    (0, scope("YT", ".", 5, {"I": "I+", "IN": "I+N", "IR": "I+R"})),
    ((0, 0, 0, ""), threats()),
]


class Composition:
    """The composed transducer; its states are made when a text first leads to them."""

    def __init__(self, parts: list[tuple[object, Table]]) -> None:
        self.tables = [table for _, table in parts]
        self.numbers = {tuple(start for start, _ in parts): 0}
        self.states = list(self.numbers)
        self.steps: dict[tuple[int, str], tuple[int, str]] = {}

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        """State and output after ``symbol`` has passed all transducers."""
        following, out = [], symbol
        for inner, table in zip(self.states[state], self.tables):
            inner, out = table[inner, out]
            following.append(inner)
        number = self.numbers.setdefault(tuple(following), len(self.states))
        if number == len(self.states):
            self.states.append(tuple(following))
        self.steps[state, symbol] = number, out
        return number, out

    def readings(self, symbols: list[str]) -> list[tuple[int, int]]:
        """Place and number in READINGS of each match in a text."""
        found, state, known = [], 0, self.steps.get
        for at, symbol in enumerate(symbols):
            state, out = known((state, symbol)) or self.step(state, symbol)
            if out in NUMBER_OF:
                found.append((at, NUMBER_OF[out]))
        return found


NUMBER_OF = {reading: i for i, reading in enumerate(READINGS)}


def evidence(found: np.ndarray) -> np.ndarray:
    """Summed weights with less and less gain for more matches."""
    return np.minimum(found, 20) ** 0.7


@dataclass(frozen=True)
class ToxicityGrammar:
    """A fitted grammar: weights of insult words and stems, and of each reading on average and in the worst passage."""

    words: dict[str, float]
    stems: dict[str, float]
    readings: np.ndarray
    bias: float

    def core(self, word: str) -> float:
        """Weight of ``word`` as an insult; 0 when neither it nor a stem of it is known."""
        best = self.words.get(word, 0.0)
        for n in STEMS:
            if n >= len(word):
                break
            best = max(best, self.stems.get(word[:n], 0.0))
        return best

    def matches(self, text: str, seen: dict[str, tuple[str, float]], grammar: Composition) -> np.ndarray:
        """Evidence of each reading in an average passage, then in the passage with the strongest matches.

        ``seen`` caches the symbols of words, ``grammar`` the composed states.
        """
        tokens = TOKEN.findall(text.lower())
        for t in set(tokens).difference(seen):
            seen[t] = self.classify(t)
        symbols = [seen[t] for t in tokens]
        halves = np.zeros((2 * len(tokens) // PASSAGE_TOKENS + 2, len(READINGS)))
        if any(s in "IV" for s, _ in symbols):
            for at, reading in grammar.readings([s for s, _ in symbols]):
                halves[2 * at // PASSAGE_TOKENS, reading] += symbols[at][1] or KNOWN_WEIGHT
        passages = halves[:-1] + halves[1:]
        worst = passages[(evidence(passages) @ PRIOR).argmax()]
        return evidence(np.concatenate([halves.sum(axis=0) / max(1.0, len(tokens) / PASSAGE_TOKENS), worst]))

    def classify(self, token: str) -> tuple[str, float]:
        """Input symbol of ``token`` and its weight as an insult."""
        if token in ".!?;:\n":
            return ".", 0.0
        if weight := self.core(token):
            return "I", weight
        for symbol, members in (("V", THREATS), ("Y", ADDRESSED), ("T", TARGETS), ("A", INTENT), ("N", NEGATIONS), ("R", REPORTS), (",", ",")):
            if token in members:
                return symbol, 0.0
        return "w", 0.0

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is toxic; null and empty texts score like texts without a match."""
        grammar = self

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            seen: dict[str, tuple[str, float]] = {}
            composed = Composition(TRANSDUCERS)
            for texts in batches:
                scores = []
                for t in texts:
                    z = grammar.bias + float(grammar.readings @ grammar.matches(t, seen, composed)) if t else grammar.bias
                    scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
                    if len(seen) > 300_000:  # bounds a worker's memory; classes are computed anew
                        seen.clear()
                yield pd.Series(scores, dtype="float64")

        return toxicity(text)


def learn_insults(sample: list[tuple[str, int]]) -> tuple[dict[str, float], dict[str, float]]:
    """Words and stems that mark toxic texts, with log-ratio weights.

    Support is the number of different words that precede a term, so that copies of one
    text count once. A stem also needs several different words that begin with it.
    """
    before: dict[str, set[str]] = defaultdict(set)
    endings: dict[str, set[str]] = defaultdict(set)
    clean: Counter[str] = Counter()
    sizes = [1, 1]
    for text, label in sample:
        tokens = [t for t in TOKEN.findall(text.lower()) if t != ","]
        sizes[label] += len(tokens)
        for last, word in zip([""] + tokens, tokens):
            for term in [word, *(word[:n] + "*" for n in STEMS if n < len(word))]:
                if label:
                    before[term].add(last)
                    endings[term].add(word)
                else:
                    clean[term] += 1
    words, stems = {w: KNOWN_WEIGHT for w in INSULTS}, {}
    for term, contexts in before.items():
        ratio = (len(contexts) + 0.5) / sizes[1] / ((clean[term] + 0.5) / sizes[0])
        if len(contexts) >= 8 and ratio >= 15 and (term[-1] != "*" or len(endings[term]) >= 6):
            weight = min(6.0, math.log(ratio))
            if term.endswith("*"):
                stems[term[:-1]] = weight
            else:
                words[term] = weight
    return words, stems


# Weights of the readings before any learning: full for cores that are aimed, less for others, least for negated and reported ones.
PRIOR = np.array([(1.5 if r[0] == "I" or "+" in r else 0.4) * (1.2 if "+" in r else 1.0) * (0.3 if r[-1] in "NR" else 1.0) for r in READINGS])
BIAS = -2.0
BIAS_PENALTY = 100.0
WORST_PENALTY = 30.0


def fit_grammar(sample: list[tuple[str, int]]) -> ToxicityGrammar:
    """Learn the insult terms, then the weight of each reading, from (text, label) pairs.

    Reading weights are a ridge-penalised logistic regression that starts from, and is
    pulled towards, PRIOR for the worst passage and 0 for the average one. An empty sample
    leaves those weights.
    """
    words, stems = learn_insults(sample)
    start = np.concatenate([np.zeros(len(READINGS)), PRIOR, [BIAS]])
    first = ToxicityGrammar(words, stems, start[:-1], BIAS)
    if not sample:
        return first
    seen: dict[str, tuple[str, float]] = {}
    composed = Composition(TRANSDUCERS)
    x = np.array([[*first.matches(t, seen, composed), 1.0] for t, _ in sample])
    y = np.array([label for _, label in sample], dtype=float)
    # The bias hardly moves, so that a single clear match stays enough in a short text.
    penalty = np.repeat([1.0, WORST_PENALTY, BIAS_PENALTY], [len(READINGS), len(READINGS), 1])
    loss = lambda w: np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ w)).sum() + (penalty * (w - start) ** 2).sum() / 2
    w = start.copy()
    for _ in range(30):  # Newton steps of a convex problem, shortened where they would overshoot
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * (w - start))
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step /= 2
        w -= step
    return ToxicityGrammar(words, stems, w[:-1], float(w[-1]))


def toxicity_grammar(
    docs: DataFrame, labels: DataFrame, held_out: Column, per_class: int = 2000, max_chars: int = 5000
) -> ToxicityGrammar:
    """Fit a grammar on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    See :func:`fleetlens.llm.text.labelled_sample` for the bound and for how nulls,
    repeated ids and empty tables are treated.
    """
    return fit_grammar(labelled_sample(docs, labels, "toxic", per_class, max_chars, held_out))
