"""Bounded-length comment prose from the benchmark's weighted grammar.

A comment is a run of sentences. A sentence is one of five weighted forms
over noun, verb and prepositional phrases and a terminator that touches
the word before it; phrases have weighted forms of their own over weighted
word lists. Expanding the phrase forms into the sentence forms gives a
fixed table of word-class patterns with weights (the product of the form
weights); a sentence is a weighted pick of a pattern, then a weighted pick
of a word for each class. Every choice is ``xxhash64`` of the row key, the
column name and the choice's position, so a row's text depends on nothing
but its key and any task can produce it. The text starts a few characters
into the first sentence and is cut to the required length, as a slice of a
long text would be.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from wholesail.generate import dists

ALPHANUMERIC = "0123456789abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ,"

# Word classes, in the order of the lexicon.
CLASSES = {
    "n": dists.NOUNS,
    "v": dists.VERBS,
    "d": dists.ADVERBS,
    "j": dists.ADJECTIVES,
    "p": dists.PREPOSITIONS,
    "x": dists.AUXILIARIES,
    "t": dists.TERMINATORS,
    "the": (("the", 1),),
    ",": ((",", 1),),
}
ATTACHED = {"t", ","}


def _phrase_forms(kind: str):
    """(classes, weight) of every form of a phrase kind."""
    if kind == "N":
        return [(tuple(f.replace(",", " ,").split()), w) for f, w in dists.NOUN_PHRASES]
    if kind == "V":
        return [(tuple(f.split()), w) for f, w in dists.VERB_PHRASES]
    if kind == "P":
        return [(("p", "the") + nouns, w) for nouns, w in _phrase_forms("N")]
    raise ValueError(kind)


def sentence_patterns() -> list[tuple[tuple[str, ...], int]]:
    """Every sentence as word classes with its weight."""
    out = []
    for form, weight in dists.SENTENCES:
        kinds = form.split()[:-1]
        for combo in itertools.product(*[_phrase_forms(k) for k in kinds]):
            classes = tuple(c for phrase, _ in combo for c in phrase) + ("t",)
            w = weight
            for _, pw in combo:
                w *= pw
            out.append((classes, w))
    return out


# A class as one number: the place of its first word, and the number of words.
COUNT_BITS = 11


def _lexicon():
    """All words, repeated as often as they weigh and with the blank before
    them, and for each class the number that finds its own."""
    words, found = [], {}
    for name, pairs in CLASSES.items():
        first = len(words) + 1
        for word, weight in pairs:
            words.extend([word if name in ATTACHED else f" {word}"] * weight)
        found[name] = first << COUNT_BITS | len(words) + 1 - first
    return words, found


_WORDS, _CODES = _lexicon()
_PATTERNS = sentence_patterns()


def _constant(values, sql_type: str) -> Column:
    """A constant array as JSON text parsed by ``from_json``: a small
    expression that the optimiser folds into one literal."""
    return F.from_json(F.lit(json.dumps(list(values))), sql_type)


_CACHE: dict[int, dict[str, Column]] = {}


def _constants() -> dict[str, Column]:
    """The lexicon and pattern tables as constant expressions, parsed once
    per Spark context."""
    from pyspark import SparkContext

    ctx = id(SparkContext._active_spark_context)
    if ctx not in _CACHE:
        _CACHE[ctx] = _build_constants()
    return _CACHE[ctx]


def _build_constants() -> dict[str, Column]:
    return {
        "words": _constant(_WORDS, "array<string>"),
        "patterns": _constant([[_CODES[c] for c in p] for p, _ in _PATTERNS], "array<array<bigint>>"),
    }


def _choice(h: Column, weights) -> Column:
    """Index of a weighted choice from a hash, looked up in a constant array
    that repeats each index as often as it weighs."""
    slots = [i for i, w in enumerate(weights) for _ in range(w)]
    return F.element_at(_constant(slots, "array<int>"), (F.pmod(h, F.lit(len(slots))) + 1).cast("int"))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out a single time. Spark evaluates
    the body of a lambda as written, so an expression named twice in it, or
    named in a loop, is evaluated each time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pattern_index(key: Column, tag: Column, s: Column) -> Column:
    """Index into the pattern table: the sentence form, then one weighted
    choice per phrase, in the order the table enumerates them."""

    def index_of(form: Column) -> Column:
        out = None
        base = 0
        for f, (text, _) in enumerate(dists.SENTENCES):
            kinds = text.split()[:-1]
            index = F.lit(base)
            for k, kind in enumerate(kinds):
                forms = _phrase_forms(kind)
                pick = _choice(F.xxhash64(key, tag, s, F.lit(-20 - k)), [w for _, w in forms])
                stride = 1
                for later in kinds[k + 1:]:
                    stride *= len(_phrase_forms(later))
                index = index + pick * stride
            total = 1
            for kind in kinds:
                total *= len(_phrase_forms(kind))
            base += total
            out = F.when(form == f, index) if out is None else out.when(form == f, index)
        return out

    return once(_choice(F.xxhash64(key, tag, s, F.lit(-10)), [w for _, w in dists.SENTENCES]), index_of)


# A text starts at one of this many first characters.
STARTS = 12


def prose(key: Column, name: str, length: Column) -> Column:
    """Grammar text of exactly ``length`` characters for the row ``key``."""
    c = _constants()
    tag = F.lit(name)

    def sentence(s: Column) -> Column:
        pattern = F.element_at(c["patterns"], (_pattern_index(key, tag, s) + 1).cast("int"))

        def token(code: Column, k: Column) -> Column:
            choice = F.pmod(F.xxhash64(key, tag, s, k), code.bitwiseAND(F.lit((1 << COUNT_BITS) - 1)))
            return F.element_at(c["words"], (F.shiftright(code, COUNT_BITS) + choice).cast("int"))

        return F.array_join(F.transform(pattern, token), "")

    def text(n: Column) -> Column:
        # A sentence is at least eight characters, so this many always
        # suffice; no more are made than the text needs.
        count = (n / 8).cast("int") + 2

        def longer(made: Column, s: Column) -> Column:
            return F.when(F.length(made) > n + STARTS, made).otherwise(F.concat(made, sentence(s)))

        made = F.aggregate(F.sequence(F.lit(1), count), F.lit(""), longer)
        # The first sentence, too, has a blank before it.
        start = F.pmod(F.xxhash64(key, tag, F.lit(-1)), F.lit(STARTS)) + 2
        return F.substring(made, start.cast("int"), n.cast("int"))

    return once(length, text)


def random_text(key: Column, name: str, length: Column) -> Column:
    """Letters, digits, blanks and commas, ``length`` of them."""
    chars = F.transform(
        F.sequence(F.lit(1), F.greatest(length.cast("int"), F.lit(1))),
        lambda i: F.substring(
            F.lit(ALPHANUMERIC),
            (F.pmod(F.xxhash64(key, F.lit(name), i), F.lit(len(ALPHANUMERIC))) + 1).cast("int"),
            1,
        ),
    )
    return F.substring(F.array_join(chars, ""), 1, length.cast("int"))


def with_text(df, key: str, name: str, lo: int, hi: int, length: Column | None = None):
    """Adds column ``name`` of grammar prose keyed by column ``key``, with a
    length from ``lo`` to ``hi`` (``length`` when given, else a hash of the
    key)."""
    if length is None:
        length = F.pmod(F.xxhash64(F.col(key), F.lit(name), F.lit(-2)), F.lit(hi - lo + 1)) + lo
    return df.withColumn(name, prose(F.col(key), name, length))
