"""Spelling variants: each word's near words, and the common word it is a variant of.

Two words are near if one inserted, deleted or replaced code point separates them.  They
are found as in a permuterm index.  A word is closed with a terminator and rotated; the
rotation that has an edited code point last starts with all the others.  So words that
differ in that code point share the rest as a prefix, and a word without it is the prefix
itself.  The rotations are sorted, which brings the words of a prefix together.  A prefix
has one word for each code point of the alphabet and one without, so no group grows with
the data, and a word's neighbours are summed up inside each group without pairing words.

Defined results: null texts have no words; a word without near words has no form and is
its own root; of equally frequent near words the smallest in code-point order counts; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.common import text_of
from tabclass.session import stored

#: Closes a word before it is rotated; words must not contain it.
TERMINATOR = "$"
NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 5, 3
#: A near word is the form of a word that it outnumbers this many times.
RATIO = 2


def lower_ascii(word: Column) -> Column:
    """A to Z in lower case; accented letters stay as they are."""
    return (F.when(F.length(word) == F.octet_length(word), F.lower(word))
            .otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase)))


def letter_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, word): every run of at least ``min_chars`` letters, in lower case, repeats included."""
    found = docs.select("doc_id", F.explode(F.split(text_of(docs), NOT_LETTERS)).alias("word"))
    return found.where(F.length("word") >= min_chars).withColumn("word", lower_ascii(F.col("word")))


def count_words(runs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the distinct words that are long and frequent enough."""
    return (runs.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """(prefix, edited, word, n): every rotation of each word, whole and without its last code point.

    ``edited`` is the code point left out, null for a whole rotation.
    """
    turned = F.concat("word", F.lit(TERMINATOR), "word", F.lit(TERMINATOR))
    size, at = F.length("word"), F.col("at")
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * size)).alias("at"))
    whole = at <= size
    return placed.select(
        F.when(whole, F.substring(turned, at + 1, size + 1))
        .otherwise(F.substring(turned, at - size + 1, size)).alias("prefix"),
        F.when(~whole, F.substring("word", at - size, F.lit(1))).alias("edited"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, nearest): the number of near words and the most frequent one as (-n, form).

    Words without near words have no row.
    """
    # Equal prefixes fall into one range, so the groups need no second shuffle.
    ordered = rotations(words).repartitionByRange("prefix").sortWithinPartitions("prefix")
    # Leaving out any letter of a run of equal ones gives the same word: only the first of the run counts.
    first = F.coalesce(F.col("edited") != F.substring("prefix", -1, 1), F.lit(False))
    entry = F.struct("word", "edited", first.alias("first"), F.struct((-F.col("n")).alias("fewer"), "word").alias("as_form"))
    groups = ordered.groupBy("prefix").agg(F.collect_list(entry).alias("entries")).where(F.size("entries") > 1)

    def near(one: Column, other: Column) -> Column:
        replaced = F.coalesce(one.edited != other.edited, F.lit(False))
        return replaced | (one.first & other.edited.isNull()) | (one.edited.isNull() & other.first)

    def neighbours(one: Column) -> Column:
        return F.transform(F.filter("entries", lambda other: near(one, other)), lambda other: other.as_form)

    found = groups.select(F.explode(F.transform(
        "entries", lambda one: F.struct(one.word.alias("word"), neighbours(one).alias("forms")))).alias("_")).select("_.*")
    return (found.where(F.size("forms") > 0).groupBy("word")
            .agg(F.sum(F.size("forms")).alias("n_near"), F.min(F.array_min("forms")).alias("nearest")))


def with_roots(forms: DataFrame, hops: int) -> DataFrame:
    """Add ``root``, the last word of each word's chain of forms; no chain has more than ``hops`` steps.

    Every round doubles the steps that a word has taken.
    """
    steps = stored(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "roots")
    for _ in range(max(hops - 1, 0).bit_length()):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """From distinct ``word``s and their counts ``n``: word, form, root, n, n_near and form_n.

    A word's form is its most frequent near word, if that is at least ``ratio`` (above 1)
    times as frequent; the root is where the chain of forms ends.
    """
    words = stored(words.select("word", "n"), "words")
    chosen = F.when(-F.col("nearest.fewer") >= ratio * F.col("n"), F.col("nearest"))
    forms = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), chosen["word"].alias("form"),
        (-chosen["fewer"]).alias("form_n")), "forms")
    ends = words.agg(F.min("n"), F.max("n")).first()
    hops = 0
    while ends[0] and ends[0] * ratio ** (hops + 1) <= ends[1]:
        hops += 1
    return with_roots(forms, hops).select("word", "form", "root", "n", "n_near", "form_n")
