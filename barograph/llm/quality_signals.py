"""Counts and ratios that tell prose from junk, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.columns import let
from barograph.llm.corpus import text_or_empty

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Each signal lies between 0 and 1, and higher is worse.
SIGNALS = (
    "symbols",
    "capitals",
    "non_letters",
    "word_length",
    "repeated_lines",
    "repeated_words",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_MAX_MEAN_WORD_LENGTH = 25


def compute_quality_signals(docs: DataFrame, *passed_on: Column | str) -> DataFrame:
    """The `passed_on` columns, each text's counts, `base_failed`, and `signals` in SIGNALS' order.

    Words are separated by ASCII white space. `n_dup_lines` counts lines with a word that equal an
    earlier one, and `n_repeat_words` the words in any three-word window that occurs twice. A text
    fails outright if it is too short or mostly repeats itself, as a null or empty one does.
    """
    counts = let(
        F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0),
        _compute_text_counts,
    )
    counted = docs.select(*passed_on, F.inline(F.array(counts)))
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    ratios = {
        "symbols": (F.col("n_symbols"), word_chars),
        "capitals": (F.col("n_capitals"), F.col("n_letters")),
        "non_letters": (word_chars - F.col("n_letters"), word_chars),
        "word_length": (word_chars, n_words * _MAX_MEAN_WORD_LENGTH),
        "repeated_lines": (F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_words": (F.col("n_repeat_words"), n_words),
    }
    signals = [
        part / F.greatest(whole, part, F.lit(1))
        for part, whole in map(ratios.get, SIGNALS)
    ]
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return counted.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
            "signals": F.array(*signals),
        }
    ).drop("n_lines", "n_letters", "n_capitals")


def _compute_text_counts(words: Column) -> Column:
    text = text_or_empty()

    def with_lines(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        with_lines,
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, each with its place appended, so that equal ones become neighbours."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.concat_ws(
            " ", words[i], words[i + 1], words[i + 2], i.cast("string")
        ),
    )

    def covered(ordered: Column) -> Column:
        def window(i: Column) -> Column:
            return F.substring_index(ordered[i], " ", 3)

        def word_places(i: Column) -> Column:
            start = F.substring_index(ordered[i], " ", -1).cast("int")
            return F.sequence(start, start + 2)

        later = F.sequence(F.lit(1), F.size(ordered) - 1)
        repeats = F.filter(later, lambda i: window(i) == window(i - 1))
        places = F.transform(
            repeats, lambda i: F.concat(word_places(i - 1), word_places(i))
        )
        return F.size(F.array_distinct(F.flatten(places)))

    return let(F.sort_array(windows), covered)
