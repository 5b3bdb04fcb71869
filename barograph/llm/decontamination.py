"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Items and documents are split into word n-grams, both verbatim and as templates with typed
placeholders, and hash-joined on those n-grams. An item's matches at one alignment in a document
must bind its slots consistently: each value has a single replacement, and distinct names remain
distinct. Otherwise, only verbatim matches count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.corpus import row_key
from barograph.llm.templates import NAME, extract_word_ngrams
from barograph.operators.bloom import BloomFilter, bloom_filter_join
from barograph.operators.joins import salted_join
from barograph.session import Scratch, stage

NGRAM_SIZE = 8
MIN_COVERAGE = 0.5
MIN_UNIQUE_WORDS = 13
MIN_ITEM_WORDS = 5
# An n-gram in more items than this is boilerplate (a shared instruction), not item-specific text.
MAX_ITEMS_PER_NGRAM = 16

_MIN_FILTER_WORDS = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    min_coverage: float = MIN_COVERAGE,
    min_unique_words: int = MIN_UNIQUE_WORDS,
) -> DataFrame:
    """Return one row per matching document `key` and `item_id`.

    Each row also has `coverage` and `is_reparameterised`. `benchmark` must have `item_id` and
    `text`. An item matches a document if matching n-grams cover at least `min_coverage` of its
    words, or at least `min_unique_words` words outside boilerplate. An item shorter than one n-gram
    must match in full, and one with fewer than five words or no text never matches. Items are
    deduplicated by text, keeping the lowest id.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.withColumn(
        "key", F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    )
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        item_ngrams = extract_word_ngrams(
            items, range(min(MIN_ITEM_WORDS, width), width + 1)
        )
        item_ngrams = item_ngrams.filter(
            F.col("width") == F.least("n_words", F.lit(width))
        )
        item_ngrams = scratch.stage(item_ngrams.withColumnRenamed("key", "item"))
        widths = [row.width for row in item_ngrams.select("width").distinct().collect()]
        bloom_filter = BloomFilter.of(
            item_ngrams, F.col("window"), _MIN_FILTER_WORDS
        ).for_tasks()
        doc_ngrams = extract_word_ngrams(
            docs.select(row_key().alias("key"), "text"), widths, bloom_filter
        )
        doc_ngrams = doc_ngrams.selectExpr(
            "key", "window", "place AS seen_place", "slots AS seen_slots"
        )

        matches = _match_ngrams(
            scratch.stage(doc_ngrams),
            _classify_ngrams(item_ngrams, min_coverage, scratch),
        )
        grouped = _filter_consistent_matches(matches).groupBy(
            "key", "item", "n_words", "width"
        )
        contamination = grouped.agg(
            (_count_covered_words(F.lit(True)) / F.col("n_words")).alias("coverage"),
            _count_covered_words(F.col("is_own")).alias("own_words"),
            F.bool_or("is_changed").alias("is_reparameterised"),
        ).filter(
            (F.col("coverage") >= min_coverage)
            | (F.col("own_words") >= min_unique_words)
        )
        return stage(
            contamination.select(
                "key", "item.item_id", "coverage", "is_reparameterised"
            ),
            "leaks",
        )


def flag_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_items`, and the columns of each row's highest-coverage match.

    `contamination` is the output of `find_contamination`. Ties are broken by lowest item id. Null
    or empty text is never contaminated, and uncontaminated rows have null match columns. Duplicate
    rows and other columns are preserved.
    """
    best_match = F.min_by(
        F.struct(*contamination.columns[1:]), F.struct(-F.col("coverage"), "item_id")
    )
    summary = contamination.groupBy("key").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    summary = stage(summary.select("key", "n_items", "best.*"), "contaminated")
    return bloom_filter_join(
        docs.drop("contaminated"), row_key(), summary, "left"
    ).withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.coalesce("n_items", F.lit(0)),
        }
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, that have no match in `find_contamination`'s output."""
    return bloom_filter_join(docs, row_key(), contamination.select("key"), "anti")


def _count_covered_words(condition: Column) -> Column:
    """Return an aggregate counting the item's words covered by n-grams that meet `condition`."""
    starts = F.collect_set(F.when(condition, F.col("place")))
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + F.col("width") - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _classify_ngrams(
    item_ngrams: DataFrame, min_coverage: float, scratch: Scratch
) -> DataFrame:
    """Flag item-specific n-grams (`is_own`) and probe n-grams (`is_probe`).

    An item can only match a document if at least one of its probe n-grams does.
    """
    item_counts = item_ngrams.groupBy("window").agg(
        F.count_distinct("item").alias("owners")
    )
    boilerplate = scratch.stage(
        item_counts.filter(F.col("owners") > MAX_ITEMS_PER_NGRAM)
    )
    flagged = item_ngrams.join(boilerplate, "window", "left").withColumn(
        "is_own", F.isnull("owners")
    )
    boilerplate_coverage = item_ngrams.join(boilerplate, "window").groupBy(
        "item", "n_words", "width"
    )
    boilerplate_coverage = boilerplate_coverage.agg(
        (_count_covered_words(F.lit(True)) / F.col("n_words")).alias("borrowed")
    )
    flagged = flagged.join(
        boilerplate_coverage.select("item", "borrowed"), "item", "left"
    )
    is_probe = F.col("is_own") | (F.col("borrowed") >= min_coverage)
    return scratch.stage(
        flagged.withColumn("is_probe", is_probe).drop("owners", "borrowed")
    )


def _match_ngrams(doc_ngrams: DataFrame, item_ngrams: DataFrame) -> DataFrame:
    """Join document and item n-grams, avoiding a cross product on shared boilerplate."""
    probe_matches = salted_join(
        doc_ngrams,
        item_ngrams.filter("is_probe"),
        ["window"],
        spread_by=["key", "seen_place"],
    )
    non_probes = (
        probe_matches.select("key", "item")
        .distinct()
        .join(item_ngrams.filter("NOT is_probe"), "item")
    )
    return probe_matches.unionByName(non_probes.join(doc_ngrams, ["key", "window"]))


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """Keep verbatim matches, and template matches whose alignment has consistent slot bindings."""
    shift = (F.col("seen_place") - F.col("place")).alias("shift")
    match_struct = F.struct(
        "place", "is_own", (F.col("slots") != F.col("seen_slots")).alias("is_changed")
    )
    bindings = F.array_distinct(
        F.flatten(F.collect_set(F.arrays_zip("slots", "seen_slots")))
    )
    alignments = matches.groupBy("key", "item", "n_words", "width", shift).agg(
        F.collect_set(match_struct).alias("hits"), bindings.alias("bindings")
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter(
        "bindings.seen_slots", lambda code: code.bitwiseAND(3) == NAME
    )
    is_consistent = all_distinct(F.col("bindings.slots")) & all_distinct(name_slots)
    verbatim_matches = F.filter("hits", lambda match: ~match["is_changed"])
    valid_matches = F.inline(
        F.when(is_consistent, F.col("hits")).otherwise(verbatim_matches)
    )
    return alignments.select("key", "item", "n_words", "width", valid_matches)
