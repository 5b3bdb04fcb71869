"""Remove boilerplate lines shared by many sites, such as notices and licence footers.

Lines are counted by distinct site, so a line repeated on every page of a single site is kept. The
count is estimated with one HyperLogLog sketch per line hash. Sketches are built map-side and then
merged, so frequent lines cause no skew. Only lines estimated near the threshold get an exact count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.columns import let
from barograph.llm.corpus import row_key
from barograph.operators.bloom import BloomFilter, bloom_filter_join
from barograph.operators.joins import salted_join
from barograph.session import Scratch, stage

MIN_SITES = 10
SKETCH_BITS = 10

_MARGIN_STANDARD_ERRORS = 6
_WHITESPACE = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    spare_copies: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text`, and add `n_removed_lines`.

    Text is split on line feeds, and lines are compared with surrounding whitespace trimmed. Blank
    lines are kept. With `spare_copies`, a text that would lose every line is left unchanged: it is
    a widely duplicated document, and deduplication should keep one copy of it.

    Null sites don't count towards the threshold, but their texts are still cleaned. Null text stays
    null. Duplicate rows and other columns are preserved. Only modified texts are shuffled.
    """
    with Scratch(docs.sparkSession, "lines") as scratch:
        lines = scratch.stage(hash_lines(docs, site_col))
        boilerplate = scratch.stage(
            find_boilerplate_lines(lines, min_sites, sketch_bits)
        )
        matched_lines = salted_join(
            lines, boilerplate, ["line_hash"], "semi", spread_by=["key", "place"]
        )
        removals = matched_lines.groupBy("key", "n_lines").agg(
            F.collect_set("place").alias("places")
        )
        if spare_copies:
            removals = removals.filter(F.size("places") < F.col("n_lines"))
        removals = stage(
            removals.select("key", F.col("places").alias("n_removed_lines")),
            "line-cuts",
        )

    removed_indices = F.col("n_removed_lines")

    def remove_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    cleaned = F.when(
        removed_indices.isNotNull(), let(F.split("text", "\n"), remove_lines)
    )
    return bloom_filter_join(docs, row_key(), removals, "left").withColumns(
        {
            "text": F.coalesce(cleaned, "text"),
            "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
                "long"
            ),
        }
    )


def hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Explode non-blank lines into `key`, `site`, `n_lines`, `place` (index) and `line_hash`."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    hashes = F.transform(trimmed, lambda line: F.when(line != "", F.unhex(F.md5(line))))
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    hashes_with_count = let(
        hashes, lambda h: F.struct(h.alias("h"), F.size(F.array_compact(h)).alias("n"))
    )
    hashed_docs = docs.select(
        row_key().alias("key"),
        site_hash.alias("site"),
        F.inline(F.array(hashes_with_count)),
    )
    lines = F.posexplode("h").alias("place", "line_hash")
    return hashed_docs.select("key", "site", F.col("n").alias("n_lines"), lines).dropna(
        subset="line_hash"
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each `line_hash` from `hash_lines` that occurs on at least `min_sites` sites.

    Lines with an estimate within six standard errors of the threshold are counted exactly.
    """
    margin = 1 + _MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "estimate"
    )
    approx_counts = lines.groupBy("line_hash").agg(estimate)
    approx_counts = stage(
        approx_counts.filter(F.col("estimate") >= min_sites / margin - 1), "line-spread"
    )
    is_above_margin = F.col("estimate") > min_sites * margin + 1

    # Reduce the shuffle: a Bloom filter drops most lines, and the rest are deduplicated map-side.
    borderline = approx_counts.filter(~is_above_margin).select("line_hash")
    key_hash = F.xxhash64("line_hash")
    occurrences = lines.filter(
        BloomFilter.of(borderline, key_hash).may_contain(key_hash)
    )
    occurrences = (
        occurrences.select("line_hash", "site")
        .distinct()
        .join(borderline, "line_hash", "semi")
    )
    exact_counts = occurrences.groupBy("line_hash").agg(F.count("site").alias("sites"))
    confirmed = exact_counts.filter(F.col("sites") >= min_sites).select("line_hash")
    return approx_counts.filter(is_above_margin).select("line_hash").union(confirmed)
