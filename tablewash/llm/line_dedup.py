"""Deduplicate lines within an edit distance threshold using a deletion-neighbourhood join.

Based on Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007), using only DataFrame
functions. A deletion variant is a line with gaps, each of which deletes zero or one character. Two
lines are within k edits if and only if they share a variant with k gaps. All lines sharing a variant
are therefore near-duplicates, so each is compared only with the earliest, avoiding all-pairs comparison.

Exact duplicates are removed before variants are generated. For a single edit, variant keys are hashed
incrementally: first the prefix and suffix around a part of the line, then the part with its gap. If no
other line has the same prefix and suffix, none can share a variant with a gap in that part, so those
keys are pruned. Pruning loses no matches and keeps the cost linear in line length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.frames import (
    DOCUMENT_KEY,
    with_document_key,
    salted_join,
    restore_columns,
)
from tablewash.operators.group_lookup import (
    GROUP_ROWS,
    GroupLookup,
    count_rows_per_group,
)
from tablewash.workspace import observe_metrics, stage

_N_PARTS = 16

# Parts longer than this are split again before their variants are generated.
_MAX_PART_CHARS = 256


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 10) -> DataFrame:
    """Remove lines of `text` that are within `max_edits` of an earlier line, keeping every row of `docs`.

    Text is split on line feeds, and comparison ignores leading and trailing spaces, tabs and carriage
    returns. Lines are ordered by `doc_id`, then by position in the document, and a removed line can
    still match later ones. Blank lines are always kept. `n_lines` counts non-blank input lines and
    `n_removed` counts removed lines; existing columns with these names are overwritten.

    Null and empty texts are unchanged, and empty input produces empty output. Rows with the same
    `doc_id` and text are treated as one document and get the same result. Null ids sort last, and
    different texts with the same id are ordered by hash.

    Args:
        max_edits: Maximum Levenshtein distance. Above 1, a line of n characters has
            O(n**max_edits) variants, which is only practical for short lines.
        min_chars: Shorter lines match only exact duplicates, since one edit turns "Yet." into "Yes."
    """
    keyed_docs = with_document_key(docs).withColumn("lines", F.split("text", "\n"))
    distinct_lines = stage(_distinct_lines(keyed_docs))
    retained_positions = distinct_lines.select("place")
    if max_edits:
        eligible_lines = distinct_lines.where(F.col("n_chars") >= min_chars)
        candidate_lines = stage(
            _with_text(
                (
                    _find_candidate_lines(eligible_lines)
                    if max_edits == 1
                    else eligible_lines
                ),
                keyed_docs,
            )
        )
        retained_positions = retained_positions.join(
            _find_near_duplicate_lines(candidate_lines, max_edits), "place", "left_anti"
        )

    # Split into lines after the join, since a string is cheaper to shuffle than an array.
    joined = keyed_docs.drop("lines").join(
        _collect_line_numbers(retained_positions), list(DOCUMENT_KEY), "left"
    )
    joined = joined.withColumns(
        {"lines": F.split("text", "\n"), "numbers": F.coalesce("numbers", F.array())}
    )
    blank_line_numbers = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_trim_line(line) == "", index))
    )
    joined = joined.withColumn("blanks", blank_line_numbers)
    retained_lines = F.transform(
        F.sort_array(F.concat("numbers", "blanks")), lambda index: F.get("lines", index)
    )
    n_lines = F.zeroifnull(F.array_size("lines") - F.array_size("blanks")).cast("long")
    return restore_columns(
        joined,
        docs,
        text=F.array_join(retained_lines, "\n"),
        n_lines=n_lines,
        n_removed=n_lines - F.size("numbers"),
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _line_position() -> Column:
    return F.struct(*DOCUMENT_KEY, "number").alias("place")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct line's first position (`place`), `n_chars` and hashed `halves` without shuffling text."""
    lines = docs.select(*DOCUMENT_KEY, F.posexplode("lines").alias("number", "line"))
    lines = lines.select(
        _line_position(), _trim_line(F.col("line")).alias("part"), F.lit(0).alias("key")
    )
    lines = lines.withColumn("n_chars", F.length("part")).where(F.col("part") != "")
    half_hashes = F.array(
        *(_split_part(F.lit(split_id), n_parts=2)["key"] for split_id in range(4))
    )
    digest_cols = F.xxhash64("part").alias("digest_1"), F.xxhash64(
        F.lit(1), "part"
    ).alias("digest_2")
    hashed = lines.select(
        *digest_cols,
        F.struct("place", "n_chars", half_hashes.alias("halves")).alias("line")
    )
    return (
        hashed.groupBy("digest_1", "digest_2")
        .agg(F.min("line").alias("line"))
        .select("line.*")
    )


def _split_part(split_id: Column, n_parts: int) -> dict[str, Column]:
    """Build expressions that select a substring of `part` and hash its prefix and suffix into `key`.

    `split_id` selects one of 2 * `n_parts` splits. For two lines one edit apart, the shorter line
    determines the boundaries. An odd `split_id` handles the longer line, which has one extra character
    in the selected part. `width` is the part's length in the shorter line.
    """
    shorter_length = F.col("n_chars").cast("long") - split_id % 2
    part_index = F.floor(split_id / 2)
    start, end = (
        F.floor(shorter_length * boundary / n_parts).cast("int")
        for boundary in (part_index, part_index + 1)
    )
    adjusted_end = end + split_id % 2
    prefix = F.left("part", start)
    suffix = F.substr("part", adjusted_end + 1)
    return {
        "key": F.xxhash64("key", shorter_length, part_index, prefix, suffix),
        "part": F.substr("part", start + 1, adjusted_end - start),
        "width": end - start,
    }


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once."""
    return salted_join(
        df,
        count_rows_per_group(df, ["key"]).where(F.col(GROUP_ROWS) > 1),
        ["key"],
        "left_semi",
    )


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return the `place` of lines that share a half with another line, since one edit leaves one half intact."""
    return _filter_shared_keys(
        distinct_lines.select("place", F.explode("halves").alias("key"))
    )


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("number").alias("numbers"))
    )


def _with_text(positions: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the trimmed `line` for each distinct `place` in `positions`."""
    lookup = GroupLookup.measure(
        _collect_line_numbers(positions).withColumn(GROUP_ROWS, F.lit(1)), DOCUMENT_KEY
    )
    matched = lookup.join(docs.select(*DOCUMENT_KEY, "lines")).withColumn(
        "number", F.explode("numbers")
    )
    return matched.select(
        _line_position(), _trim_line(F.get("lines", F.col("number"))).alias("line")
    ).distinct()


def _find_candidate_parts(parts: DataFrame) -> DataFrame:
    """Split `parts` until they are short enough, keeping those whose prefix and suffix match another line's."""
    split_ids = F.explode(F.sequence(F.lit(0), F.lit(2 * _N_PARTS - 1)))
    needs_split = F.col("width") > _MAX_PART_CHARS
    short_parts = []
    while True:
        subparts = parts.withColumn("n_chars", F.length("part")).withColumn(
            "choice", split_ids
        )
        subparts = subparts.withColumns(_split_part(F.col("choice"), _N_PARTS)).select(
            "place", "key", "part", "width"
        )
        candidates, metrics = observe_metrics(
            _filter_shared_keys(subparts), n_wide=F.count_if(needs_split)
        )
        candidates = stage(candidates)
        short_parts.append(candidates.where(~needs_split))
        if not metrics.get["n_wide"]:
            return reduce(DataFrame.union, short_parts)
        parts = candidates.where(needs_split)


def _generate_deletion_variants(parts: DataFrame, n_gaps: int) -> DataFrame:
    """Return `place` and a hashed `key` for each variant. Odd gaps delete one character; even gaps delete none."""
    for _ in range(n_gaps):
        parts = parts.withColumn(
            "gap", F.explode(F.sequence(F.lit(0), 2 * F.length("part")))
        )
        prefix = F.left("part", F.shiftright("gap", 1))
        suffix = F.substr("part", F.shiftright(F.col("gap") + 1, 1) + 1)
        parts = parts.select(
            "place", F.xxhash64("key", prefix).alias("key"), suffix.alias("part")
        )
    return parts.select("place", F.xxhash64("key", "part").alias("key"))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct `lines`, return the `place` of those within `max_edits` of an earlier line."""
    full_lines = lines.select(
        "place", F.lit(0).alias("key"), F.col("line").alias("part")
    )
    variants = _generate_deletion_variants(
        _find_candidate_parts(full_lines) if max_edits == 1 else full_lines, max_edits
    )
    first_occurrences = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), F.count("*").alias(GROUP_ROWS)
    )
    matched = salted_join(
        variants, first_occurrences.where(F.col(GROUP_ROWS) > 1), ["key"]
    )
    candidate_pairs = stage(
        matched.where(F.col("earlier") < F.col("place"))
        .select("place", "earlier")
        .distinct()
    )

    originals = count_rows_per_group(candidate_pairs, ["earlier"]).join(
        lines.toDF("earlier", "original"), "earlier"
    )
    pairs_with_text = salted_join(candidate_pairs, originals, ["earlier"]).join(
        lines, "place"
    )
    trimmed_pairs = _strip_common_prefix(_strip_common_prefix(pairs_with_text))
    return trimmed_pairs.where(
        F.levenshtein("line", "original", max_edits) >= 0
    ).select("place")


def _strip_common_prefix(pairs: DataFrame) -> DataFrame:
    """Strip most of the common prefix of `line` and `original` using binary search, then reverse both.

    This preserves their edit distance, which Spark computes in quadratic time even with a threshold.
    """

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        line, original = (
            F.substr(name, prefix_length + 1, step) for name in ("line", "original")
        )
        return F.when(
            (step <= F.col("n_chars") - prefix_length) & (line == original),
            prefix_length + step,
        ).otherwise(prefix_length)

    prefix_length = F.aggregate(
        F.lit([1 << power for power in range(30, 5, -1)]), F.lit(0), extend_prefix
    )
    with_prefix_length = pairs.withColumn("n_chars", F.length("line")).withColumn(
        "n_equal", F.explode(F.array(prefix_length))
    )
    reversed_suffixes = {
        name: F.reverse(F.substr(name, F.col("n_equal") + 1))
        for name in ("line", "original")
    }
    return with_prefix_length.withColumns(reversed_suffixes)
