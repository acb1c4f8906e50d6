"""Duplicate and near-duplicate line removal using an exact set-similarity join (PPJoin; Xiao et al., WWW 2008).

Each line is treated as a set of words. With words sorted by ascending frequency, two similar lines must share a word
in their prefixes, so only the prefixes are joined. Length, position and bitmap filters prune candidates without false
negatives, and the remaining pairs are verified by the Jaccard similarity of the full sets. Everything runs in the JVM.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.columns import row_identity, unique_column_name
from pagetide.llm.staging import Stage, staging
from pagetide.operators.keyed import union_all
from pagetide.operators.tuning import estimate_size_bytes, evaluate_once, bind_once
from pagetide.session import temporary_settings
from pagetide.sources.scratch import materialize, materialized

# Words are counted in cells (buckets) keyed by the leading bits of their hash. More cells rank rare words better, while
# fewer fit in the CPU cache. Any ordering gives the same result, so the table scales with the input, up to 4 MiB.
BYTES_PER_CELL = 2048
MIN_CELL_BITS = 16
MAX_CELL_BITS = 20
# Above this word count, a 64-bit bitmap no longer distinguishes unrelated lines, so a second bitmap is added.
LONG_LINE_THRESHOLD = 88
LINE_COLUMNS = ["line", "size", "bitmap", "half_bitmap"]
ENTRY_COLUMNS = [*LINE_COLUMNS, "position"]
SETTINGS = {
    # A subquery sends the ranks to each task once, whereas a join would copy them into every row. Spark disallows
    # subqueries in lambdas because they might reference the lambda variable, which this one does not.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # The intermediate tables hold hashes, which do not benefit from dictionary encoding or compression.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "uncompressed",
    # Use a shuffled hash join to avoid sorting when no partition on one side exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hashes are intentionally truncated to 32 bits, and overflow checks in the filters take a fifth of the join time.
    "spark.sql.ansi.enabled": "false",
}
# Set so that all cells fit in the fast map of Spark's two-level hash aggregate.
FAST_TABLE_BITS = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def _scale_by_fraction(fraction: Fraction, size: Column) -> Column:
    scaled = size.cast("long") * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds implied by a Jaccard threshold. Integer arithmetic avoids losing pairs at the threshold to rounding."""

    threshold: Fraction

    def prefix(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared word with every matching set."""
        return size - _scale_by_fraction(self.threshold, size) + 1

    def head(self, size: Column) -> Column:
        """Return the shorter prefix length that suffices against sets of equal or greater size."""
        return (
            size
            - _scale_by_fraction(2 * self.threshold / (1 + self.threshold), size)
            + 1
        )

    def allow(self, diff_size: Column, total_size: Column) -> Column:
        """Check whether two sets match, given their symmetric difference size and the sum of their sizes."""
        max_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            diff_size.cast("long") * max_ratio.denominator
            <= total_size.cast("long") * max_ratio.numerator
        )


def _split_lines(text: str) -> Column:
    """Split text into lines, replacing tabs and carriage returns with spaces so that tokenizing needs no regex."""
    normalised = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    has_tab_or_cr = F.col(text).contains("\t") | F.col(text).contains("\r")
    return F.split(F.when(has_tab_or_cr, normalised).otherwise(F.col(text)), "\n")


def _word_set(line: str) -> Column:
    """Return the 64-bit hashes of a line's distinct words."""
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Return each line's location (``place``), text ``digest`` and the 32-bit hashes of its distinct ``words``."""
    return texts.select(
        "document", F.posexplode(_split_lines("text")).alias("number", "text")
    ).select(
        F.struct("document", "number").alias("place"),
        F.xxhash64("text").alias("digest"),
        _word_set("text").cast("array<int>").alias("words"),
    )


def _frequency_rank_masks(lines: DataFrame, cell_bits: int) -> DataFrame:
    """Return one row with an array of XOR masks, one per cell, that replace a hash's leading bits with the cell's rank.

    Cells are ranked by ascending frequency across all lines.
    """
    num_cells = 2**cell_bits
    suffix_bits = 32 - cell_bits
    words = lines.select(F.explode("words").alias("word"))
    counts = words.groupBy(
        F.shiftrightunsigned("word", suffix_bits).alias("cell")
    ).count()
    cells = lines.sparkSession.range(num_cells).select(
        F.col("id").cast("int").alias("cell")
    )
    by_frequency = F.sort_array(
        F.collect_list(F.coalesce("count", F.lit(0)) * num_cells + F.col("cell"))
    )
    by_cell = F.sort_array(
        F.transform(
            by_frequency, lambda entry, rank: entry % num_cells * num_cells + rank
        )
    )

    def build_mask(entry: Column, cell: Column) -> Column:
        return F.shiftleft(
            (entry % num_cells - num_cells // 2).cast("int").bitwiseXOR(cell),
            suffix_bits,
        )

    return cells.join(counts, "cell", "left").agg(
        F.transform(by_cell, build_mask).alias("keys")
    )


def _bitmap(tokens: Column, half: bool) -> Column:
    """Build a bitmap by toggling one bit per token. With ``half``, use only a fixed half of the token space."""

    def toggle_bit(bits: Column, token: Column) -> Column:
        bit = F.getbit(token, F.lit(6)) if half else F.lit(1)
        return bits.bitwiseXOR(F.call_function("shiftleft", bit.cast("long"), token))

    return F.aggregate(tokens, F.lit(0).cast("long"), toggle_bit)


def _distinct_lines(lines: DataFrame, bounds: JaccardBounds, stage: Stage) -> DataFrame:
    """Return the first occurrence (``place``) of each non-blank line, with a new ``line`` id and the filter columns.

    A *token* is a word hash with its cell bits replaced by the cell's rank, so tokens sort by ascending frequency.
    Token collisions only add candidates. Each line's token prefix is stored in two parts, ``head`` and ``tail``.
    """
    cell_bits = min(
        max((estimate_size_bytes(lines) // BYTES_PER_CELL).bit_length(), MIN_CELL_BITS),
        MAX_CELL_BITS,
    )
    with temporary_settings(lines.sparkSession, {FAST_TABLE_BITS: str(cell_bits)}):
        masks = stage(_frequency_rank_masks(lines, cell_bits))

    def to_token(word: Column) -> Column:
        # A non-nullable result lets Spark sort the tokens as primitive integers.
        return F.coalesce(
            F.get(
                masks.scalar(), F.shiftrightunsigned(word, 32 - cell_bits)
            ).bitwiseXOR(word),
            F.lit(0),
        )

    size = F.size("words")
    signatures = lines.filter(size > 0).withColumns(
        {
            "size": size,
            "bitmap": _bitmap(F.col("words"), half=False),
            "half_bitmap": F.when(
                size > LONG_LINE_THRESHOLD, _bitmap(F.col("words"), half=True)
            ),
            "prefix": F.slice(
                F.sort_array(F.transform("words", to_token)), 1, bounds.prefix(size)
            ),
        }
    )
    row_num = F.row_number().over(
        Window.partitionBy("digest", "bitmap").orderBy("place")
    )
    deduplicated = (
        signatures.drop("words").withColumn("copy", row_num).filter("copy = 1")
    )
    head_len = bounds.head(F.col("size"))
    head = F.slice("prefix", 1, head_len).alias("head")
    tail = F.slice("prefix", head_len + 1, F.col("size")).alias("tail")
    return deduplicated.withColumn("line", F.monotonically_increasing_id()).select(
        *LINE_COLUMNS, head, tail, "place"
    )


def _passes_filters(bounds: JaccardBounds) -> Column:
    """Check whether entries ``a`` and ``b`` can be the first common token of two matching lines.

    Each filter is a lower bound on the symmetric difference size: the Hamming distance between the bitmaps (Sandes
    et al., 2020), the length difference, and the unmatched words assuming maximum overlap from this token onward.
    """
    a, b = ({name: F.col(f"{side}.{name}") for name in ENTRY_COLUMNS} for side in "ab")
    total_size = a["size"] + b["size"]
    bitmap_diff = a["bitmap"].bitwiseXOR(b["bitmap"])
    half_diff = a["half_bitmap"].bitwiseXOR(b["half_bitmap"])
    half_bitmap_bound = F.coalesce(
        F.bit_count(half_diff) + F.bit_count(half_diff.bitwiseXOR(bitmap_diff)),
        F.lit(0),
    )
    length_bound = F.abs(a["size"] - b["size"])
    position_bound = total_size - 2 * F.least(
        a["size"] - a["position"], b["size"] - b["position"]
    )
    return (
        (F.col("a.token") == F.col("b.token"))
        & bounds.allow(F.bit_count(bitmap_diff), total_size)
        & bounds.allow(
            F.greatest(half_bitmap_bound, length_bound, position_bound), total_size
        )
        & (a["line"] != b["line"])
    )


def _candidate_entries(lines: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return the prefix entries that pass the filters against another line. A semi join stops at the first match.

    The first common token of a matching pair is in the head of the shorter line, so no tail-to-tail join is needed.
    """
    heads, tails = (
        lines.select(*LINE_COLUMNS, F.posexplode(part).alias("position", "token"))
        for part in ("head", "tail")
    )
    tails = tails.withColumn("position", F.col("position") + bounds.head(F.col("size")))

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.alias("a").join(
            right.alias("b"), _passes_filters(bounds), "left_semi"
        )

    # Only the few tails with a match are needed below. Repartitioning lets Spark compute them once via exchange reuse.
    tails = semi_join(tails, heads.hint("merge")).repartition("line")
    candidates = union_all(
        [semi_join(heads, heads.hint("merge")), semi_join(heads, tails), tails]
    )
    return candidates.join(lines.select("line", "place"), "line")


def _word_sets(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return (line, words, place) for each line referenced by ``entries``."""

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("text", lines[line.number])
        )

    refs = entries.select("place.*", "line").distinct().groupBy("document")
    refs = refs.agg(F.collect_list(F.struct("line", "number")).alias("wanted")).hint(
        "shuffle_hash"
    )
    selected = texts.join(refs, "document").select(
        "document", F.inline(bind_once(_split_lines("text"), attach_text))
    )
    return selected.select(
        "line",
        _word_set("text").alias("words"),
        F.struct("document", "number").alias("place"),
    )


def _find_duplicate_lines(
    entries: DataFrame, word_sets: DataFrame, bounds: JaccardBounds, stage: Stage
) -> DataFrame:
    """Return the ids of lines that match an earlier line.

    One match is enough, so each line is first compared with the earliest line for each of its tokens. This resolves
    large near-duplicate clusters in linear time. Only unmatched lines are compared with all their earlier candidates.
    """

    def find_matches(later: DataFrame, earlier: DataFrame) -> DataFrame:
        hits = later.alias("a").join(
            earlier.alias("b"),
            _passes_filters(bounds) & (F.col("b.place") < F.col("a.place")),
        )
        pairs = hits.select("a.line", F.col("b.line").alias("earlier")).distinct()
        pair_sets = pairs.join(word_sets, "line").join(
            word_sets.toDF("earlier", "earlier_words"), "earlier"
        )
        total_size = F.size("words") + F.size("earlier_words")
        overlap = F.size(F.array_intersect("words", "earlier_words"))
        return (
            pair_sets.filter(bounds.allow(total_size - 2 * overlap, total_size))
            .select("line")
            .distinct()
        )

    earliest = (
        entries.groupBy("token")
        .agg(F.min(F.struct("place", *ENTRY_COLUMNS)).alias("entry"))
        .select("token", "entry.*")
    )
    first_pass_matches = stage(find_matches(entries, stage(earliest)))
    return first_pass_matches.union(
        find_matches(entries.join(first_pass_matches, "line", "left_anti"), entries)
    )


def _retained_line_bitmaps(texts: DataFrame, threshold: float) -> DataFrame:
    """Return a bitmap per ``document``, in 64-bit ``blocks``, marking non-blank lines that match no earlier line."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(10**6))
    with temporary_settings(texts.sparkSession, SETTINGS), staging(
        texts.sparkSession
    ) as stage:
        with materialized(_hashed_lines(texts)) as hashed:
            lines = stage(_distinct_lines(hashed, bounds, stage))
        entries = stage(_candidate_entries(lines, bounds))
        word_sets = stage(_word_sets(texts, entries))
        removed = word_sets.join(
            _find_duplicate_lines(entries, word_sets.drop("place"), bounds, stage),
            "line",
            "left_semi",
        )
        # Removed lines appear twice in the union, so the XOR clears their bits.
        locations = lines.select("place.*").union(removed.select("place.*"))
        blocks = locations.groupBy("document", F.shiftright("number", 6).alias("block"))
        blocks = blocks.agg(
            F.expr("bit_xor(shiftleft(1L, number))").alias("bits")
        ).filter("bits != 0")
        bits_by_block = F.map_from_entries(F.collect_list(F.struct("block", "bits")))
        block_indices = F.sequence(F.lit(0), F.max("block"))
        ordered_blocks = bind_once(
            bits_by_block,
            lambda bits: F.transform(block_indices, lambda index: bits[index]),
        )
        return materialize(
            blocks.groupBy("document").agg(ordered_blocks.alias("blocks"))
        )


def _with_cleaned_text(
    docs: DataFrame, result_col: str, threshold: float, key: str, text: str
) -> DataFrame:
    """Add a struct column with the cleaned ``text``, ``n_lines``, ``n_removed`` and a ``words_left`` flag."""
    document_col = unique_column_name(docs, "document")
    blocks_col = unique_column_name(docs, "blocks")
    bitmaps = _retained_line_bitmaps(
        docs.select(row_identity(key, text), text).toDF("document", "text"), threshold
    )
    bitmaps = bitmaps.toDF(document_col, blocks_col).hint("shuffle_hash")

    def should_keep(line: Column, line_number: Column) -> Column:
        bits = F.coalesce(F.get(blocks_col, F.shiftright(line_number, 6)), F.lit(0))
        return (F.getbit(bits, line_number % 64) == 1) | (
            F.btrim(line, F.lit(" \t\r")) == ""
        )

    def build_result(lines: Column, retained: Column) -> Column:
        return F.struct(
            F.when(lines.isNotNull(), F.concat_ws("\n", retained)).alias(text),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(lines) - F.array_size(retained), F.lit(0)).alias(
                "n_removed"
            ),
            F.isnotnull(blocks_col).alias("words_left"),
        )

    cleaned = bind_once(
        F.split(text, "\n"),
        lambda lines: bind_once(
            F.filter(lines, should_keep), lambda retained: build_result(lines, retained)
        ),
    )
    joined = docs.withColumn(document_col, row_identity(key, text)).join(
        bitmaps, document_col, "left"
    )
    return evaluate_once(joined, result_col, cleaned).drop(document_col, blocks_col)


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are split on line feeds. Words are split on spaces, tabs and carriage returns and compared verbatim. Lines
    are ordered by document key (nulls last, ties broken by text hash), then by line number. An earlier line counts
    as a match even if it is itself removed. Adds the ``n_lines`` and ``n_removed`` columns.

    All rows are preserved, with an empty text if every line is removed. Blank lines are always kept, and a null text
    stays null with zero lines. Texts and lines may be of any length. Rows with the same key and text are treated as
    one document and get the same result. Empty input produces empty output.
    """
    result_col = unique_column_name(docs, "cleaned")
    fields = {
        field: F.col(result_col)[field] for field in (text, "n_lines", "n_removed")
    }
    return (
        _with_cleaned_text(docs, result_col, threshold, key, text)
        .withColumns(fields)
        .drop(result_col)
    )


def drop_similar_lines(
    docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate like ``remove_similar_lines``, but add no columns and drop rows that lose all their words."""
    result_col = unique_column_name(docs, "cleaned")
    cleaned = F.col(result_col)
    retained = _with_cleaned_text(docs, result_col, threshold, key, text).filter(
        cleaned["words_left"] | (cleaned["n_removed"] == 0)
    )
    return retained.withColumn(text, cleaned[text]).drop(result_col)
