"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark SQL functions.

Each source's documents are reshuffled on every pass, concatenated up to the source's target size and split into
fixed-size blocks. Slot k of the mix goes to the source whose cumulative weight range contains the k-th van der Corput
point, and a source's n-th slot holds its n-th block. This keeps each source within a few blocks of its share over
any contiguous range of the mix, not just overall.

No step collects a source into a single task: positions come from ``running_total``. Only the table with one row per
source is sorted globally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    conv,
    explode,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    row_number,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from vitalake.llm.corpus import document_key, repeat_documents
from vitalake.operators.lookup import lookup
from vitalake.operators.ordering import running_total, sum_before
from vitalake.scratch import materialise

# Matches one word, the default unit for sizes, targets and blocks.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The range join from slots to sources is binned into cells of 2**_CELL_BITS points.
_CELL_BITS = 10


def measure_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's ``row`` id, ``key``, ``source`` and ``size`` (word count by default).

    Null texts have size 0, long texts are not truncated, and duplicate rows count as separate documents. A null source
    is treated as its own source, and null ids are preserved. Other columns are ignored.
    """
    size = regexp_count("text", lit(_WORD_PATTERN)) if size is None else size
    doc_sizes = docs.select(
        _document_source_key().alias("key"),
        "source",
        coalesce(size, lit(0)).cast("long").alias("size"),
    )
    return materialise(doc_sizes.withColumn("row", monotonically_increasing_id()))


def assign_round_robin_weights(
    doc_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with names sorted by code point and nulls last."""
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weights)
    return (
        doc_sizes.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(weights)), weight_index))
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, *, share: float = 1.0, max_passes: int = 3
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source``. The targets sum to ``share`` of the total size.

    Targets are proportional to the weights and capped at ``max_passes`` times the source's size. Any excess is
    redistributed by weight until no source exceeds its cap. Sources without a positive weight get a target of 0.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = lookup(
        source_sizes, source_weights.filter("weight > 0"), ["source"], nulls_match=True
    )
    weight = col("weight")
    global_window = Window.partitionBy()
    cap = when(weight.isNotNull(), col("source_size") * max_passes).otherwise(0)

    # Water-filling: sources reach their caps in order of cap / weight. Each row's level is the remaining budget per
    # unit of remaining weight, assuming all earlier sources are capped. The final level is the maximum of these.
    fill_window = Window.orderBy(cap / weight, "source")
    remaining = F.sum("source_size").over(global_window) * float(share) - sum_before(
        cap, fill_window
    )
    levels = sources.withColumn(
        "level",
        try_divide(
            remaining,
            F.sum(weight).over(global_window) - sum_before(weight, fill_window),
        ),
    )
    target = least(cap, weight * F.max("level").over(global_window))
    return materialise(levels.select("source", "source_size", target.alias("target")))


def schedule_mix(
    doc_sizes: DataFrame, targets: DataFrame, *, block_size: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as segments: ``slot``, ``place``, ``source``, ``row``, ``key``, ``pass``, ``start``, ``length``.

    Read in order of ``slot``, then ``place`` (the segment's offset in its block). A segment covers ``length`` words
    from word ``start`` of its document. Slot numbers are not contiguous. Each source contributes its target rounded to
    the nearest word, so its last block may be partial and end mid-document. Sample counts within a source differ by at
    most one, except that documents of size 0 are never sampled. The result is deterministic for the same rows and seed,
    regardless of partitioning. Empty input returns no rows.
    """
    quotas = targets.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    ).filter("quota > 0")
    segments = _split_into_blocks(doc_sizes, quotas, block_size, seed)
    scheduled = lookup(
        segments,
        _assign_slots(quotas, block_size),
        ["source", "block"],
        "inner",
        nulls_match=True,
    )
    return scheduled.select(
        "slot", "place", "source", "row", "key", "pass", "start", "length"
    )


def compute_sampled_amounts(doc_sizes: DataFrame, mix: DataFrame) -> DataFrame:
    """Add a ``taken`` column with the total amount sampled from each document, including repeats."""
    return doc_sizes.join(
        mix.groupBy("row").agg(F.sum("length").alias("taken")), "row", "left"
    ).fillna({"taken": 0})


def resample_documents(docs: DataFrame, sampled_amounts: DataFrame) -> DataFrame:
    """Repeat each whole document ``taken / size`` times, rounded half up, keeping all columns."""
    repeat_count = coalesce(F.round(try_divide("taken", "size")), lit(0)).cast("int")
    return repeat_documents(
        docs,
        sampled_amounts.select("key", repeat_count.alias("times")),
        _document_source_key(),
    )


def _document_source_key() -> Column:
    return document_key().withField("source", col("source"))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _split_into_blocks(
    doc_sizes: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    passes = sequence(lit(0), _int_div(col("quota") - 1, col("source_size")))
    eligible = lookup(
        doc_sizes.filter("size > 0"), quotas, ["source"], "inner", nulls_match=True
    )
    exploded = eligible.withColumn("pass", explode(passes)).withColumn(
        "draw", xxhash64(lit(seed), "pass", "key")
    )
    sampled = running_total(
        exploded, ["source"], ["pass", "draw", "key", "row"], "size"
    ).filter("total_before < quota")

    doc_start = col("total_before")
    doc_end = least(doc_start + col("size"), "quota")
    segments = sampled.withColumn(
        "block",
        explode(
            sequence(_int_div(doc_start, block_size), _int_div(doc_end - 1, block_size))
        ),
    )
    block_start = col("block") * block_size
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_size)
    return segments.withColumns(
        {
            "place": start - block_start,
            "start": start - doc_start,
            "length": end - start,
        }
    )


def _assign_slots(quotas: DataFrame, block_size: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``source``.

    Bit-reversing the integers below a power of two yields each van der Corput point exactly once. Each source gets a
    range with one point per block, and therefore exactly one slot per block. Slots outside every range are unused.
    """
    n_blocks = _int_div(col("quota") + block_size - 1, block_size)
    low = sum_before(n_blocks, Window.orderBy(asc_nulls_last("source")))
    source_ranges = quotas.select(
        "source", low.alias("low"), (low + n_blocks - 1).alias("high")
    )
    n_bits = max((quotas.agg(F.sum(n_blocks) - 1).first()[0] or 0).bit_length(), 1)

    point = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("long")
    points = (
        quotas.sparkSession.range(1 << n_bits).toDF("slot").withColumn("point", point)
    )
    cells = sequence(shiftright("low", _CELL_BITS), shiftright("high", _CELL_BITS))
    assigned_slots = (
        points.withColumn("cell", shiftright("point", _CELL_BITS))
        .join(source_ranges.withColumn("cell", explode(cells)).hint("merge"), "cell")
        .filter(col("point").between(col("low"), col("high")))
    )
    ranked = running_total(
        assigned_slots.select("source", "slot"), ["source"], ["slot"], lit(1)
    )
    return ranked.select("source", col("total_before").alias("block"), "slot")
