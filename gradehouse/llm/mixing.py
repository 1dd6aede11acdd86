"""Weighted source mixing using capped water-filling.

A word budget is allocated to sources by weight. A source that would exceed ``max_epochs`` is
capped, and its excess is redistributed among the others until every allocation fits. Each document
is then repeated once per full epoch of its source, and the remaining fractional epoch is filled by
sampling documents in a seeded order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradehouse.llm.columns import DRAW_STEP, draw, words
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.numbering import add_row_numbers
from gradehouse.operators.staging import stage

# A ``(source, weight)`` DataFrame, or a function that builds one from the distinct sources.
Weights = DataFrame | Callable[[DataFrame], DataFrame]

# Each iteration of the cutoff search resolves one more byte of a source's cutoff.
_BUCKETS = 256


def cycling_weights(pattern: Sequence[float]) -> Weights:
    """Return weights that cycle through ``pattern``, with sources in code point order, null last."""
    cycle = F.lit([float(weight) for weight in pattern])

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = add_row_numbers(
            sources, [F.asc_nulls_last("source")], "place", start=0
        )
        pattern_index = (F.col("place") % len(pattern)).cast("int")
        return ranked_df.select("source", cycle[pattern_index].alias("weight"))

    return assign_weights


def allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    Each iteration runs one aggregation over the sources. If the budget exceeds their combined caps,
    every source with a positive weight is capped and the remaining budget is left unused.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = (
            sources.where(weight > 0)
            .agg(
                F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
                F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
            )
            .first()
        )
        if not uncapped_weight:
            break
        next_level = (budget - capped_words * max_epochs) / float(uncapped_weight)
        if next_level <= level:
            break
        level = next_level
    return sources.withColumn("target", F.least(cap, weight * level))


def mixture_report(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source)`` for every input row.

    Sizes are word counts, and the budget is ``budget_share`` times the corpus total. Each source's
    sampled word count is within half a document of its target. A given seed produces the same mix
    on any cluster.

    A null source is its own group, and null text has zero words. Sources with no positive weight or
    no words contribute nothing. Rows with the same id and text are counted separately and get the
    same ``copies``. Text is never truncated. Other columns are ignored, and empty input returns no
    rows.
    """
    sizes = stage(documents.select("doc_id", *_sampling_columns(seed)))
    return _with_copies(
        sizes, sizes, _build_sampling_plan(sizes, weights, budget_share, max_epochs)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "pool.source",
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row repeated ``copies`` times as in ``mixture_report``.

    Copies are numbered from 1 in ``epoch``, which replaces any existing column of that name. All
    other columns are preserved.
    """
    sizes = stage(documents.select(*_sampling_columns(seed)))
    packed_df = documents.select(F.struct("*").alias("row"), *_sampling_columns(seed))
    return (
        _with_copies(
            packed_df,
            sizes,
            _build_sampling_plan(sizes, weights, budget_share, max_epochs),
        )
        .select(
            "row", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
        .select(F.col("row").withField("epoch", F.col("pos") + 1).alias("row"))
        .select("row.*")
    )


def _sampling_columns(seed: int) -> list[Column]:
    """Return the source join key (a struct, so nulls match), word count and seeded sampling key."""
    return [
        F.struct("source").alias("pool"),
        F.size(words("text")).cast("long").alias("size"),
        draw(seed, "doc_id", "text").alias("lot"),
    ]


def _with_copies(df: DataFrame, sizes: DataFrame, plan: DataFrame) -> DataFrame:
    has_extra_copy = F.coalesce(F.col("lot") < F.col("cutoff"), F.lit(False))
    joined_df = lookup(df, plan, "pool", "left", spread_by="lot", probe=sizes)
    return joined_df.withColumn(
        "copies", F.col("whole_epochs") + has_extra_copy.cast("long")
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target, full epochs and fractional-epoch sampling cutoff."""
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("the budget and the number of epochs cannot be negative")
    sources = stage(sizes.groupBy("pool").agg(F.sum("size").alias("source_size")))
    weights_df = (
        weights
        if isinstance(weights, DataFrame)
        else weights(sources.select("pool.source"))
    )
    weights_df = weights_df.groupBy(F.struct("source").alias("pool")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    joined_df = stage(
        even_join(sources, weights_df, "pool", "left").withColumn("weight", weight)
    )

    (total_words,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    targets = allocate_word_budget(joined_df, budget_share * total_words, max_epochs)
    targets = targets.withColumn("whole_epochs", epochs).drop("weight")
    remaining = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    cutoffs = _find_sampling_cutoffs(
        sizes, targets.select("pool", remaining.alias("owed")).where("owed > 0")
    )
    return stage(even_join(targets, cutoffs, "pool", "left"))


def _find_sampling_cutoffs(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative word count is closest to its quota.

    To avoid sorting a source, each iteration buckets a range of its sampling keys and narrows the
    range to the bucket where the quota is reached, until a single key remains.
    """
    size, remaining, sampling_key, low = map(F.col, ("size", "owed", "lot", "low"))
    words_before = F.sum(size).over(Window.partitionBy("pool").orderBy(low)) - size
    ranges = quotas.withColumns({"low": F.lit(0.0), "high": F.lit(1.0)})
    scale = 1.0
    while True:
        scale *= _BUCKETS
        ranges = stage(
            lookup(
                sizes,
                ranges.select("pool", "owed", "low", "high"),
                "pool",
                spread_by="lot",
            )
            .where(sampling_key.between(low, F.col("high")))
            .groupBy("pool", "owed", F.floor(sampling_key * scale).alias("bucket"))
            .agg(
                F.sum(size).alias("size"),
                F.min(sampling_key).alias("low"),
                F.max(sampling_key).alias("high"),
            )
            .withColumn("owed", remaining - words_before)
            .where((remaining > 0) & (remaining <= size))
        )
        if ranges.where(low < F.col("high")).isEmpty():
            cutoff_offset = F.when(remaining >= size / 2, DRAW_STEP).otherwise(0.0)
            return ranges.select("pool", (low + cutoff_offset).alias("cutoff"))
