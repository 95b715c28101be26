"""Upsamples and downsamples sources so that their word counts match the mixture weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from isobeat.functions.numbers import uniform_hash
from isobeat.llm.distributed import look_up, running_totals
from isobeat.llm.rows import build_row_index, replicate_docs
from isobeat.llm.text import count_words
from isobeat.operators.frames import union_all
from isobeat.operators.joins import join_null_safe
from isobeat.storage.scratch import materialize

FAN_IN = 64


@dataclass(frozen=True)
class MixConfig:
    """Mix size as a ``share`` of the corpus word count, and the maximum copies per document."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign ``pattern`` weights round-robin to the sources, sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    numbered = running_totals(
        sources, [], [col("source").asc_nulls_last()], number=lit(1)
    )
    weight = lit([float(weight) for weight in pattern])[col("number") % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The word budget is split across sources in proportion to their ``weight`` in ``weights``. Each
    source is capped at ``max_epochs`` times its word count, and any shortfall is redistributed by
    weight. All rows of a source have the same expected number of copies, randomly rounded up or
    down. Dependent rounding keeps each source less than one of its documents away from its target.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    get zero copies. Duplicate rows are rounded separately. The plan is deterministic for the same
    rows and seed. Texts are never truncated, other columns are only used to distinguish rows, and
    empty input produces an empty plan.

    Returns ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    word_count = count_words("text")
    rows = build_row_index(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count
    )
    sources = _compute_source_targets(rows, weights, config)
    epochs = least(col("target") / col("source_size"), lit(config.max_epochs))
    rows = look_up(rows, sources, "source").withColumns(
        {
            "id": struct("key", "repeat"),
            "epochs": when(col("size") > 0, epochs).otherwise(0),
        }
    )
    n_leaves = ceil(col("documents") / FAN_IN)
    candidates = rows.filter(col("epochs") % 1 > 0).select(
        "source",
        pmod(xxhash64(lit(config.seed), "id"), n_leaves).alias("node"),
        struct("id", "size", (col("epochs") % 1 * col("size")).alias("mass")).alias(
            "unit"
        ),
    )
    rounded_up = _pivotal_sample(
        candidates, sources.agg(F.max(n_leaves)).first()[0] or 1, config
    )
    copies = floor("epochs") + zeroifnull("extra")
    return rows.join(rounded_up.withColumn("extra", lit(1)), "id", "left").select(
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_mix`` specifies."""
    return replicate_docs(docs, plan_mix(docs, weights, config), col("copies"))


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``documents`` count, and its ``source_size`` and ``target`` in words.

    Uses water-filling: each target is ``min(cap, weight * level)`` for one shared level. Sources
    saturate in order of cap / weight. Assuming that exactly the first k are saturated gives a lower
    bound on the level that is exact for some k, so the level is the maximum of these bounds.
    """
    sizes = rows.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    weighted = weights.filter(weight > 0).groupBy("source")
    weighted = weighted.agg(F.max(weight.cast("double")).alias("weight"))
    sources = materialize(
        join_null_safe(sizes, weighted, "source", how="left").fillna(0, "weight")
    )
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum(weight)).fillna(0).first()
    )

    cumulative = running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        capped=cap,
        capped_weight=weight,
    )
    remaining_weight = greatest(total_weight - col("capped_weight"), weight)
    remaining_words = config.share * total_words - col("capped")
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, weight * level)).drop("weight")


def _pivotal_sample(
    candidates: DataFrame, n_leaves: int, config: MixConfig
) -> DataFrame:
    """Return the ``id`` of each unit to round up, using pivotal sampling.

    Follows Deville and Tillé (1998). Each unit has a ``mass`` in words between zero and its
    ``size``. Each source is tree-reduced: a node applies pivotal steps until one unit remains
    undecided, then passes it to its parent. Nodes have about ``FAN_IN`` units at any source size.
    """
    selected, seed = [], lit(config.seed)
    while True:
        level = len(selected)
        unit = col("unit").withField("coin", uniform_hash(seed, lit(level), "unit.id"))
        nodes = candidates.groupBy("source", "node")
        nodes = nodes.agg(sort_array(collect_list(unit)).alias("units"))
        units = col("units")
        initial = struct(
            units[0].alias("held"), F.slice(units["id"], 1, 0).alias("full")
        )
        initial = initial.cast(nodes.select(initial).schema.toNullable()[0].dataType)
        outcome = aggregate(F.slice(units, 2, size(units)), initial, _pivotal_step)
        nodes = materialize(nodes.select("source", "node", outcome.alias("outcome")))
        selected.append(nodes.select(explode("outcome.full").alias("id")))
        parent = expr(f"node div {FAN_IN}").alias("node")
        candidates = nodes.select("source", parent, col("outcome.held").alias("unit"))
        if n_leaves <= FAN_IN**level:
            random_draw = uniform_hash(seed, lit(-1), "unit.id")
            selected_roots = candidates.filter(
                random_draw * col("unit.size") < col("unit.mass")
            )
            return union_all([*selected, selected_roots.select("unit.id")])


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Transfer mass between two units until one is empty or full, preserving expected masses."""
    current = state["held"]
    mass = current["mass"] + rival["mass"]
    upper = least(current["size"], mass)
    lower = greatest(lit(0), mass - rival["size"])

    def transfer_mass(target: Column, source: Column) -> Column:
        overflow = source.withField("mass", mass - target["size"])
        selected_ids = concat(state["full"], array(target["id"]))
        target_filled = struct(overflow.alias("held"), selected_ids.alias("full"))
        source_emptied = state.withField("held", target.withField("mass", mass))
        return when(mass >= target["size"], target_filled).otherwise(source_emptied)

    to_current = rival["coin"] * (upper - lower) < current["mass"] - lower
    return when(to_current, transfer_mass(current, rival)).otherwise(
        transfer_mass(rival, current)
    )
