"""Temperature-based sampling of data sources, using only built-in Spark functions.

A source with a fraction p of all tokens gets a weight proportional to p^exponent. An exponent of 1
keeps the original distribution, and 0 makes it uniform. Lowering it increases both the entropy of
the weights and the upsampling of the smallest source, so bisection finds where either limit is hit.

Sampling is then done by block. Each source's documents are hashed into blocks, which are read in a
new permutation every epoch until the source's token quota is reached.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from hazelake.llm.documents import document_key, row_struct, text_or_empty
from hazelake.llm.groups import (
    SALT_COLUMN,
    join_group_summaries,
    aggregate_salted_groups,
    with_salt,
)
from hazelake.operators.ordered import with_running_total
from hazelake.sources.scratch import materialize

# Each Spark job evaluates every midpoint that the next few bisection steps could need.
_BISECTION_STEPS_PER_JOB = 8
_BISECTION_JOBS = 4
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Constraints and sampling settings for a mixture.

    `target_entropy` is a fraction of the maximum entropy, which uniform weights achieve. No source
    is read more than `max_epochs` times, even if that leaves the entropy below its target.
    `budget` is in tokens and defaults to the size of the corpus.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1")
        if self.max_epochs <= 0 or self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and block_tokens must be positive, the budget 0 or more"
            )


def count_word_tokens() -> Column:
    """Estimate the token count without a tokenizer: the word count plus one for the EOS token."""
    return regexp_count(text_or_empty(), lit(r"\S+")) + 1


class Mixture:
    """A temperature-sampled corpus. `tokens` is the per-document count, word-based by default.

    Null is treated as its own source. Null or empty text, like any count below 1, counts as one
    token. Documents are never truncated: one is sampled if it starts within its source's quota, so
    a source overshoots by less than one document. Ids may be null or duplicated, and every row
    counts. Sources of equal size get equal weights. Empty input produces an empty mixture. Raises
    `ValueError` if no exponent can meet the budget within `max_epochs`.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixtureConfig = MixtureConfig(),
        tokens: Column | None = None,
    ):
        self._recipe = config
        n_tokens = greatest(
            (count_word_tokens() if tokens is None else tokens).cast("long"), lit(1)
        )
        source_key = struct(col("source").cast("string").alias("source"))
        columns = (
            document_key(),
            source_key.alias("origin"),
            n_tokens.alias("n_tokens"),
            row_struct(),
        )
        self._rows = with_salt(docs.select(*columns), "identity")
        self._counted = materialize(self._rows.drop("row"))
        source_sizes = materialize(
            aggregate_salted_groups(
                self._counted, ["origin"], F.sum("n_tokens").alias("size")
            )
        )
        self._sources = materialize(_compute_source_weights(source_sizes, config))
        self._schedule = materialize(self._permute_blocks())

    def weights(self) -> DataFrame:
        """Return each `source` with its `size`, `exponent`, `weight` and token `quota`."""
        return self._sources.select(
            "origin.source", "size", "exponent", "weight", "quota"
        )

    def draws(self) -> DataFrame:
        """Return one row for each time a document is sampled.

        `offset` is the number of tokens already sampled from its source. Sorting by `progress`,
        which runs from 0 to 1 per source, interleaves the sources in proportion to their weights.
        """
        return self._realise(self._counted).select(
            "identity.doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "block",
            "offset",
            (col("offset") / col("quota")).alias("progress"),
            "weight",
            "exponent",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their original columns, repeated once per draw."""
        return self._realise(self._rows).select("row.*")

    def _into_blocks(self, df: DataFrame) -> DataFrame:
        n_blocks = ceil(col("size") / self._recipe.block_tokens)
        block_id = pmod(xxhash64(lit(self._recipe.seed), "identity"), n_blocks)
        return (
            join_group_summaries(df, self._sources, ["origin"])
            .drop(SALT_COLUMN)
            .withColumn("block", block_id)
        )

    def _permute_blocks(self) -> DataFrame:
        """Return the blocks sampled in each epoch, with their starting token offsets per source."""
        blocks = (
            self._into_blocks(self._counted)
            .groupBy("origin", "block", "size", "quota")
            .agg(F.sum("n_tokens").alias("block_size"))
            .withColumn("epoch", explode(sequence(lit(0), expr("quota DIV size"))))
        )
        sort_key = xxhash64(lit(self._recipe.seed), "origin", "epoch", "block")
        order_by = ["epoch", sort_key, "block"]
        running_totals = with_running_total(
            materialize(blocks), ["origin"], order_by, "block_size", "spent"
        )
        block_offsets = running_totals.withColumn(
            "spent", col("spent") - col("block_size")
        )
        return block_offsets.filter("spent < quota").select(
            "origin", "block", "epoch", "spent"
        )

    def _realise(self, df: DataFrame) -> DataFrame:
        block_window = Window.partitionBy("origin", "block", "epoch").orderBy(
            xxhash64(lit(self._recipe.seed), "epoch", "identity"),
            "identity",
            "n_tokens",
        )
        running_total = F.sum("n_tokens").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            self._into_blocks(df)
            .join(self._schedule, ["origin", "block"])
            .withColumn("offset", col("spent") + running_total - col("n_tokens"))
            .filter("offset < quota")
        )


def _compute_source_weights(
    source_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add each source's exponent, weight and quota. Only aggregates are collected to the driver."""
    n_sources, total_tokens = source_sizes.agg(
        count("*"), zeroifnull(F.sum("size"))
    ).first()
    budget = total_tokens if config.budget is None else config.budget
    if total_tokens and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens are more than {config.max_epochs} epochs of {total_tokens}"
        )
    exponent = (
        _bisect_exponent(source_sizes, n_sources, budget, config)
        if n_sources > 1
        else 1.0
    )
    raw_weight = F.pow("size", lit(exponent))
    weight = raw_weight / lit(source_sizes.agg(F.sum(raw_weight)).first()[0])
    quota = F.round(weight * budget).cast("long")
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    source_sizes: DataFrame, n_sources: int, budget: int, config: MixtureConfig
) -> float:
    """Find the smallest exponent up to 1 that exceeds neither `target_entropy` nor `max_epochs`."""
    raw_weight = F.pow("size", "exponent")
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = F.max(raw_weight / col("size")) * budget / F.sum(raw_weight)
    exceeds_limits = (
        entropy > config.target_entropy * math.log(n_sources) + _TOLERANCE
    ) | (epochs > config.max_epochs + _TOLERANCE)
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        steps = sequence(lit(1), lit(2**_BISECTION_STEPS_PER_JOB - 1))
        grid = transform(
            steps,
            lambda step: low + step * ((high - low) / 2**_BISECTION_STEPS_PER_JOB),
        )
        candidates = source_sizes.select("size", explode(grid).alias("exponent"))
        is_infeasible = dict(
            candidates.groupBy("exponent").agg(exceeds_limits).collect()
        )
        for _ in range(_BISECTION_STEPS_PER_JOB):
            mid = (low + high) / 2
            low, high = (mid, high) if is_infeasible[mid] else (low, mid)
    return high
