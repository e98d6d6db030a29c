"""Temperature-based source mixing: smooth the source token distribution and sample up to a token budget.

A source with token share p is weighted in proportion to p ** exponent: 1 keeps the original
distribution and 0 weights all sources equally. Each source's documents are hashed into blocks, and
each epoch reads the blocks in a new seeded order until the source's token quota is reached.

Block assignment and ordering are deterministic functions of each row, so the sampling plan needs
only one row per source, and documents are filtered and replicated without shuffling their text.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, greatest, lit, size, xxhash64

from deskmart.llm.corpus import pack_columns, text_or_empty, split_on_whitespace
from deskmart.operators.combine import aggregate, derive, null_safe_join
from deskmart.operators.ordering import in_spans, with_running_totals
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

MIX_COLUMNS = ("source_weight", "exponent", "epoch", "block", "progress", "draw")

# Each Spark job evaluates every possible midpoint of six bisection steps; four jobs give a precision of 2 ** -24.
_HALVINGS_PER_JOB, _JOBS = 6, 4


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        target_entropy: Minimum entropy of the source weights, as a fraction of the entropy of uniform
            weights. The distribution is smoothed just enough to reach it.
        max_epochs: Maximum number of passes over a source. Takes precedence over `target_entropy`.
        token_budget: Number of tokens to sample. Defaults to the corpus size.
        block_tokens: Target number of tokens per block.
        seed: Seed for block assignment and ordering.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if (
            self.max_epochs <= 0
            or self.block_tokens <= 0
            or (self.token_budget or 0) < 0
        ):
            raise ValueError(
                "max_epochs and block_tokens must be positive, and token_budget not negative"
            )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document occurrence, with `MIX_COLUMNS` added or overwritten.

    Sort by `progress` and `draw` to get the read order, which interleaves blocks evenly across
    sources. Sampling stops for each source at the first document that would exceed its quota.
    `tokens` is the token count of a document and defaults to its word count.

    A null source is treated as its own source. Null text has zero tokens, and sources with no
    tokens are excluded. Rows with the same ID and text are kept or dropped together. Empty input
    returns no rows. Raises ValueError if `max_epochs` passes over the corpus cannot fill the budget.
    """
    token_count = (
        size(split_on_whitespace(text_or_empty()))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text").alias("draw")
    doc_sizes = materialize(
        docs.select("source", doc_hash, token_count.cast("long").alias("tokens"))
    )
    quotas = source_quotas(
        aggregate(doc_sizes, ["source"], source_tokens="sum(tokens)"), config
    )
    quotas = materialize(
        derive(quotas, blocks=f"ceil(source_tokens / {config.block_tokens})")
    )
    plan = materialize(
        null_safe_join(
            quotas, _find_cutoffs(doc_sizes, quotas, config.seed), ["source"]
        )
    )

    doc_epochs = derive(
        lookup_join(
            docs.select(pack_columns(docs, without=MIX_COLUMNS), "source", doc_hash),
            plan,
            ["source"],
        ),
        epoch="explode(sequence(0L, last_epoch))",
    )
    before_cutoff = "quota % source_tokens > 0 AND struct(turn, draw) < stop"
    sampled = _assign_blocks(doc_epochs, config.seed).filter(
        f"epoch < last_epoch OR ({before_cutoff})"
    )
    with_progress = derive(
        sampled, progress="(epoch + turn / pow(2, 64) + 0.5) * source_tokens / quota"
    )
    return with_progress.select("document.*", *MIX_COLUMNS)


def source_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sources with positive `source_tokens`, adding `exponent`, `source_weight` and a token `quota`."""
    sources = materialize(sources.filter("source_tokens > 0"))
    num_sources, total_tokens, min_tokens = sources.selectExpr(
        "count(*)", "sum(source_tokens)", "min(source_tokens)"
    ).first()
    if not num_sources:
        return derive(sources, exponent="1D", source_weight="0D", quota="0L")
    budget = total_tokens if config.token_budget is None else config.token_budget
    if budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{config.max_epochs} epochs of {total_tokens} tokens cannot fill a budget of {budget}"
        )

    def should_increase_exponent(mix: Row) -> bool:
        # Entropy and the smallest source's epoch count both decrease as the exponent increases.
        return (
            exceeds_max_epochs(mix)
            or mix.entropy >= config.target_entropy * math.log(num_sources) - 1e-12
        )

    def exceeds_max_epochs(mix: Row) -> bool:
        return budget * min_tokens ** (mix.exponent - 1) / mix.norm > config.max_epochs

    lower_mix, upper_mix = _bisect(sources, should_increase_exponent)
    best_mix = upper_mix if exceeds_max_epochs(lower_mix) else lower_mix
    weight = F.pow("source_tokens", best_mix.exponent) / best_mix.norm
    quota = floor(weight * budget + 1e-6)
    return sources.withColumns(
        {"exponent": lit(best_mix.exponent), "source_weight": weight, "quota": quota}
    )


def _bisect(sources: DataFrame, predicate: Callable[[Row], bool]) -> tuple[Row, Row]:
    """Return the two mixes that bracket the exponent in [0, 1] at which `predicate` becomes false."""
    low, high, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_JOBS):
        mixes = _evaluate_exponents(
            sources, [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        if predicate(mixes[-1]):
            return mixes[-1], mixes[-1]
        first_false = bisect_left(mixes, True, lo=1, key=lambda mix: not predicate(mix))
        lower_mix = mixes[first_false - 1]
        upper_mix = mixes[first_false]
        low, high = lower_mix.exponent, upper_mix.exponent
    return lower_mix, upper_mix


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute the sum of the raw weights (`norm`) and the `entropy` of the normalised weights for each exponent."""
    weights = derive(
        sources.withColumn("exponent", explode(lit(exponents))),
        raw="pow(source_tokens, exponent)",
    )
    mixes = aggregate(
        weights,
        ["exponent"],
        norm="sum(raw)",
        entropy="ln(sum(raw)) - sum(raw * ln(raw)) / sum(raw)",
    )
    return sorted(mixes.collect())


def _assign_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's `block` and `turn`, the sort key that orders blocks within a source and epoch."""
    return derive(
        df, block="pmod(draw, blocks)", turn=f"xxhash64({seed}, source, epoch, block)"
    )


def _find_cutoffs(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return each source's `last_epoch` and `stop`, the (`turn`, `draw`) of the first document over its quota."""
    last_epoch_docs = derive(
        lookup_join(doc_sizes, quotas, ["source"]),
        epoch="quota div source_tokens",
        room="quota % source_tokens",
    )
    with_blocks = _assign_blocks(last_epoch_docs, seed)
    block_totals = aggregate(
        with_blocks, ["source", "turn", "room"], tokens="sum(tokens)"
    )
    cutoff_blocks = materialize(
        _first_over_budget(in_spans(block_totals, ["source"], ["turn"]), "turn")
    )

    candidates = lookup_join(
        with_blocks.drop("room"),
        cutoff_blocks.select("source", "turn", "room"),
        ["source", "turn"],
    )
    doc_totals = aggregate(
        candidates, ["source", "epoch", "turn", "room", "draw"], tokens="sum(tokens)"
    )
    return _first_over_budget(doc_totals, "draw").selectExpr(
        "source", "epoch AS last_epoch", "struct(turn, draw) AS stop"
    )


def _first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's first row whose running total of `tokens` exceeds the budget in `room`.

    In the result, `room` is the budget remaining just before that row.
    """
    totals = with_running_totals(df, ["source"], [order_col], spent="tokens")
    return derive(
        totals.filter("spent - tokens <= room AND room < spent"),
        room="room - (spent - tokens)",
    )
