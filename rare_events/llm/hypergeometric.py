"""Multivariate hypergeometric sampling for allocating items to shards, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    col,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rare_events.llm.groups import uniform_draw
from rare_events.llm.text import bind, slice_array

# For n draws, P(|count - mean| > 5 * sqrt(n)) < 1e-21 (Hoeffding, 1963).
_MAX_DEVIATION_FACTOR = 5
_LEVELS_PER_SHUFFLE = 6
# Each tree node covers the shard range [low, high).
_NODE_FIELDS = ("low", "high", "quotas", "firsts")


def hypergeometric(good: Column, bad: Column, draws: Column, seed: Column) -> Column:
    """Sample the number of good items among `draws` items drawn without replacement.

    Uses the Gumbel-max trick: a single pass over the possible counts takes the argmax of
    log-probability plus Gumbel noise, which selects each count with its exact probability.
    """
    mean = zeroifnull(try_divide(good, good + bad)) * draws
    max_deviation = _MAX_DEVIATION_FACTOR * sqrt(least(draws, good, bad))
    low = greatest(lit(0), draws - bad, floor(mean - max_deviation))
    high = least(draws, good, ceil(mean + max_deviation))

    def make_state(log_prob: Column, best: Column) -> Column:
        return struct(log_prob.alias("level"), best.alias("best"))

    def make_candidate(score: Column, count: Column) -> Column:
        return struct(score.alias("score"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        score = acc["level"] - log(-log(uniform_draw(seed, count)))
        ratio = (
            (good - count) / (count + 1) * (draws - count) / (bad - draws + count + 1)
        )
        return make_state(
            acc["level"] + log(ratio),
            greatest(acc["best"], make_candidate(score, count)),
        )

    initial_state = make_state(lit(0.0), make_candidate(lit(float("-inf")), low))
    return aggregate(sequence(low, high), initial_state, update_state)["best"]["count"]


def multivariate_hypergeometric(sizes: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for `draws` items drawn from categories of the given `sizes`.

    The draws are split recursively between the left and right halves of the categories.
    """

    def sum_range(start: Column, length: Column) -> Column:
        range_sizes = array_compact(slice_array(sizes, start + 1, length))
        return aggregate(range_sizes, lit(0).cast("long"), lambda acc, size: acc + size)

    def split(count: Column, start: Column, half: Column) -> Column:
        params = array(
            sum_range(start, half),
            sum_range(start + half, half),
            xxhash64(seed, start, half),
        )
        left_draws = bind(
            params, lambda args: hypergeometric(args[0], args[1], count, args[2])
        )
        return bind(left_draws, lambda left: array(left, count - left))

    def split_level(counts: Column, half: Column) -> Column:
        return flatten(
            transform(counts, lambda count, i: split(count, 2 * i * half, half))
        )

    depth = F.length(F.bin(F.size(sizes) - 1))
    half_widths = transform(
        sequence(depth - 1, lit(0)), lambda level: F.pow(2, level).cast("int")
    )
    return F.slice(
        aggregate(half_widths, array(draws.cast("long")), split_level), 1, F.size(sizes)
    )


def allocate_shard_quotas(
    root: DataFrame, total: int, num_shards: int, seed: int
) -> DataFrame:
    """Split a single row's `quotas` array, which sums to `total`, over a binary tree of shards.

    Returns one row per `shard` with its `quotas` and `firsts`, the cumulative quotas of all
    preceding shards. Shard sizes differ by at most one item, and shard contents have the same
    distribution as after a full random shuffle.
    """

    def shard_offset(shard: Column) -> Column:
        return shard * (total // num_shards) + least(shard, lit(total % num_shards))

    low, high, quotas, offsets = map(col, _NODE_FIELDS)
    mid = shiftright(low + high, 1)

    def build_children(left: Column) -> Column:
        right = zip_with(quotas, left, lambda quota, left_quota: quota - left_quota)
        right_offsets = zip_with(
            offsets, left, lambda offset, left_quota: offset + left_quota
        )
        return array(
            _node_struct(low, mid, left, offsets),
            _node_struct(mid, high, right, right_offsets),
        )

    draws = shard_offset(mid) - shard_offset(low)
    node_seed = xxhash64(lit(seed), low, high)
    next_level = inline(
        bind(multivariate_hypergeometric(quotas, draws, node_seed), build_children)
    )
    bounds = (lit(bound).cast("long") for bound in (0, num_shards))
    zero_offsets = transform(quotas, lambda quota: quota * 0)
    nodes = root.select(inline(array(_node_struct(*bounds, quotas, zero_offsets))))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(next_level).filter(low < high)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(root.sparkSession.sparkContext.defaultParallelism)
    return nodes.select(low.alias("shard"), quotas, offsets)


def _node_struct(*values: Column) -> Column:
    return struct(*(value.alias(name) for value, name in zip(values, _NODE_FIELDS)))
