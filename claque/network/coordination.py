"""Detect coordinated accounts by reply co-occurrence and thread similarity.

A self-join within a large thread would be quadratic. Both searches are exact and rely on a pair
having to share two threads. Each account uses the cheaper of two join strategies. Accounts in
low-traffic threads are joined directly to their neighbours. Accounts in high-traffic threads are
*keyed*: they are indexed by each pair of their threads and joined only to other keyed accounts
that share both.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claque.functions.numbers import floor_div
from claque.functions.times import SECOND, to_epoch_micros, time_bucket
from claque.operators import graph
from claque.operators.columns import alias_columns, union_all, suffix_columns
from claque.operators.posts import REPLY_TARGET, filter_not_null
from claque.operators.skew import skewed_block_join, join_lookup
from claque.plans.workspace import keeps_only_its_result, save

_PAIR_COLUMNS = ("username_a", "username_b")
# A grid cell pairs a time slot in one thread with a time slot in another.
_CELL_COLUMNS = ["thread_1", "slot_1", "thread_2", "slot_2"]
_JOIN_KEYS = {"thread", "slot", *_CELL_COLUMNS}
_NEIGHBOURHOOD_CELLS = 9
_FORWARD_CELL_OFFSETS = [[0, 1], [1, -1], [1, 0], [1, 1]]
_THREADS_PER_SHARD = 100_000
_MAX_DEDUP_SET_SIZE = 256
_TIERS_PER_SIZE = 256


@keeps_only_its_result
def co_repliers(
    tweets: DataFrame, seconds: int = 60, least_threads: int = 2
) -> DataFrame:
    """Find pairs that replied within ``seconds`` of each other in at least ``least_threads`` threads."""
    if least_threads < 2:
        raise ValueError(
            "Meeting once is no coordination; least_threads must be at least 2"
        )
    events = _reply_events(tweets, seconds)
    partial_counts = [
        _direct_cooccurrences(events, seconds),
        _keyed_cooccurrences(_build_grid_cells(events), seconds),
    ]
    return _totals(union_all(partial_counts)).filter(
        F.col("shared_threads") >= least_threads
    )


@keeps_only_its_result
def rings(tweets: DataFrame, seconds: int = 60, least_threads: int = 2) -> DataFrame:
    """Find rings: connected components of the co-reply graph, labelled by their minimum username.

    All pairs are enumerated only when ``least_threads`` is greater than two.
    """
    if least_threads == 2:
        edges = ring_links(tweets, seconds)
    else:
        edges = (
            co_repliers(tweets, seconds, least_threads)
            .select(*_PAIR_COLUMNS)
            .toDF("source", "target")
        )
    members = save(graph.connected_components(edges)).rows
    components = members.groupBy("component").agg(
        *alias_columns(ring=F.min("node"), ring_size=F.count("*"))
    )
    labelled_members = join_lookup(members, components, "component")
    return labelled_members.select(F.col("node").alias("username"), "ring", "ring_size")


@keeps_only_its_result
def ring_links(tweets: DataFrame, seconds: int) -> DataFrame:
    """Build enough edges to connect all pairs that co-occur in two threads.

    All members of a cell co-occur in both threads, so each is linked to the cell's minimum
    username, its *hub*. This avoids enumerating every pair in high-traffic threads.
    """
    events = _reply_events(tweets, seconds)
    direct_pairs = (
        _totals(_direct_cooccurrences(events, seconds))
        .filter("shared_threads > 1")
        .select(*_PAIR_COLUMNS)
    )
    cells = _build_grid_cells(events)
    hubs = cells.groupBy(*_CELL_COLUMNS).agg(F.min("username").alias("hub"))
    members = save(join_lookup(cells, hubs, _CELL_COLUMNS)).rows
    edges = direct_pairs.union(members.select("hub", "username")).union(
        _find_adjacent_hubs(members, seconds)
    )
    return graph.to_undirected(
        edges.toDF("source", "target").filter("source != target")
    )


@keeps_only_its_result
def similar_accounts(
    tweets: DataFrame, least_similarity: float = 0.5, least_threads: int = 3
) -> DataFrame:
    """Find all account pairs whose sets of replied-to threads meet a Jaccard similarity threshold.

    Accounts with the same threads are deduplicated to one representative (``model``) for the search.
    """
    threshold = Fraction(str(least_similarity))
    members = rank_threads(tweets, least_threads)
    account_mapping = save(_with_representatives(members)).rows
    representatives = account_mapping.filter("username = model").select("username")
    members = save(join_lookup(members, representatives, "username", "left_semi")).rows
    overlap = F.col("shared_threads")
    sizes = (F.col("size_a"), F.col("size_b"))
    self_pairs = account_mapping.filter("username != model").select(
        *alias_columns(username_a=F.col("model"), username_b=F.col("model")),
        *alias_columns(
            size_a=F.col("size"), size_b=F.col("size"), shared_threads=overlap
        ),
    )
    cross_pairs = _count_shared_threads(
        find_candidate_pairs(members, threshold), members
    )
    overlap_counts = cross_pairs.unionByName(self_pairs.distinct())
    similar_pairs = save(
        overlap_counts.filter(_meets_jaccard_threshold(threshold, overlap, *sizes))
    ).rows
    pairs = similar_pairs.withColumnsRenamed(
        {"username_a": "model_a", "username_b": "model_b"}
    )
    accounts = account_mapping.select("model", "username")
    pairs = pairs.join(_with_side_suffix(accounts, "a"), "model_a")
    return (
        skewed_block_join(
            pairs, _with_side_suffix(accounts, "b"), ["model_b"], "username_a"
        )
        .filter("model_a != model_b OR username_a < username_b")
        .select(
            *_canonical_pair_columns(),
            overlap,
            (overlap / (sum(sizes) - overlap)).alias("similarity"),
        )
    )


def rank_threads(tweets: DataFrame, least_threads: int) -> DataFrame:
    """Rank the threads each ``username`` shares with others into tiers of increasing frequency.

    ``size`` is the account's total thread count, ``left`` is its thread count in this tier or
    higher, and ``crowd`` is the number of accounts in the thread.
    """
    members = _thread_members(tweets)
    account_window = Window.partitionBy("username")
    tiers = (
        members.groupBy("username", "tier")
        .count()
        .select(
            "username",
            "tier",
            F.sum("count").over(account_window).alias("size"),
            F.sum("count").over(account_window.orderBy(F.desc("tier"))).alias("left"),
        )
        .filter((F.col("size") >= least_threads) & (F.col("tier") > 0))
    )
    return save(join_lookup(members, tiers, ["username", "tier"]).drop("tier")).rows


def find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Prefix-filter the output of ``rank_threads`` for pairs that could meet ``threshold``.

    A pair's overlap is bounded by ``left`` at its first shared thread and by ``left + 1`` at its
    second. Side a is the smaller set, so its best possible match is a set of the same size.
    """
    size = F.col("size")
    remaining = F.col("left")
    sizes = (F.col("size_a"), F.col("size_b"))

    def join_candidates(df_a: DataFrame, df_b: DataFrame, *join_keys: str) -> DataFrame:
        side_a = _with_side_suffix(
            df_a.filter(_meets_jaccard_threshold(threshold, remaining, size, size)), "a"
        )
        side_b = _with_side_suffix(
            df_b.filter(
                _meets_jaccard_threshold(threshold, remaining, size, remaining)
            ),
            "b",
        )
        return (
            skewed_block_join(side_a, side_b, list(join_keys), "username_a")
            .filter(
                _precedes("size")
                & _meets_jaccard_threshold(
                    threshold, F.least("left_a", "left_b"), *sizes
                )
            )
            .select(*_PAIR_COLUMNS, *sizes)
        )

    prefixes = members.filter(
        _meets_jaccard_threshold(threshold, remaining + 1, size, remaining + 1)
    )
    needs_two_threads = ~_meets_jaccard_threshold(
        threshold, F.lit(1), F.max(size), F.lit(1)
    )
    is_keyed = needs_two_threads & (F.sum("crowd") > F.pow(F.count("*"), 2))
    strategies = prefixes.groupBy("username").agg(is_keyed.alias("is_keyed"))
    prefixes = save(join_lookup(prefixes, strategies, "username")).rows
    direct = prefixes.filter("NOT is_keyed")
    keyed = prefixes.filter("is_keyed")
    thread_pairs = _cross_thread_pairs(
        keyed.select("username", "size", "thread", "left"), "username", "size"
    )
    bounds = ("left_1", "left_2")
    thread_pairs = save(
        thread_pairs.withColumn(
            "left", F.least(F.greatest(*bounds), F.least(*bounds) + 1)
        )
    ).rows
    candidates = [
        join_candidates(direct, prefixes, "thread"),
        join_candidates(keyed, direct, "thread"),
    ]
    return union_all(
        [
            *candidates,
            join_candidates(thread_pairs, thread_pairs, "thread_1", "thread_2"),
        ]
    ).distinct()


def _thread_replies(tweets: DataFrame) -> DataFrame:
    replies = filter_not_null(tweets, "username", "conversation_id_str", REPLY_TARGET)
    return replies.withColumnRenamed("conversation_id_str", "thread")


def _reply_events(tweets: DataFrame, seconds: int) -> DataFrame:
    """Return one row per thread, account and second, for accounts with nearby replies in multiple threads."""
    created_micros = to_epoch_micros("created_at")
    events = save(
        filter_not_null(_thread_replies(tweets), "created_at")
        .groupBy(
            "thread", "username", time_bucket("created_at", SECOND).alias("second")
        )
        .agg(*alias_columns(first=F.min(created_micros), last=F.max(created_micros)))
        .withColumn("slot", floor_div(F.col("second"), seconds))
        .drop("second")
    ).rows
    neighbourhood_counts = (
        _explode_adjacent_slots(events.select("thread", "slot"), "slot")
        .groupBy("thread", "slot")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    candidate_events = save(
        join_lookup(events, neighbourhood_counts, ["thread", "slot"])
    ).rows
    direct_cost = F.sum("crowd") - F.max("crowd")
    accounts = (
        candidate_events.groupBy("username", "thread")
        .agg(*alias_columns(moments=F.count("*"), crowd=F.sum("crowd")))
        .groupBy("username")
        .agg(
            F.max_by("thread", F.struct("crowd", "thread")).alias("busiest"),
            (direct_cost > _NEIGHBOURHOOD_CELLS * F.pow(F.sum("moments"), 2)).alias(
                "is_keyed"
            ),
            *alias_columns(moments=F.sum("moments"), has_several=F.count("*") > 1),
        )
        .filter("has_several")
    )
    return save(
        join_lookup(candidate_events, accounts, "username").drop("crowd", "has_several")
    ).rows


def _direct_cooccurrences(events: DataFrame, seconds: int) -> DataFrame:
    """Return partial co-occurrence counts for pairs with a non-keyed account, which is side a.

    If a pair co-occurs in two threads, at least one is not that account's busiest. Candidates are
    therefore generated from its other threads, and only those are looked up in the busiest.
    """
    non_busiest = _explode_adjacent_slots(
        _with_side_suffix(events.filter("NOT is_keyed AND thread != busiest"), "a"),
        "slot",
    )
    candidates = skewed_block_join(
        non_busiest, _with_side_suffix(events, "b"), ["thread", "slot"], "username_a"
    )
    candidates = candidates.filter(F.col("is_keyed_b") | _precedes("moments"))
    non_busiest_matches = save(
        _count_cooccurrences(
            candidates.withColumn("gap", _min_time_gap()), seconds, "busiest_a"
        )
    ).rows
    probes = non_busiest_matches.select(
        *_PAIR_COLUMNS, F.col("busiest_a").alias("thread")
    )
    probes = _explode_adjacent_slots(
        probes.join(_with_side_suffix(events, "a"), ["username_a", "thread"]), "slot"
    )
    busiest_matches = probes.join(
        _with_side_suffix(events, "b"), ["thread", "slot", "username_b"]
    )
    busiest_matches = _count_cooccurrences(
        busiest_matches.withColumn("gap", _min_time_gap()), seconds
    )
    return non_busiest_matches.drop("busiest_a").unionByName(busiest_matches)


def _build_grid_cells(events: DataFrame) -> DataFrame:
    keyed = events.filter("is_keyed").select(
        "username", "thread", "slot", "first", "last"
    )
    return save(_cross_thread_pairs(keyed, "username")).rows


def _keyed_cooccurrences(cells: DataFrame, seconds: int) -> DataFrame:
    """Return counts for pairs of keyed accounts that co-occur in at least two threads."""
    neighbour_cells = _explode_adjacent_slots(
        _explode_adjacent_slots(_with_side_suffix(cells, "a"), "slot_1"), "slot_2"
    )
    candidates = skewed_block_join(
        neighbour_cells, _with_side_suffix(cells, "b"), _CELL_COLUMNS, "username_a"
    )
    candidates = candidates.filter(
        F.greatest(_min_time_gap("_1"), _min_time_gap("_2")) <= seconds * SECOND
    )
    thread_gaps = (
        F.struct(*alias_columns(thread=F.col(f"thread{n}"), gap=_min_time_gap(n)))
        for n in ("_1", "_2")
    )
    cooccurrences = candidates.filter("username_a < username_b").select(
        *_PAIR_COLUMNS, F.inline(F.array(*thread_gaps))
    )
    return _count_cooccurrences(cooccurrences, seconds)


def _find_adjacent_hubs(members: DataFrame, seconds: int) -> DataFrame:
    """Find the hubs of adjacent cells linked by two members that co-occur in both threads.

    Timestamps are signed by the offset between the cells, so a member of the first cell matches
    every point up to its own timestamps plus ``seconds`` (its ``reach``). A sweep line along the
    first time axis tracks the running maximum of this upper bound on the second.
    """
    with_offsets = members.withColumn("step", F.explode(F.lit(_FORWARD_CELL_OFFSETS)))
    sides = with_offsets.withColumn("reaches", F.explode(F.lit([True, False])))
    is_source = F.col("reaches")
    for n in (1, 2):
        offset = F.col("step")[n - 1]
        first = F.col(f"first_{n}")
        last = F.col(f"last_{n}")
        upper_bound = F.greatest(offset * first, offset * last) + seconds * SECOND
        sides = sides.withColumns(
            {
                f"slot_{n}": F.col(f"slot_{n}")
                + F.when(is_source, offset).otherwise(0),
                f"time_{n}": F.when(is_source, upper_bound).otherwise(
                    F.least(offset * first, offset * last)
                ),
            }
        )
    points = sides.groupBy(*_CELL_COLUMNS, "step", "time_1").agg(
        F.max(F.when(is_source, F.struct("time_2", "hub"))).alias("reach"),
        F.min(F.when(~is_source, F.struct("time_2", "hub"))).alias("nearest"),
    )
    sweep_window = Window.partitionBy(*_CELL_COLUMNS, "step").orderBy(F.desc("time_1"))
    with_running_max = points.withColumn("reach", F.max("reach").over(sweep_window))
    return with_running_max.filter("nearest.time_2 <= reach.time_2").select(
        "reach.hub", "nearest.hub"
    )


def _cross_thread_pairs(df: DataFrame, *account_keys: str) -> DataFrame:
    """Self-join to pair each account's rows from different threads."""
    non_key_columns = set(df.columns) - set(account_keys)
    left, right = (
        suffix_columns(df, non_key_columns, suffix) for suffix in ("_1", "_2")
    )
    return left.join(right, list(account_keys)).filter("thread_1 < thread_2")


def _explode_adjacent_slots(df: DataFrame, slot: str) -> DataFrame:
    return df.withColumn(slot, F.explode(F.sequence(F.col(slot) - 1, F.col(slot) + 1)))


def _min_time_gap(suffix: str = "") -> Column:
    """Return the minimum gap in microseconds between the events on sides a and b."""
    gaps = (
        F.col(f"first{suffix}_{a}") - F.col(f"last{suffix}_{b}")
        for a, b in ("ab", "ba")
    )
    return F.greatest(*gaps, F.lit(0))


def _count_cooccurrences(
    candidates: DataFrame, seconds: int, *extra_keys: str
) -> DataFrame:
    grouped = candidates.filter(F.col("gap") <= seconds * SECOND).groupBy(
        *_PAIR_COLUMNS, *extra_keys
    )
    return grouped.agg(
        *alias_columns(threads=F.count_distinct("thread"), gap=F.min("gap"))
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_canonical_pair_columns()).agg(
        F.sum("threads").alias("shared_threads"),
        floor_div(F.min("gap"), SECOND).alias("closest_seconds"),
    )


def _thread_members(tweets: DataFrame) -> DataFrame:
    """Return each account's threads with a frequency ``tier``, which is 0 for single-account threads."""
    members = save(_thread_replies(tweets).select("username", "thread").distinct()).rows
    thread_sizes = (
        members.groupBy("thread").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    tiebreaker = F.pmod(F.hash("thread"), _TIERS_PER_SIZE)
    tier = F.floor(2 * F.log2("crowd")) * _TIERS_PER_SIZE + tiebreaker
    return join_lookup(members, thread_sizes, "thread", "left").withColumn(
        "tier", F.zeroifnull(tier)
    )


def _with_representatives(members: DataFrame) -> DataFrame:
    """Map each account to ``model``, the minimum username with the same size and shared thread set."""
    is_small = F.col("size") <= _MAX_DEDUP_SET_SIZE
    threads = F.sort_array(F.collect_list(F.when(is_small, F.col("thread"))))
    dedup_key = F.to_json(
        F.struct("size", threads, F.when(~is_small, F.col("username")))
    )
    thread_sets = members.groupBy("username", "size").agg(
        *alias_columns(set=dedup_key, shared_threads=F.count("*"))
    )
    thread_sets = save(thread_sets).rows
    representatives = thread_sets.groupBy("set").agg(F.min("username").alias("model"))
    return join_lookup(thread_sets, representatives, "set").drop("set")


def _count_shared_threads(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count overlap by semi-joining the smaller thread set to the larger, sharding very large accounts."""
    num_shards = F.ceil(F.col("size_a") / _THREADS_PER_SHARD)
    threads_a = _with_side_suffix(members, "a").select(
        "username_a", "thread", F.pmod(F.xxhash64("thread"), num_shards).alias("shard")
    )
    return (
        pairs.withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .join(threads_a, ["username_a", "shard"])
        .join(
            _with_side_suffix(members, "b").select("username_b", "thread"),
            ["username_b", "thread"],
            "semi",
        )
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared_threads"))
    )


def _meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size_a: Column, size_b: Column
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _with_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return suffix_columns(df, set(df.columns) - _JOIN_KEYS, f"_{side}")


def _precedes(metric: str) -> Column:
    """Return whether side a sorts before side b by ``metric``, then by username."""
    a, b = F.col(f"{metric}_a"), F.col(f"{metric}_b")
    return (a < b) | ((a == b) & (F.col("username_a") < F.col("username_b")))


def _canonical_pair_columns() -> list[Column]:
    return alias_columns(
        username_a=F.least(*_PAIR_COLUMNS), username_b=F.greatest(*_PAIR_COLUMNS)
    )
