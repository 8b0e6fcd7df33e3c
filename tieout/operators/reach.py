"""Maximum one-to-one matching of seekers (intervals) to offers (points) within their range.

Ranges must be monotonic: a range that starts later may not end earlier. Greedily matching each
seeker, in order, to the first unmatched offer in range then gives a maximum matching. That would
normally be a loop over a queue; here it is three window passes that build no candidate pairs.

Sweep over the range-start, offer and range-end events in order. An offer's level is "ranges
started so far minus earlier offers" and a range end's level is "ranges ended so far minus offers
so far". Within a level, an offer and a range end cancel each other's effect on the queue, so:

* an offer is matched if and only if the level's previous event is also an offer;
* a seeker is matched if and only if the level's event before its range end is also a range end;
* levels above 0 start as if preceded by an offer, all others as if preceded by a range end.

The queue is FIFO, so the i-th matched seeker pairs with the i-th matched offer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.hot_groups import HotGroups
from tieout.operators.pairing import pair_with_hot_groups
from tieout.operators.sizes import materialize_if_needed
from tieout.operators.windows import (
    window_with_hot_groups,
    position,
    preceding,
    running,
)

# Sort order for events at the same point: range starts, then offers, then range ends.
_OPENING, _OFFER, _CLOSING = range(3)


def pair_within_range(
    df: DataFrame,
    keys: Sequence[str],
    *,
    is_seeker: Column,
    low: Column,
    high: Column,
    point: Column,
    tiebreak: str,
    take: Sequence[str],
) -> DataFrame:
    """Return the matched seekers, with their offers' `take` columns added as `partner_<name>`.

    A seeker can match offers with the same `keys` whose `point` is between its `low` and `high`,
    inclusive. None of these may be null. `tiebreak` orders rows at the same position.

    Every pass stays within a group, so they all share a single shuffle unless a group is hot.
    """

    def make_event(kind: int, at: Column) -> Column:
        return F.struct(at.alias("_at"), F.lit(kind).alias("_kind"))

    def event_indicator(kind: int) -> Column:
        return (F.col("_kind") == kind).cast("int")

    row_events = F.when(
        is_seeker, F.array(make_event(_OPENING, low), make_event(_CLOSING, high))
    ).otherwise(F.array(make_event(_OFFER, point)))
    events = df.select("*", F.inline(row_events))
    event_order = ["_at", "_kind", tiebreak]
    hot = HotGroups.find(events, keys, event_order)
    with_counts = window_with_hot_groups(
        events if hot else events.repartition(*keys),
        hot,
        keys,
        event_order,
        _step=position(),
        _opened=running(F.sum, event_indicator(_OPENING)),
        _offered=running(F.sum, event_indicator(_OFFER)),
        _closed=running(F.sum, event_indicator(_CLOSING)),
    )
    level = F.when(is_seeker, F.col("_closed")).otherwise(F.col("_opened") + 1) - F.col(
        "_offered"
    )
    with_levels = with_counts.filter(F.col("_kind") != _OPENING).select(
        *events.columns, "_step", level.alias("_level")
    )

    level_keys, hot_levels = [*keys, "_level"], None
    if hot:
        with_levels = materialize_if_needed(with_levels)
        hot_levels = HotGroups.find(with_levels, level_keys, ["_step"])
    with_previous = window_with_hot_groups(
        with_levels,
        hot_levels,
        level_keys,
        ["_step"],
        _last_offer=preceding(F.max, F.when(~is_seeker, F.col("_step"))),
        _last_closing=preceding(F.max, F.when(is_seeker, F.col("_step"))),
    )
    default_last_offer = F.when(F.col("_level") > 0, 0).otherwise(-1)
    follows_offer = F.coalesce("_last_offer", default_last_offer) >= F.coalesce(
        "_last_closing", F.lit(0)
    )
    matched = with_previous.filter(follows_offer != is_seeker).select(events.columns)

    matched = materialize_if_needed(matched) if hot else matched
    paired = pair_with_hot_groups(matched, hot, keys, event_order, is_seeker, take)
    return paired.filter(is_seeker).drop("_at", "_kind")
