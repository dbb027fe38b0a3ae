"""Orders in which detection rules fire one after another on many assets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.session import materialize

HOUR = 3_600_000_000
#: Days of an asset that are searched together, plus as many as a sequence may reach beyond them.
STRETCH_DAYS = 7
#: An asset with more alerts in a stretch is searched by itself, so many of its alerts first.
BUSY_ALERTS = 2_000

Chain = tuple[int, ...]


def _tree(chains: dict[int, Chain]) -> dict:
    """Numbered sequences as nested steps; the key -1 holds a whole sequence's number."""
    root: dict = {}
    for number, chain in chains.items():
        step = root
        for rule in chain:
            step = step.setdefault(rule, {})
        step[-1] = number
    return root


def _by_rule(rules: np.ndarray, moments: np.ndarray) -> dict[int, np.ndarray]:
    """The moments of each rule in order."""
    order = np.lexsort((moments, rules))
    rules, moments = rules[order], moments[order]
    first = np.flatnonzero(np.r_[True, rules[1:] != rules[:-1]])
    return dict(zip(rules[first].tolist(), np.split(moments, first[1:])))


def shown_chains(times: dict[int, np.ndarray], steps: dict, within: int, ends: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of the sequences below ``steps`` that alerts at ``times`` (sorted, by rule) show, and when they end.

    ``ends`` are the moments at which the sequence so far can end. A rule
    continues it at each of its alerts that follows the latest earlier one of
    these soon enough.
    """
    for rule, further in steps.items():
        if rule == -1:
            yield further, ends
        elif rule in times:
            next_ends = times[rule]
            if ends is not None:
                before = np.searchsorted(ends, next_ends, "left") - 1
                next_ends = next_ends[(before >= 0) & (next_ends - ends[before] <= within)]
            if len(next_ends):
                yield from shown_chains(times, further, within, next_ends)


def _busy_shown(rules: np.ndarray, moments: np.ndarray, chains: list[Chain], within: int) -> list[int]:
    """Numbers of the ``chains`` that the alerts of one busy asset show.

    It shows most of them within its first alerts. So a few alerts are searched
    first, then ever more, each time only for what isn't found yet.
    """
    order = np.argsort(moments, kind="stable")
    rules, moments = rules[order], moments[order]
    found: list[int] = []
    missing, size = dict(enumerate(chains)), BUSY_ALERTS
    while missing:
        found += [number for number, _ in shown_chains(_by_rule(rules[:size], moments[:size]), _tree(missing), within)]
        if size >= len(rules):
            break
        known = set(found)
        missing, size = {number: chain for number, chain in missing.items() if number not in known}, 16 * size
    return found


def shown_by_group(rules: np.ndarray, moments: np.ndarray, lengths: np.ndarray, steps: dict, chains: list[Chain], within: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of several groups of alerts show which ``chains``: places of groups and, beside them, numbers of chains.

    ``lengths`` says how many alerts each group has, one at least. The groups
    are laid one after another on a single time line, too far apart for a
    sequence to go on from one to the next, and are searched together.
    """
    starts = np.cumsum(lengths) - lengths
    moments = moments - np.repeat(np.minimum.reduceat(moments, starts), lengths)
    apart = int(moments.max()) + within + 1
    group, busy = np.repeat(np.arange(len(lengths)), lengths), lengths > BUSY_ALERTS
    few = ~busy[group]
    groups, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if few.any():
        for number, ends in shown_chains(_by_rule(rules[few], (group * apart + moments)[few]), steps, within):
            own = ends // apart
            own = own[np.r_[True, own[1:] != own[:-1]]]
            groups.append(own)
            numbers.append(np.full(len(own), number))
    for place in np.flatnonzero(busy):
        part = slice(starts[place], starts[place] + lengths[place])
        found = _busy_shown(rules[part], moments[part], chains, within)
        groups.append(np.full(len(found), place))
        numbers.append(np.array(found, np.int64))
    return np.concatenate(groups), np.concatenate(numbers)


def _assets_showing(seen: DataFrame, chains: list[Chain], within: int) -> dict[int, int]:
    """How many assets show each of ``chains``, all of one length."""
    length = len(chains[0])
    stretch, reach = STRETCH_DAYS * 24 * HOUR, (length - 1) * within
    stretches = F.sequence(F.floor((F.col("moment") - reach) / stretch), F.floor(F.col("moment") / stretch))
    grouped = (
        seen.withColumn("stretch", F.explode(stretches))
        .groupBy("asset_id", "stretch")
        .agg(F.collect_list("rule").alias("rules"), F.collect_list("moment").alias("moments"))
        .filter(F.size(F.array_distinct("rules")) >= length)
        .select("asset_id", "rules", "moments")
    )
    searched = seen.sparkSession.sparkContext.broadcast((_tree(dict(enumerate(chains))), chains))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, every = searched.value
        for batch in batches:
            if not len(batch):
                continue
            rules, moments = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            groups, numbers = shown_by_group(rules, moments, lengths, steps, every, within)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(groups)), pa.array(numbers, pa.int32())], ["asset_id", "chain"])

    shown = grouped.mapInArrow(search, "asset_id string, chain int").distinct()
    return {r.chain: r["count"] for r in shown.groupBy("chain").count().collect()}


def frequent_rule_sequences(valid: DataFrame, least_assets: int = 5, least_share: float = 0.002, within_hours: int = 24) -> DataFrame:
    """Sequences of two or more different rules that many assets show, with how often the last step follows.

    An asset shows a sequence if it has an alert of each rule in this order,
    each later than the one before by at most ``within_hours``. Sequences of
    any length count that ``least_assets`` assets and ``least_share`` of all
    assets show.

    They are grown by one rule at a time: a longer sequence can only be
    frequent if both its beginning and its end are. Each length takes one pass
    over the alerts, cut by asset and week, so no task holds an asset's whole
    history. The driver keeps the frequent sequences only, whose number is
    held down by ``least_share`` however many assets there are.
    """
    spark = valid.sparkSession
    moment = F.expr("(alert_timestamp - TIMESTAMP_NTZ'1970-01-01 00:00:00') DIV INTERVAL '0.000001' SECOND")
    seen = valid.filter(F.col("asset_id").isNotNull() & F.col("alert_type").isNotNull()).select("asset_id", "alert_type", moment.alias("moment"))
    seen = materialize(seen.distinct())
    least = max(least_assets, least_share * seen.select("asset_id").distinct().count() * (1 - 1e-12))
    by_rule = seen.groupBy("alert_type").agg(F.count_distinct("asset_id").alias("assets")).filter(F.col("assets") >= least)
    rules = {n: (r.alert_type, r.assets) for n, r in enumerate(by_rule.orderBy("alert_type").collect())}
    numbers = spark.createDataFrame([(name, n) for n, (name, _) in rules.items()], "alert_type string, rule int")
    seen = materialize(seen.join(numbers, "alert_type").select("asset_id", "rule", "moment"))
    shown: dict[Chain, int] = {(n,): assets for n, (_, assets) in rules.items()}
    longest, found = list(shown), []
    while longest:
        known = set(longest)
        chains = [(*chain, n) for chain in longest for n in rules if n not in chain and (*chain[1:], n) in known]
        counts = _assets_showing(seen, chains, within_hours * HOUR) if chains else {}
        longest = [chain for number, chain in enumerate(chains) if counts.get(number, 0) >= least]
        shown |= {chain: counts[number] for number, chain in enumerate(chains) if number in counts}
        found += [([rules[n][0] for n in chain], shown[chain], shown[chain] / shown[chain[:-1]]) for chain in longest]
    return spark.createDataFrame(found, "rules array<string>, asset_count bigint, follow_up_share double")
