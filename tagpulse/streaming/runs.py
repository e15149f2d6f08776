"""Runs of activity given out once, when they end.

Each watched tag keeps what is still open, and a timer that goes off an idle
gap after its last mention. So neither the job nor a reader goes through the
history of a tag.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tagpulse.schemas import ENGAGEMENT_MEASURES
from tagpulse.session import ship_with_functions

ENDED_RUNS = "hashtag STRING, run_start TIMESTAMP, run_end TIMESTAMP, " + ", ".join(f"{m} BIGINT" for m in ENGAGEMENT_MEASURES)


def split_runs(pieces: list[list[int]], gap: int) -> list[list[int]]:
    """Join pieces (first instant, last instant, sums) that lie at most ``gap`` apart."""
    runs: list[list[int]] = []
    for first, last, *sums in sorted(pieces):
        if runs and first - runs[-1][1] <= gap:
            runs[-1] = [runs[-1][0], max(runs[-1][1], last), *[a + b for a, b in zip(runs[-1][2:], sums)]]
        else:
            runs.append([first, last, *sums])
    return runs


class RunEnds(StatefulProcessor):
    """Adds up the mentions of a tag until none can follow within the idle gap.

    ``recent`` holds partial sums by instant and micro-batch, so a micro-batch
    that is written again replaces its own. Once the watermark has passed an
    instant its sums can't change, and become part of ``settled``.
    """

    def __init__(self, gap_seconds: int) -> None:
        self.gap = gap_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "value string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        settled, recent = self._held()
        for part in rows:
            instants = part["log_time"].astype("datetime64[us]").astype("int64")
            for at, batch, *sums in zip(instants, part["batch_id"], *[part[m] for m in ENGAGEMENT_MEASURES]):
                recent[f"{at} {batch}"] = [int(x) for x in sums]
        yield from self._given(key[0], settled, recent, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._given(key[0], *self._held(), timerValues)

    def close(self) -> None:
        pass

    def _held(self) -> tuple[list[list[int]], dict[str, list[int]]]:
        return tuple(json.loads(self.open.get()[0])) if self.open.exists() else ([], {})

    def _given(self, tag: str, settled: list[list[int]], recent: dict[str, list[int]], timer_values) -> Iterator[pd.DataFrame]:
        """The runs that have ended; the rest is kept and gets a timer."""
        watermark = timer_values.getCurrentWatermarkInMs() * 1000
        instants: dict[int, list[int]] = {}
        for name, sums in recent.items():
            at = int(name.split()[0])
            instants[at] = [a + b for a, b in zip(instants.get(at, [0] * len(sums)), sums)]
        # an instant whose mentions were all taken back is no activity
        pieces = settled + [[at, at, *sums] for at, sums in instants.items() if sums[0]]
        runs = split_runs(pieces, self.gap)
        ended = [run for run in runs if run[1] + self.gap < watermark]
        final = [piece for piece in pieces if piece[1] < watermark and not any(run[0] <= piece[0] <= run[1] for run in ended)]
        recent = {name: sums for name, sums in recent.items() if int(name.split()[0]) >= watermark}
        if final or recent:
            self.open.update((json.dumps([split_runs(final, self.gap), recent]),))
        else:
            self.open.clear()
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(ended) < len(runs):
            self.handle.registerTimer((runs[len(ended)][1] + self.gap) // 1000 + 1)
        if ended:
            table = pd.DataFrame(ended, columns=["run_start", "run_end", *ENGAGEMENT_MEASURES])
            for name in ("run_start", "run_end"):
                table[name] = pd.to_datetime(table[name], unit="us")
            table.insert(0, "hashtag", tag)
            yield table


def ended_runs(sums: DataFrame, gap_seconds: int, lateness: str) -> DataFrame:
    """A stream of the runs that have ended in a stream of mention sums (``hashtag``, ``log_time``, ``batch_id``, measures).

    Sums may come up to ``lateness`` after newer ones; later ones are left out.
    """
    ship_with_functions()
    timed = sums.select("hashtag", "log_time", "batch_id", *ENGAGEMENT_MEASURES).withWatermark("log_time", lateness)
    return timed.groupBy("hashtag").transformWithStateInPandas(
        RunEnds(gap_seconds), outputStructType=ENDED_RUNS, outputMode="Append", timeMode="EventTime").select(
        *[F.col(c.split()[0]) for c in ENDED_RUNS.split(", ")])
