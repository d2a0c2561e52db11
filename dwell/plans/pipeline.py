"""The job's stages chained lazily: lines → messages → sessions → visits → summaries.

A :class:`VisitPipeline` holds one logical plan per stage and builds each
only when asked; nothing is executed or collected here.  Every stage is a
plain ``DataFrame``, so a user can swap one with ``DataFrame.transform`` or
start from any stage (typed messages, for instance).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.operators import decode as dec
from dwell.operators import sessions as ses
from dwell.operators import summaries as summ


class VisitPipeline:
    """Stages of the summary job over one input.

    ``lines`` holds raw log lines (``value`` plus an arrival column) or is
    None when ``messages`` are given directly; ``arrival`` names the column
    that orders arrivals for tie-breaks.
    """

    def __init__(
        self,
        lines: DataFrame | None = None,
        messages: DataFrame | None = None,
        arrival: str = "line_id",
        gap_minutes: int = ses.GAP_MINUTES,
    ):
        if lines is None and messages is None:
            raise ValueError("give lines or messages")
        self.lines = lines
        self._messages = messages
        self.arrival = arrival
        self.gap_minutes = gap_minutes

    @cached_property
    def decoded(self) -> DataFrame:
        """Every line with its decoded message and reject ``reason``."""
        return dec.decode_lines(self.lines)

    @cached_property
    def messages(self) -> DataFrame:
        if self._messages is not None:
            return self._messages
        keep = [c for c in self.lines.columns if c != "value"]
        return self.decoded.where(F.col("reason").isNull()).select(*keep, *dec.MESSAGE_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        keep = [c for c in self.lines.columns if c != "value"]
        return self.decoded.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")

    @cached_property
    def sessions(self) -> DataFrame:
        return ses.build_sessions(self.messages, self.arrival, self.gap_minutes)

    @cached_property
    def states(self) -> DataFrame:
        return ses.visit_states(self.sessions)

    @cached_property
    def totals(self) -> DataFrame:
        return summ.hourly_totals(self.states)

    @cached_property
    def summaries(self) -> DataFrame:
        return summ.document_summaries(self.states)


def summarize(lines: DataFrame, arrival: str = "line_id") -> DataFrame:
    """Raw log lines straight to hourly article summaries."""
    return VisitPipeline(lines, arrival=arrival).summaries
