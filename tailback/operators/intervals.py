"""Merge time intervals into sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.times import micros, micros_between
from tailback.operators.ordered import SlicedWindow, last_non_null, preceding_max


def with_session_start(
    intervals: DataFrame, window: SlicedWindow, end_col: str, max_gap: timedelta
) -> DataFrame:
    """Sessionize each key's intervals, adding the session start time as ``spell_start``.

    The window's first order column must be the interval start. An interval begins a new session
    if it starts more than ``max_gap`` after all earlier intervals have ended.
    """
    start_col = window.order[0]
    with_max_end = window.apply(intervals, _reached=preceding_max(end_col))
    continues_session = micros_between("_reached", start_col) <= micros(max_gap)
    session_start = F.when(continues_session, None).otherwise(F.col(start_col))
    return window.apply(with_max_end, spell_start=last_non_null(session_start)).drop(
        "_reached"
    )
