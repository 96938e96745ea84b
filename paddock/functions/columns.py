"""Column expressions shared by the cleaning jobs and the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RACE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Score of a top-ten finish: 11 - position, independent of each era's points table.
SCORE_CUTOFF = 10


def flatten_name(struct_col: str = "name") -> Column:
    """Forename, one space, surname, exactly as delivered; NULL if either part is NULL."""
    return F.concat(F.col(f"{struct_col}.forename"), F.lit(" "), F.col(f"{struct_col}.surname"))


def combine_date_time(date_col: str = "date", time_col: str = "time") -> Column:
    """Race date plus clock text read as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    The text carries an explicit UTC marker, so the result does not depend on
    the session time zone. Any time not in that form (``\\N``, empty, ``14:10``)
    yields NULL rather than failing the load, which ANSI mode would do with
    ``to_timestamp``.
    """
    text = F.concat(F.date_format(F.col(date_col), "yyyy-MM-dd"), F.lit(" "), F.col(time_col), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(RACE_TIME_FORMAT + "X"))


def load_time(clock: _dt.datetime | str | None = None) -> Column:
    """The load's timestamp: an injected clock for reproducible runs, else the query start."""
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def position_score(position_col: str = "position", cutoff: int = SCORE_CUTOFF) -> Column:
    """Era-independent score of a finish: ``cutoff + 1 - position``."""
    return (F.lit(cutoff + 1) - F.col(position_col)).cast("int")


def is_win(position_col: str = "position") -> Column:
    """True for a win, NULL otherwise, so ``count`` of it counts wins."""
    return F.when(F.col(position_col) == 1, F.lit(True))


def stamp_lineage(df, data_source: str, file_date: str | None,
                  clock: _dt.datetime | str | None = None):
    """Add ``data_source``, ``file_date`` (unless already a column) and ``ingestion_date``."""
    cols = {"data_source": F.lit(data_source).cast("string")}
    if file_date is not None:
        cols["file_date"] = F.lit(file_date).cast("string")
    elif "file_date" not in df.columns:
        raise ValueError("file_date must be given when the rows do not carry it")
    cols["ingestion_date"] = load_time(clock)
    return df.withColumns(cols)
