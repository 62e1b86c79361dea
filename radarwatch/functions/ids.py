"""Identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_MARKER = "oid_"


def clean_id(refobs_id: Column) -> Column:
    """Bare observation id: every occurrence of `oid_` removed (case-sensitive, anywhere)."""
    return F.replace(refobs_id, F.lit(ID_MARKER), F.lit(""))


def obs_key(observation_id: Column, frame: Column, track: Column) -> Column:
    """`<observation_id>_<frame>_<track>` with a NULL part written as empty text."""
    return F.concat(
        observation_id,
        F.lit("_"),
        F.coalesce(frame.cast("string"), F.lit("")),
        F.lit("_"),
        F.coalesce(track.cast("string"), F.lit("")),
    )
