"""Helpers that build small sources for tests."""

from __future__ import annotations

from datetime import datetime

from starmart.schemas import SOURCES
from starmart.sources.raw import Sources


def make_sources(spark, rows: dict[str, list[dict]]) -> Sources:
    """Sources built from rows per short source name; missing columns are NULL."""
    frames = {}
    for name, (_, schema) in SOURCES.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Sources(frames, {name: True for name in SOURCES})


def ts(text: str) -> datetime:
    """A timestamp from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM'."""
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt)
