"""Shared helpers for the brute-force reference implementations."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

NOW = datetime(2024, 10, 28, 12, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
OSLO = ZoneInfo("Europe/Oslo")
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)


def get(row, path):
    for field in path.split("."):
        row = row.get(field) if isinstance(row, dict) else None
    return row


def coalesce(value, fallback):
    return fallback if value is None else value


def select_columns(row, names, **extra_columns):
    return {**{name: row[name] for name in names.split()}, **extra_columns}


def group_rows(rows, names):
    names = names.split()
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in names)
        groups[key if len(names) > 1 else key[0]].append(row)
    return groups


def nulls_first_key(value):
    return (value is not None, value)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def to_local_time(timestamp):
    return timestamp.astimezone(OSLO).replace(tzinfo=None, fold=0)


def floor_time(timestamp, interval):
    return EPOCH + (timestamp - EPOCH) // interval * interval


def parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_number(text):
    is_decimal = text is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)", text, re.ASCII
    )
    return float(text) if is_decimal else None


def haversine(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    hav_dlon = math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    hav_dlat = math.sin(math.radians(b["latitude"] - a["latitude"]) / 2) ** 2
    hav_angle = hav_dlat + math.cos(lat_a) * math.cos(lat_b) * hav_dlon
    return 2 * 6371 * math.asin(math.sqrt(max(0, min(1, hav_angle))))


def is_visible(row):
    return 0 if row["longitude"] > 8 or row["latitude"] < 61 else 1


def leads(code):
    return "lfs" in (code or "").lower()


def works_alone(code):
    return leads(code) or "afa" in (code or "").lower()


def components(nodes, get_neighbours):
    unvisited, result = set(nodes), []
    while unvisited:
        component, frontier = [], [unvisited.pop()]
        while frontier:
            component.append(frontier.pop())
            neighbours = unvisited.intersection(get_neighbours(component[-1]))
            unvisited -= neighbours
            frontier.extend(neighbours)
        result.append(component)
    return result
