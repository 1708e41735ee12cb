"""Reference schedule calculations over the intervals between consecutive shift boundaries."""

from datetime import UTC, datetime, time, timedelta
from itertools import combinations, groupby, pairwise

from tests.brute_force.common import (
    HOUR,
    NOW,
    OSLO,
    group_rows,
    leads,
    nulls_first_key,
    to_local_time,
    works_alone,
)


class ShiftSchedule:
    def __init__(self, tables):
        self.by_person = group_rows(
            (
                shift
                for shift in tables["schedules"]
                if shift["is_deleted"] == 0
                and None
                not in (shift["external_id"], shift["start_time"], shift["end_time"])
            ),
            "external_id",
        )

    def at(self, external_id, timestamp):
        local_time = to_local_time(timestamp).replace(microsecond=0)
        active_shifts = [
            s
            for s in self.by_person[external_id]
            if s["start_time"] <= local_time <= s["end_time"]
        ]
        active_shifts.sort(
            key=lambda shift: (
                shift["start_time"],
                nulls_first_key(shift["vakt_location"]),
            )
        )
        return {
            "shift_count": len(active_shifts),
            "has_shift": int(bool(active_shifts)),
            "vakt_location": (
                active_shifts[0]["vakt_location"] if active_shifts else None
            ),
        }

    def named(self):
        return [
            shift
            for external_id, shifts in self.by_person.items()
            if external_id
            for shift in shifts
        ]


def _staffing_intervals(tables):
    valid_shifts = [
        s
        for s in ShiftSchedule(tables).named()
        if s["vakt_location"] and s["end_time"] > s["start_time"]
    ]
    for location, shifts in group_rows(valid_shifts, "vakt_location").items():
        boundaries = sorted(
            {shift[name] for shift in shifts for name in ("start_time", "end_time")}
        )
        yield location, [
            (
                start,
                end,
                {
                    s["external_id"]
                    for s in shifts
                    if s["start_time"] <= start < s["end_time"]
                },
            )
            for start, end in pairwise(boundaries)
        ]


def _merge_intervals(location, intervals, **values):
    return {
        "vakt_location": location,
        "from_time": intervals[0][0],
        "to_time": intervals[-1][1],
        **values,
    }


def shift_staffing_timeline(tables):
    return [
        _merge_intervals(location, list(run), on_shift=headcount)
        for location, intervals in _staffing_intervals(tables)
        for headcount, run in groupby(intervals, key=lambda interval: len(interval[2]))
    ]


def safety_leader_gaps(tables):
    leader_ids = {
        row["external_id"]
        for row in tables["drivers"]
        if leads(row["access_group_short"])
    }
    rows = []
    for location, intervals in _staffing_intervals(tables):
        for is_gap, run in groupby(
            intervals,
            key=lambda interval: bool(interval[2]) and not interval[2] & leader_ids,
        ):
            if is_gap:
                run = list(run)
                rows.append(
                    _merge_intervals(
                        location,
                        run,
                        people=len(set().union(*(interval[2] for interval in run))),
                    )
                )
    return rows


def overlapping_shifts(tables):
    rows = []
    for external_id, shifts in group_rows(
        ShiftSchedule(tables).named(), "external_id"
    ).items():
        distinct_shifts = {
            (s["start_time"], s["end_time"], nulls_first_key(s["vakt_location"]))
            for s in shifts
        }
        for a, b in combinations(sorted(distinct_shifts), 2):
            overlap = min(a[1], b[1]) - max(a[0], b[0])
            if overlap > timedelta(0):
                row = {"external_id": external_id, "same_location": a[2] == b[2]}
                row.update(a_start=a[0], a_end=a[1], a_location=a[2][1])
                row.update(b_start=b[0], b_end=b[1], b_location=b[2][1])
                rows.append({**row, "overlap_seconds": overlap // timedelta(seconds=1)})
    return rows


def _local_to_utc(local_time):
    return local_time.replace(tzinfo=OSLO).astimezone(UTC)


def on_call_hours(tables):
    rows = []
    for external_id, shifts in group_rows(
        ShiftSchedule(tables).named(), "external_id"
    ).items():
        intervals = [
            (_local_to_utc(shift["start_time"]), _local_to_utc(shift["end_time"]))
            for shift in shifts
        ]
        boundaries = {timestamp for interval in intervals for timestamp in interval}
        first_day = to_local_time(min(boundaries)).date()
        for offset in range((max(boundaries) - min(boundaries)).days + 3):
            boundaries.add(
                _local_to_utc(
                    datetime.combine(first_day + timedelta(days=offset), time())
                )
            )
        hours_by_day = {}
        for start, end in pairwise(sorted(boundaries)):
            if any(
                shift_start <= start < shift_end for shift_start, shift_end in intervals
            ):
                day = to_local_time(start).date()
                hours_by_day[day] = hours_by_day.get(day, 0) + (end - start) / HOUR
        rows += [
            {"external_id": external_id, "local_date": day, "hours": hours}
            for day, hours in hours_by_day.items()
        ]
    return rows


def competence_rollup(tables):
    schedule, entries = ShiftSchedule(tables), []
    for driver in tables["drivers"]:
        if driver["is_montor"] != 1:
            continue
        for course in set((driver["courses"] or "").split(", ")) - {""} or {None}:
            entry = {**driver, "course": course}
            entries.append({**entry, "level": "base"})
            entries.append({**entry, "level": "company", "base_location": None})
            entries.append(
                {**entry, "level": "all", "base_location": None, "company": None}
            )
    return [
        {
            **group[0],
            "technicians": len(group),
            "work_alone": sum(works_alone(row["access_group_short"]) for row in group),
            "on_shift": sum(
                schedule.at(row["external_id"], NOW)["has_shift"] for row in group
            ),
        }
        for group in group_rows(entries, "level company base_location course").values()
    ]
