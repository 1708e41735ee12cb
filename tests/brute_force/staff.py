"""Reference implementation of employee matching and enrichment, using a full driver scan per employee."""

import re
from datetime import date

from tests.brute_force.common import (
    NOW,
    components,
    get,
    group_rows,
    leads,
    select_columns,
    works_alone,
)

COURSE_CATALOGUE = {
    "C41": "Truck",
    "C07": "Drone",
    "C88": "Crane",
    "C23": "Chainsaw",
    "C15": "Lift",
    "C62": "Substation",
}


def _phone_key(phone):
    return "".join(character for character in phone or "" if character.isdecimal())[-8:]


def _email_key(email):
    return email.strip().lower().partition("@")[0] + "@" if email else ""


def _email_name(email):
    return (email or "").partition("@")[0].strip().lower()


def _parse_birth_date(text):
    parts = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
    try:
        return parts and date(*map(int, parts.groups()))
    except ValueError:
        return None


def _technician_flag(title):
    keywords = set(re.findall("(?=(montør|lærling|tele))", (title or "").lower()))
    return int(bool(keywords) and "tele" not in keywords)


def normalize_employee_records(tables):
    return [
        select_columns(
            row,
            "seq employee_id",
            phone_key=_phone_key(row["mobile_phone"]),
            display_phone=(row["mobile_phone"] or "")[-8:],
            email_key=_email_key(row["email"]),
            date_of_birth=_parse_birth_date(row["birth_date"]),
            is_montor=_technician_flag(row["title"]),
        )
        for row in tables["employees"]
    ]


def _match(employee, drivers, rank):
    match_keys = [
        ("phone", employee["mobile_phone"], _phone_key(employee["mobile_phone"])),
        ("email", employee["email"], _email_key(employee["email"])),
        ("number", employee["employee_number"], employee["employee_number"]),
    ]
    rule, key = next(
        ((rule, key) for rule, raw_value, key in match_keys if raw_value), (None, None)
    )
    predicates = {
        "phone": lambda driver: (driver["phone_number"] or "").endswith(key),
        "email": lambda driver: (driver["email"] or "").lower().startswith(key),
        "number": lambda driver: driver["external_id"] == key,
    }
    candidates = (
        [] if key in (None, "", "@") else list(filter(predicates[rule], drivers))
    )
    driver = min(candidates, key=rank, default=None)
    is_external = (
        "CONTRACTOR AS" == employee["hired_company_name"]
        or "Partner AS" == employee["company_name"]
    )
    is_internal = employee["company_name"] == "OWN AS"
    if not (
        is_internal and employee["email"] or is_external and employee["mobile_phone"]
    ):
        outcome = "ineligible"
    elif driver is None:
        outcome = "unmatched"
    else:
        outcome = "locked" if driver["prevent_update"] == 1 else "matched"
    return {
        **employee,
        "rule": rule,
        "match_key": key,
        "driver_id": get(driver, "driver_id"),
        "outcome": outcome,
        "fitting_drivers": len(candidates),
    }


def match_employee_driver(tables, rank=lambda driver: driver["driver_id"]):
    employees = sorted(tables["employees"], key=lambda row: row["seq"])
    return [_match(employee, tables["drivers"], rank) for employee in employees]


def employee_match_conflicts(tables):
    matches = [
        row
        for row in match_employee_driver(tables)
        if row["outcome"] in ("matched", "locked")
    ]
    rows = []
    for driver_matches in group_rows(matches, "driver_id").values():
        employee_keys = {
            row["seq"] if row["employee_id"] is None else row["employee_id"]
            for row in driver_matches
        }
        rows += [
            {
                **row,
                "claiming_employees": len(employee_keys),
                "is_last": row is driver_matches[-1],
            }
            for row in driver_matches
            if len(employee_keys) > 1 or row["fitting_drivers"] > 1
        ]
    return rows


def _access_level(cards):
    if not cards:
        return dict.fromkeys(
            ("approvals", "last_area", "access_group_short", "access_group_name")
        )
    approvals = {
        get(item, "short_name")
        for card in cards
        for item in get(card, "approvals") or []
    }
    area = get(cards[-1], "area_of_validity")
    is_apprentice = "Lærling trinn 1" in (area or "")
    levels = [
        ("LfS" in approvals, "LfS", "Leder for sikkerhet"),
        ("AfA" in approvals, "AfA", "Ansvarlig for arbeid"),
        ("GP2" in approvals, "GP2", "Godkjent som person nr.2"),
        ("AT" in approvals and is_apprentice, "AT", "Lærling trinn 1"),
        ("AT" in approvals, "AT", "Adgangstillatelse"),
        (is_apprentice, "GP1", "Lærling trinn 1"),
        (True, "", ""),
    ]
    _, code, label = next(level for level in levels if level[0])
    return {
        "approvals": ",".join(sorted(approvals - {None})),
        "last_area": area,
        "access_group_short": code,
        "access_group_name": label,
    }


def resolve_access_level(tables):
    return [
        select_columns(row, "employee_id", **_access_level(row["cards"]))
        for row in tables["safety_cards"]
    ]


def derive_capability_flags(tables):
    return [
        select_columns(
            row,
            "employee_id",
            is_safety_leader=int(leads(row["access_group_short"])),
            can_work_alone=int(works_alone(row["access_group_short"])),
            is_learner=int("lærling" in (row["last_area"] or "").lower()),
        )
        for row in resolve_access_level(tables)
    ]


def course_list(tables):
    completions = {
        (row["employee_id"], row["course_id"]) for row in tables["course_completions"]
    }
    rows = []
    for employee_id in {row["employee_id"] for row in tables["employees"]} - {None}:
        labels = [
            label
            for course_id, label in COURSE_CATALOGUE.items()
            if (employee_id, course_id) in completions
        ]
        rows.append(
            {
                "employee_id": employee_id,
                "courses": ", ".join(labels),
                "course_count": len(labels),
            }
        )
    return rows


def enrich_qualifications(tables, rank=lambda driver: driver["driver_id"]):
    drivers = {
        row["driver_id"]: {**row, "enriched": False} for row in tables["drivers"]
    }
    levels = {row["employee_id"]: row for row in resolve_access_level(tables)}
    courses = {row["employee_id"]: row["courses"] for row in course_list(tables)}
    for employee in match_employee_driver(tables, rank):
        if employee["outcome"] != "matched":
            continue
        driver = drivers[employee["driver_id"]]
        level = levels.get(employee["employee_id"])
        driver.update(
            job_position=employee["title"] or "Unkown",
            base_location=employee["department_name"] or "Unkown",
            access_group_short=get(level, "access_group_short") or "Unkown",
            access_group_name=get(level, "access_group_name") or "Unkown",
            courses=courses.get(employee["employee_id"], ""),
            date_of_birth=_parse_birth_date(employee["birth_date"]),
            is_montor=_technician_flag(employee["title"]),
            updated_at=NOW,
            enriched=True,
        )
        if not (driver["email"] or "").strip(" "):
            driver["email"] = employee["email"] or "Unkown"
    return list(drivers.values())


def qualification_changes(tables):
    ranks = {"LfS": 5, "AfA": 4, "GP2": 3, "AT": 2, "GP1": 1}
    rows = []
    for old, new in zip(tables["drivers"], enrich_qualifications(tables)):
        rank_delta = ranks.get(new["access_group_short"], 0) - ranks.get(
            old["access_group_short"], 0
        )
        old_courses, new_courses = (
            set((row["courses"] or "").split(", ")) - {""} for row in (old, new)
        )
        if (
            rank_delta
            or old_courses != new_courses
            or old["is_montor"] != new["is_montor"]
        ):
            rows.append(
                {
                    "driver_id": old["driver_id"],
                    "old_code": old["access_group_short"],
                    "new_code": new["access_group_short"],
                    "access_change": (
                        "up" if rank_delta > 0 else "down" if rank_delta < 0 else "same"
                    ),
                    "old_is_montor": old["is_montor"],
                    "new_is_montor": new["is_montor"],
                    "courses_gained": ", ".join(sorted(new_courses - old_courses)),
                    "courses_lost": ", ".join(sorted(old_courses - new_courses)),
                }
            )
    return rows


def driver_identity_clusters(tables):
    keys = []
    for driver in tables["drivers"]:
        phone = _phone_key(driver["phone_number"])
        identifiers = {
            "phone": phone if len(phone) == 8 else None,
            "email": (
                _email_name(driver["email"]) if "@" in (driver["email"] or "") else None
            ),
            "external": driver["external_id"],
        }
        keys += [
            {"id": driver["driver_id"], "key": item}
            for item in identifiers.items()
            if item[1]
        ]
    by_driver = group_rows(keys, "id")
    by_key = group_rows(keys, "key")
    clusters = components(
        [driver["driver_id"] for driver in tables["drivers"]],
        lambda node: [
            neighbor["id"] for row in by_driver[node] for neighbor in by_key[row["key"]]
        ],
    )
    return [
        {"driver_id": member, "cluster_id": min(cluster), "cluster_size": len(cluster)}
        for cluster in clusters
        for member in cluster
    ]


def levenshtein(a, b):
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def suggest_employee_matches(tables):
    def extract_email_names(rows):
        names = ((row, _email_name(row["email"])) for row in rows)
        return [
            (row, name) for row, name in names if len(name) >= 5 and name != "unkown"
        ]

    unmatched = [
        row for row in match_employee_driver(tables) if row["outcome"] == "unmatched"
    ]
    drivers = extract_email_names(tables["drivers"])
    return [
        {"seq": employee["seq"], "driver_id": driver["driver_id"], "distance": distance}
        for employee, employee_name in extract_email_names(unmatched)
        for driver, driver_name in drivers
        if len(set(employee_name) ^ set(driver_name)) <= 4
        and (distance := levenshtein(employee_name, driver_name)) <= 2
    ]
