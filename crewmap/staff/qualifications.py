"""Derive access levels and completed courses, and apply them to the matched drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, concat_ws, size, when

from crewmap.functions.access import can_work_alone, is_learner, is_safety_leader
from crewmap.functions.text import default_if_empty
from crewmap.operators.keyed import last_per_key, lookup_join, aggregate_by_key
from crewmap.operators.upsert import update
from crewmap.rules import DEFAULT_RULES, Rules

# Default for values that the staff system leaves blank. Stored data and downstream applications
# depend on this spelling.
UNKNOWN_PLACEHOLDER = "Unkown"

# Approvals and their labels, from the highest access level to the lowest.
APPROVALS = {
    "LfS": "Leder for sikkerhet",
    "AfA": "Ansvarlig for arbeid",
    "GP2": "Godkjent som person nr.2",
    "AT": "Adgangstillatelse",
}

# First-year apprentices are identified by their card's area. The apprentice label replaces that of
# the lowest approval, and the apprentice code applies if they have no approval at all.
APPRENTICE_CODE = "GP1"
APPRENTICE_LABEL = "Lærling trinn 1"

_CODES_ASCENDING = [APPRENTICE_CODE, *reversed(APPROVALS)]


def resolve_access_levels(safety_cards: DataFrame) -> DataFrame:
    """Return each employee's highest approval across all cards; only the last card's area is used.

    Code and label are '' if no card grants a level. All derived columns are null if there are no cards.
    """
    code_cases = " ".join(
        f"WHEN array_contains(held, '{code}') THEN '{code}'" for code in APPROVALS
    )
    label_cases = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in APPROVALS.items()
    )
    junior_codes = ", ".join(f"'{code}'" for code in _CODES_ASCENDING[:2])
    approval_names = "flatten(array_compact(cards.approvals)).short_name"
    return (
        safety_cards.selectExpr(
            "employee_id", "IF(size(cards) > 0, cards, NULL) AS cards"
        )
        .selectExpr(
            "employee_id",
            f"sort_array(array_distinct(array_compact({approval_names}))) AS held",
            "element_at(cards, -1).area_of_validity AS last_area",
        )
        .selectExpr("*", f"contains(last_area, '{APPRENTICE_LABEL}') AS apprentice")
        .selectExpr(
            "*",
            f"""CASE {code_cases} WHEN apprentice THEN '{APPRENTICE_CODE}'
                     WHEN held IS NOT NULL THEN '' END AS code""",
        )
        .selectExpr(
            "employee_id",
            "array_join(held, ',') AS approvals",
            "last_area",
            "code AS access_group_short",
            f"""IF(apprentice AND code IN ({junior_codes}), '{APPRENTICE_LABEL}',
                   CASE code {label_cases} ELSE code END) AS access_group_name""",
        )
    )


def compute_capability_flags(levels: DataFrame) -> DataFrame:
    """Derive 0/1 capability flags from each employee's access level."""
    return levels.select(
        "employee_id",
        is_safety_leader("access_group_short").cast("int").alias("is_safety_leader"),
        can_work_alone("access_group_short").cast("int").alias("can_work_alone"),
        is_learner("last_area").cast("int").alias("is_learner"),
    )


def aggregate_completed_courses(
    completions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return course labels, in catalogue order, and their count for each employee with a catalogue course."""
    labels = (
        when(array_contains("passed", key), label) for key, label in rules.courses
    )
    in_catalogue = completions.where(
        F.col("course_id").isin([key for key, _ in rules.courses])
    )
    return aggregate_by_key(
        in_catalogue, "employee_id", "collect_set(course_id) AS passed"
    ).select(
        "employee_id",
        concat_ws(", ", *labels).alias("courses"),
        size("passed").alias("course_count"),
    )


def build_course_lists(
    employees: DataFrame, completions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``aggregate_completed_courses`` for every employee, including those with no courses."""
    employee_ids = employees.select("employee_id").dropna().distinct()
    course_lists = employee_ids.join(
        aggregate_completed_courses(completions, rules), "employee_id", "left"
    )
    return course_lists.fillna({"courses": "", "course_count": 0})


def enrich_drivers(
    drivers: DataFrame,
    matches: DataFrame,
    safety_cards: DataFrame,
    completions: DataFrame,
    now: Column,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update each driver from the latest matched employee record. No drivers are inserted.

    An email is only set when blank, never overwritten, so the first usable one is kept. Cards and
    courses are joined after deduplication, and so only for the employee records that are applied.
    """
    matched = matches.where("outcome = 'matched'").select(
        "driver_id",
        "seq",
        "employee_id",
        "date_of_birth",
        "is_montor",
        default_if_empty("title", UNKNOWN_PLACEHOLDER).alias("job_position"),
        default_if_empty("department_name", UNKNOWN_PLACEHOLDER).alias("base_location"),
        default_if_empty("email", UNKNOWN_PLACEHOLDER).alias("email"),
    )
    first_email = "min_by(email, IF(trim(email) = '', NULL, seq)) AS first_email"
    latest = last_per_key(matched, "driver_id", "seq", first_email)
    levels = resolve_access_levels(safety_cards).drop("approvals", "last_area")
    qualifications = levels.join(
        aggregate_completed_courses(completions, rules), "employee_id", "full"
    )
    changes = lookup_join(latest, qualifications, "employee_id").withColumns(
        {
            "courses": default_if_empty("courses", ""),
            "access_group_short": default_if_empty(
                "access_group_short", UNKNOWN_PLACEHOLDER
            ),
            "access_group_name": default_if_empty(
                "access_group_name", UNKNOWN_PLACEHOLDER
            ),
            "updated_at": now,
        }
    )
    email = "IF(trim(email) != '', email, coalesce(change.first_email, change.email))"
    return update(drivers, changes, "driver_id", values={"email": email})


def snapshot_qualifications(drivers: DataFrame) -> DataFrame:
    """Copy each driver's qualifications into ``before``, for use by ``detect_qualification_changes``."""
    return drivers.selectExpr(
        "*", "struct(access_group_short, is_montor, courses) AS before"
    )


def detect_qualification_changes(enriched: DataFrame) -> DataFrame:
    """Return the drivers whose access rank, set of courses or technician flag differs from ``before``."""
    codes = ", ".join(f"'{code}'" for code in _CODES_ASCENDING)

    def rank_sql(code_col: str) -> str:
        return f"coalesce(array_position(array({codes}), {code_col}), 0)"

    def course_diff_sql(left_col: str, right_col: str) -> str:
        left, right = (
            f"split(coalesce({col}, ''), ', ')" for col in (left_col, right_col)
        )
        return f"array_join(sort_array(array_remove(array_except({left}, {right}), '')), ', ')"

    return enriched.selectExpr(
        "driver_id",
        "before.access_group_short AS old_code",
        "access_group_short AS new_code",
        f"""CASE sign({rank_sql("access_group_short")} - {rank_sql("before.access_group_short")})
                WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END AS access_change""",
        "before.is_montor AS old_is_montor",
        "is_montor AS new_is_montor",
        f"{course_diff_sql('courses', 'before.courses')} AS courses_gained",
        f"{course_diff_sql('before.courses', 'courses')} AS courses_lost",
    ).where(
        """access_change != 'same' OR NOT old_is_montor <=> new_is_montor
           OR courses_gained != '' OR courses_lost != ''"""
    )
