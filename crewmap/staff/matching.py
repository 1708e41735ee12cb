"""Match employees to drivers. The two systems share no id, so matching relies on phones and emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from crewmap.fleet.state import id_rank_sql
from crewmap.functions.access import is_technician
from crewmap.functions.text import PHONE_LENGTH, display_phone, email_key, phone_key
from crewmap.functions.times import parse_date
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.operators.sieve import BloomFilter
from crewmap.rules import DEFAULT_RULES, Rules
from crewmap.session import materialize

_MATCH_RULE = """
    CASE WHEN mobile_phone != '' THEN 'phone'
         WHEN email != '' THEN 'email'
         WHEN employee_number != '' THEN 'number' END
"""

_MATCH_KEY = """
    CASE rule WHEN 'phone' THEN phone_key
              WHEN 'email' THEN email_key
              WHEN 'number' THEN employee_number END
"""

_MATCH_OUTCOME = """
    CASE WHEN eligible IS NOT TRUE THEN 'ineligible'
         WHEN driver_id IS NULL THEN 'unmatched'
         WHEN prevent_update = 1 THEN 'locked'
         ELSE 'matched' END
"""


def normalize_employees(employees: DataFrame) -> DataFrame:
    """Add normalized phone and email keys, the parsed birth date, and the technician flag."""
    return employees.withColumns(
        {
            "phone_key": phone_key("mobile_phone"),
            "display_phone": display_phone("mobile_phone"),
            "email_key": email_key("email"),
            "date_of_birth": parse_date("birth_date"),
            "is_montor": is_technician("title").cast("int"),
        }
    )


def is_eligible(rules: Rules) -> Column:
    """Check eligibility for enrichment: internal staff need an email; contractor and partner staff need a phone."""
    company = col("company_name")
    hired_by = col("hired_company_name")
    is_eligible_internal = expr("email != ''") & (company == rules.own_employer)
    is_external = (hired_by == rules.contractor_employer) | (
        company == rules.partner_employer
    )
    return is_eligible_internal | (expr("mobile_phone != ''") & is_external)


def index_drivers_by_match_key(
    drivers: DataFrame, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table with the lowest matching driver and the match count for each key.

    Suffix and prefix matching would need a nested-loop join. Enumerating each driver's few candidate
    keys turns it into an equi-join, and pre-aggregating to one row per key means that a one-digit
    key, which matches a tenth of all drivers, costs no more than any other.
    If ``lookup_keys`` is given, keys not among its ``rule`` and ``match_key`` pairs may be filtered out.
    """
    keyed = drivers.selectExpr(
        "driver_id",
        "prevent_update",
        f"{id_rank_sql(drivers, 'driver_id', 'external_id')} AS seniority",
        "external_id",
        rf"regexp_extract(right(phone_number, {PHONE_LENGTH}), r'\p{{Nd}}*\z', 0) AS digits",
        "regexp_extract(lower(email), '^[^@]+@', 0) AS email_start",
    )
    candidates = [
        *(
            f"'phone', IF(length(digits) >= {suffix_length}, right(digits, {suffix_length}), NULL)"
            for suffix_length in range(1, PHONE_LENGTH + 1)
        ),
        "'email', email_start",
        "'number', external_id",
    ]
    keys = keyed.selectExpr(
        f"stack({len(candidates)}, {', '.join(candidates)}) AS (rule, match_key)",
        "driver_id",
        "prevent_update",
        "seniority",
    ).where("match_key NOT IN ('', '@')")
    return aggregate_by_key(
        (
            keys
            if lookup_keys is None
            else BloomFilter.of(lookup_keys.select("rule", "match_key")).caught(keys)
        ),
        ["match_key", "rule"],
        "min_by(driver_id, seniority) AS driver_id",
        "min_by(prevent_update, seniority) AS prevent_update",
        "count(*) AS fitting_drivers",
    )


def match_employees(
    employees: DataFrame, drivers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every normalized employee with ``rule``, ``match_key``, ``driver_id`` and ``outcome``.

    Only the first non-empty value of phone, email and employee number is used. Falling back to a
    weaker key after a miss would assign one person's qualifications to another.
    """
    keyed = (
        normalize_employees(employees)
        .withColumns({"rule": expr(_MATCH_RULE), "eligible": is_eligible(rules)})
        .withColumn("match_key", expr(_MATCH_KEY))
    )
    matched = lookup_join(
        keyed, index_drivers_by_match_key(drivers, keyed), ["rule", "match_key"]
    )
    return matched.withColumn("outcome", expr(_MATCH_OUTCOME)).drop(
        "eligible", "prevent_update"
    )


def find_match_conflicts(matches: DataFrame) -> DataFrame:
    """Return matches where the key matches multiple drivers, or multiple employees match one driver.

    ``is_last`` marks the match that takes precedence during enrichment. Each row with a null
    ``employee_id`` counts as a distinct employee.
    """
    driver_matches = materialize(
        matches.where("outcome IN ('matched', 'locked')").select(
            "seq", "employee_id", "rule", "driver_id", "fitting_drivers"
        )
    )
    per_driver = aggregate_by_key(
        driver_matches,
        "driver_id",
        "count(DISTINCT employee_id) + count_if(employee_id IS NULL) AS claiming_employees",
        "max(seq) AS last_seq",
    )
    return (
        lookup_join(driver_matches, per_driver, "driver_id", "inner")
        .where("fitting_drivers > 1 OR claiming_employees > 1")
        .selectExpr("* EXCEPT (last_seq)", "seq = last_seq AS is_last")
    )
