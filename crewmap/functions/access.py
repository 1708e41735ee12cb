"""Role and permission checks based on job title, access code and safety card area."""

from __future__ import annotations

from pyspark.sql import Column

from crewmap.functions.text import contains_keyword


def is_technician(title: Column | str) -> Column:
    """Check whether the title denotes a fitter (montør) or apprentice (lærling), excluding telecom roles."""
    return (
        contains_keyword(title, "montør") | contains_keyword(title, "lærling")
    ) & ~contains_keyword(title, "tele")


def is_safety_leader(access_code: Column | str) -> Column:
    """Check whether the access code denotes a safety leader."""
    return contains_keyword(access_code, "lfs")


def can_work_alone(access_code: Column | str) -> Column:
    """Check whether the access code permits unsupervised work (safety leader or person in charge of work)."""
    return is_safety_leader(access_code) | contains_keyword(access_code, "afa")


def is_learner(card_area: Column | str) -> Column:
    """Check whether a safety card was issued for any apprentice stage."""
    return contains_keyword(card_area, "lærling")
