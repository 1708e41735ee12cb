"""Deployment-specific business settings."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Business settings such as company names, the course catalogue and the map bounds."""

    # Company names as they appear in the drivers table.
    own_company: str = "own"
    contractor_company: str = "contractor"
    partner_company: str = "partner"

    # The same companies as they appear in the employee records.
    own_employer: str = "OWN AS"
    contractor_employer: str = "CONTRACTOR AS"
    partner_employer: str = "Partner AS"

    # Rosters have no email address, so one is derived from the phone number and this domain.
    partner_email_domain: str = "partner.example"

    # Only contractor staff with this skill are ingested.
    contractor_skill: str = "Energimontør"

    # (course ID, label) pairs, in the order in which a person's courses are listed.
    courses: tuple[tuple[str, str], ...] = (
        ("C41", "Truck"),
        ("C07", "Drone"),
        ("C88", "Crane"),
        ("C23", "Chainsaw"),
        ("C15", "Lift"),
        ("C62", "Substation"),
    )

    # Shifts are scheduled in the local time of this zone.
    time_zone: str = "Europe/Oslo"

    # The visible area is north of this latitude and west of this longitude.
    south_border: float = 61.0
    east_border: float = 8.0

    # A position must be newer by more than this tolerance to trigger an update of its map feature.
    tolerance_seconds: int = 60

    # Streaming counts exclude a fix if its event time differs from its poll time by more than this.
    clock_slack_seconds: int = 3600

    # Allowed lateness: streaming counts exclude polls lagging the feed by more. Windows stay open this long.
    late_poll_seconds: int = 7200

    # Name of the map service attribute that holds a feature's object ID.
    object_id_field: str = "OBJECTID"

    # (internal name, map service name) pairs for feature fields whose names differ.
    layer_fields: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Build rules from a JSON object, using defaults for omitted settings."""
        values = json.loads(text)
        for name in values.keys() & {"courses", "layer_fields"}:
            values[name] = tuple(dict(values[name]).items())
        return cls(**values)


DEFAULT_RULES = Rules()
