"""Business constants of the fleet reports, held in one place.

Every report takes a ``FleetConfig`` so a deployment can change a threshold or
a city map without touching code. The defaults are the rules the reports are
specified with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetConfig:
    # Customer state -> city zone (exact text); other states are outside the
    # service area and their sessions are not reported.
    state_to_city: tuple[tuple[str, str], ...] = (
        ("Haryana", "Gurugram"),
        ("Uttar Pradesh", "Noida"),
        ("Delhi", "Delhi"),
    )
    # Sessions in years up to this one are test data and are dropped.
    min_year: int = 2021
    # Charge start arrives as a UTC clock; local wall clock is +5:30.
    reach_offset_minutes: int = 330
    # Punctuality thresholds.
    early_minutes: int = 15
    very_early_minutes: int = 30
    # A self charge shorter than this is not a real charge.
    real_charge_minutes: float = 15.0
    # Station names of the fleet's own wall units start with this prefix.
    wall_unit_prefix: str = "WU_"
    # Plate suffix some operators type for a replacement van.
    plate_suffix: str = "_R"
    # Literal text corrections inside plates, (wrong, right), applied after
    # upper-casing; whole-value corrections come from the plate fix table.
    plate_text_fixes: tuple[tuple[str, str], ...] = ()
    # Day band for the day/night split: [day_start_hour, night_start_hour).
    day_start_hour: int = 8
    night_start_hour: int = 20
    # Year given to 'd/m' day headers of uploaded kilometre sheets.
    km_year: int = 2024
    # Largest dimension table (vans, plate fixes) that is broadcast to every
    # task; above it the join shuffles instead.
    max_broadcast_rows: int = 2_000_000
    # Bookings status that marks a finished customer charge.
    completed_status: str = "completed"
    v_mode_flag: str = "TRUE"
    d_mode_flag: str = "FALSE"

    @property
    def cities(self) -> tuple[str, ...]:
        return tuple(city for _, city in self.state_to_city)


DEFAULT = FleetConfig()
