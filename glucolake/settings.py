"""Export file layout and thresholds shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

# The standard header of an export file: column name in our tables -> heading in the file.
HEADINGS_BY_COLUMN = {
    "index_text": "Index",
    "date_text": "Date",
    "time_text": "Time",
    "device_serial": "Device Serial",
    "glucose_text": "Sensor Glucose (mg/dL)",
    "bolus_text": "Bolus Volume Delivered (U)",
    "bolus_source": "Bolus Source",
    "carb_text": "BWZ Carb Input (grams)",
    "basal_text": "Basal Rate (U/h)",
    "note_text": "Note",
}
STANDARD_HEADER = tuple(HEADINGS_BY_COLUMN.values())
CELL_COLUMNS = tuple(HEADINGS_BY_COLUMN)

# Index restarts in every export, so the record key is the subject plus all other cell columns.
CONTENT_COLUMNS = CELL_COLUMNS[1:]
RECORD_KEY = ("subject_id", *CONTENT_COLUMNS)

# Sentinel values for month columns: the aggregate over all months, and rows without a valid timestamp.
GLOBAL = "GLOBAL"
UNDATED = "UNDATED"

# Download limits: days per export, default lookback, and login session lifetime.
WINDOW_DAYS = 15
LOOKBACK_DAYS = 60
SESSION_MINUTES = 50

# Bolus sources that indicate a meal or correction dose initiated by the person rather than the pump.
MANUAL_SOURCES = ("BOLUS_WIZARD", "CLOSED_LOOP_BG_CORRECTION_AND_FOOD_BOLUS")

# Month names for report labels, starting with January.
FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)


@dataclass(frozen=True)
class Rules:
    """Configuration for the valid and target glucose ranges, manual bolus sources and month names.

    Glucose is in mg/dL and all four bounds are inclusive.
    """

    valid_low: int = 40
    valid_high: int = 400
    target_low: int = 70
    target_high: int = 180
    manual_sources: tuple[str, ...] = MANUAL_SOURCES
    month_names: tuple[str, ...] = FRENCH_MONTHS

    def __post_init__(self) -> None:
        if (
            not 0
            < self.valid_low
            <= self.target_low
            <= self.target_high
            <= self.valid_high
            < 2000
        ):
            raise ValueError(
                "the target range must lie inside the valid range, and that between 0 and 2,000"
            )
        if len(self.month_names) != 12:
            raise ValueError("month_names must hold twelve names")


DEFAULT_RULES = Rules()
