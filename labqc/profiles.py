"""Lab profiles: the constants, vocabularies, rules and priorities of one lab.

Operators take a profile instead of hard-coding lab specifics, so a new lab or a
changed hierarchy is a data change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Detection-condition labels written to Result_Detection_Condition.
NOT_DETECTED = "Not Detected"
BELOW_QUANT = "Present Below Quantification Limit"
QUANTIFIED = "Detected And Quantified"

# Activity types derived from the event-name suffix.
FIELD_REPLICATE = "Quality Control Sample-Field Replicate"
FIELD_BLANK = "Quality Control Sample-Field Blank"
ROUTINE = "Sample-Routine"
REPLICATE_SUFFIX = "_FD_W"
BLANK_SUFFIX = "_FB_W"

# Sample types the lab uses for its own controls; these never reach a deliverable.
LAB_CONTROL_TYPES = (
    "Lab Control Sample",
    "Lab Control Sample Duplicate",
    "Method Blank",
    "Matrix Spike",
    "Matrix Spike Duplicate",
)

# Tolerance of the "much less than" comparison used for censoring (about sqrt of double epsilon).
CENSOR_TOLERANCE = 1.49e-8

# Standard flag that the pipeline assigns itself and therefore drops from lab translations.
SELF_ASSIGNED_FLAG = "J-R"


@dataclass(frozen=True)
class FractionRule:
    """A part (normally dissolved) that must not exceed its whole (normally total)."""

    part_name: str
    part_fraction: str
    whole_name: str
    whole_fraction: str


# Dissolved-within-total rules of the metals lab, in rule order.
TA_FRACTION_RULES = tuple(
    FractionRule(name, "Dissolved", name, "Total")
    for name in ("Arsenic", "Barium", "Cadmium", "Copper", "Lead", "Selenium", "Silver", "Zinc")
)

# Nutrient rules of the workbook lab, in rule order: phosphate within dissolved phosphorus,
# phosphate within total phosphorus, dissolved within total phosphorus, dissolved within total nitrogen.
CCAL_FRACTION_RULES = (
    FractionRule("Phosphorus, phosphate (PO4) as P", "Dissolved", "Phosphorus", "Dissolved"),
    FractionRule("Phosphorus, phosphate (PO4) as P", "Dissolved", "Phosphorus", "Total"),
    FractionRule("Phosphorus", "Dissolved", "Phosphorus", "Total"),
    FractionRule("Nitrogen", "Dissolved", "Nitrogen", "Total"),
)

# Qualifier priority, highest first. Each entry is (message source, qualifier code).
# Sources: field_blank, replicate, fraction are the three QC checks; lab:<code> is a translated lab flag.
TA_PRIORITY = (
    ("field_blank", "FBK"),
    ("lab:FBK", "FBK"),
    ("replicate", "SUS"),
    ("fraction", "SUS"),
    ("lab:4", "4"),
    ('lab:"', '"'),
    ("lab:HIB", "HIB"),
    ("lab:IQCOL", "IQCOL"),
    ("lab:HICC", "HICC"),
    ("lab:SDROL", "SDROL"),
    ("lab:SD%EL", "SD%EL"),
    ("lab:SD%SS", "SD%SS"),
    ("lab:H", "H"),
)
CCAL_PRIORITY = (
    ("field_blank", "FBK"),
    ("replicate", "SUS"),
    ("fraction", "SUS"),
)


@dataclass(frozen=True)
class LabProfile:
    """Everything that differs between the two labs' deliverables."""

    lab: str
    org_code: str = "MTNW"
    project_suffix: str = "SEI"
    medium_code: str = "T"
    lab_id: str = "EUROFINS_DEN"
    history_lab_id: str = "TESTAMC_AZ"
    deliverable_prefix: str = "TA_"
    collection_method_suffix: str = "_GRAB"
    collection_equipment: str = "Water bottle"
    fraction_rules: tuple = TA_FRACTION_RULES
    fraction_media: tuple = ("Water",)
    priority: tuple = TA_PRIORITY
    # RPD limits by analyte group; groups not listed (and a null group) use default_rpd_limit.
    rpd_limits: tuple = (("Metal", 30.0), ("Nutrient", 30.0))
    default_rpd_limit: float = 15.0
    # Workbook header fields that identify a sample row rather than a parameter.
    id_fields: tuple = ("Lab Number", "Project Code", "Sample Number", "Remark")
    # Samples taken before this day have their events in the published history only.
    register_start: str = "20200101"
    fuzzy_accept: float = 0.8
    fuzzy_high: float = 0.9
    duplicate_marker: str = "Duplicate"
    result_constants: dict = field(
        default_factory=lambda: {
            "Result_Status": "Pre-Cert",
            "Result_Type": "Actual",
            "Limit_Comment": "Detection Limit Type = MDL",
            "Reportable_Result": "Y",
        }
    )
    location_constants: dict = field(
        default_factory=lambda: {
            "Location_Type": "River/Stream",
            "Lat_Lon_Method": "GPS-Unspecified",
            "Lat_Lon_Datum": "NAD83",
        }
    )

    @property
    def project_id(self) -> str:
        return f"{self.org_code}_{self.project_suffix}"

    @property
    def collection_method_id(self) -> str:
        return f"{self.org_code}{self.collection_method_suffix}"


TA = LabProfile(lab="TA")
CCAL = LabProfile(
    lab="CCAL",
    medium_code="C",
    lab_id="CCAL_LAB",
    history_lab_id="CCAL_LAB",
    deliverable_prefix="CCAL_",
    fraction_rules=CCAL_FRACTION_RULES,
    priority=CCAL_PRIORITY,
)

PROFILES = {"TA": TA, "CCAL": CCAL}


def profile_for(lab: str) -> LabProfile:
    """Return the profile of a lab, rejecting labs that have none."""
    try:
        return PROFILES[lab]
    except KeyError:
        raise ValueError(f"Unknown lab {lab!r}; expected one of {sorted(PROFILES)}") from None
