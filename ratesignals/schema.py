"""Column layouts shared by every job.

Raw policy-rate records arrive as the 18 fields of a flat statistical-exchange
CSV.  Tidying turns them into 26 string columns; absent values are empty
strings, never null, so that equality of whole rows is well defined.
"""

from __future__ import annotations

# The 18 raw fields, in delivery order, as named in the landed record table.
RAW_FIELDS = [
    "structure",
    "structure_id",
    "action",
    "freq",
    "ref_area",
    "time_period",
    "obs_value",
    "unit_measure",
    "unit_mult",
    "time_format",
    "compilation",
    "decimals",
    "source_ref",
    "supp_info_breaks",
    "title",
    "obs_status",
    "obs_conf",
    "obs_pre_break",
]

# The header line of a delivered flat CSV, one entry per raw field above.
RAW_HEADERS = [
    "STRUCTURE",
    "STRUCTURE_ID",
    "ACTION",
    "FREQ:Frequency",
    "REF_AREA:Reference area",
    "TIME_PERIOD:Time period or range",
    "OBS_VALUE:Observation Value",
    "UNIT_MEASURE:Unit of measure",
    "UNIT_MULT:Unit Multiplier",
    "TIME_FORMAT:Time Format",
    "COMPILATION:Compilation",
    "DECIMALS:Decimals",
    "SOURCE_REF:Publication Source",
    "SUPP_INFO_BREAKS:Supplemental information and breaks",
    "TITLE:Title",
    "OBS_STATUS:Observation Status",
    "OBS_CONF:Observation confidentiality",
    "OBS_PRE_BREAK:Pre-Break Observation",
]

HEADER_TO_FIELD = dict(zip(RAW_HEADERS, RAW_FIELDS))

# Raw fields of the form "CODE: Label" and the two tidy columns each becomes.
CODE_LABEL_FIELDS = {
    "freq": ("freq_code", "frequency"),
    "ref_area": ("ref_area_code", "ref_area"),
    "unit_measure": ("unit_measure_code", "unit_measure"),
    "unit_mult": ("unit_mult_code", "unit_mult"),
    "decimals": ("decimals", "decimals_label"),
    "obs_status": ("obs_status_code", "obs_status"),
    "obs_conf": ("obs_conf_code", "obs_conf"),
}

# Raw fields stored as cleaned free text.
FREE_TEXT_FIELDS = [
    "structure",
    "structure_id",
    "action",
    "time_period",
    "time_format",
    "compilation",
    "source_ref",
    "supp_info_breaks",
    "title",
    "obs_pre_break",
]

TIDY_COLUMNS = [
    "structure",
    "structure_id",
    "action",
    "freq_code",
    "frequency",
    "ref_area_code",
    "ref_area",
    "time_period",
    "period_start",
    "obs_value",
    "unit_measure_code",
    "unit_measure",
    "unit_mult_code",
    "unit_mult",
    "decimals",
    "decimals_label",
    "time_format",
    "compilation",
    "source_ref",
    "supp_info_breaks",
    "title",
    "obs_status_code",
    "obs_status",
    "obs_conf_code",
    "obs_conf",
    "obs_pre_break",
]

SERIES_KEY = ["freq_code", "ref_area_code", "time_period"]

AUDIT_COLUMNS = [
    "record_id",
    "freq_code",
    "frequency",
    "ref_area_code",
    "ref_area",
    "time_period",
    "period_start",
    "obs_value",
    "obs_status_code",
    "obs_status",
    "title",
]

TIDY_DDL = "record_id bigint, " + ", ".join(f"{c} string" for c in TIDY_COLUMNS)
PUBLISHED_DDL = TIDY_DDL + ", copies bigint"
AUDIT_DDL = ", ".join(f"{c} string" for c in AUDIT_COLUMNS)
