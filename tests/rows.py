"""Builders of small raw records for tests, with invented areas and values."""

from ratesignals.schema import RAW_FIELDS

RAW_DDL = "record_id bigint, source_file string, " + ", ".join(f"{c} string" for c in RAW_FIELDS)

DEFAULT = {
    "structure": "dataflow", "structure_id": "ZZ:KEY_RATES(3.2): Key interest rates", "action": "I",
    "freq": "M: Monthly", "ref_area": "NV: Northvale", "time_period": "2021-06", "obs_value": "+01.750",
    "unit_measure": "PC: Per cent", "unit_mult": "0: Units", "time_format": None, "compilation": "Set by the\tboard ",
    "decimals": "3: Three", "source_ref": "Bank of Northvale", "supp_info_breaks": "", "title": " Key   rate, Northvale",
    "obs_status": "A: Normal value", "obs_conf": "F: Free", "obs_pre_break": None,
}


def records(spark, *changes):
    """One raw record per mapping in ``changes``, each overriding the default row."""
    rows = []
    for i, change in enumerate(changes, start=1):
        row = dict(DEFAULT, **change)
        rows.append((i, "file.csv", *[row[f] for f in RAW_FIELDS]))
    return spark.createDataFrame(rows, RAW_DDL)
