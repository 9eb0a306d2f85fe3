"""Area codelists found through structure messages; all references are made up."""

import json

from ratesignals.operators.structure import codelist_for_dataflows, dataflow_references, dimension_codelists


def message(number: int, flow: str, codelist: str | None) -> tuple[int, str, str]:
    dimensions = [{"id": "FREQ", "localRepresentation": {"enumeration": "urn:x.Codelist=QQ:CL_TIMES(1.0)"}}]
    if codelist:
        dimensions.append({"id": "REF_AREA", "localRepresentation": {"enumeration": f"urn:x.Codelist={codelist}"}})
    body = {"data": {"dataflows": [{"structure": "urn:x.DataStructure=QQ:SHAPE(2.0)"}],
                     "dataStructures": [{"id": "SHAPE", "dataStructureComponents": {"dimensionList": {"dimensions": dimensions}}}]}}
    return number, flow, json.dumps(body)


def messages(spark):
    return spark.createDataFrame(
        [message(1, "QQ:LOANS(1.0)", "QQ:CL_PLACES(1.0)"), message(2, "QQ:BONDS(1.0)", "QQ:CL_EMPTY(1.0)"), message(3, "QQ:BILLS(1.0)", None)],
        "message_id long, dataflow string, body string")


def test_references_are_counted_per_dataflow(spark):
    records = spark.createDataFrame(
        [("dataflow", "QQ:LOANS(1.0): Loans"), (" dataflow ", "QQ:LOANS(1.0)"), ("datastructure", "QQ:BONDS(1.0)"), ("dataflow", "loans"), (None, None)],
        "structure string, structure_id string")
    assert [tuple(r) for r in dataflow_references(records).collect()] == [("QQ", "LOANS", "1.0", 2)]


def test_codelist_of_the_area_dimension(spark):
    found = {r["message_id"]: (r["codelist_agency"], r["codelist_id"], r["codelist_version"]) for r in dimension_codelists(messages(spark)).collect()}
    assert found == {1: ("QQ", "CL_PLACES", "1.0"), 2: ("QQ", "CL_EMPTY", "1.0"), 3: (None, None, None)}


def test_dataflows_without_usable_codes_are_reported(spark):
    flows = spark.createDataFrame([("QQ", name, "1.0") for name in ("LOANS", "BONDS", "BILLS", "NOTES")], "agency string, flow_id string, version string")
    codes = spark.createDataFrame([("AA", "Aland", "QQ:CL_PLACES(1.0)"), ("BB", "Bland", "QQ:CL_PLACES(1.0)")], "code string, name string, codelist string")
    matched, unresolved = codelist_for_dataflows(flows, messages(spark), codes)
    assert sorted((r["flow_id"], r["code"]) for r in matched.collect()) == [("LOANS", "AA"), ("LOANS", "BB")]
    assert sorted(r["flow_id"] for r in unresolved.collect()) == ["BILLS", "BONDS", "NOTES"]
