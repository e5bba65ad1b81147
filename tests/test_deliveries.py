"""Pipe-delimited deliveries and file digests; all lines, broken ones too, are made up."""

import hashlib

import pytest
from carelake.sources.raw import conform_header, needs_whole_files, read_delivery
from tests.helpers import CARRIER_COLUMNS, carrier_line

ODD_VALUES = ['a|b', 'say "x"', '"', '""', '\\', 'back\\"slash', "tab\tend\t", "two\nlines", "win\r\nbreak", "\r", "007", " lead", "ÅΩ𝄞 ",
              "|", "'", "#", "\\n", 'x"y|"\n"', ",;", "-"]


def text_of(rows: list[dict], columns: list[str], end: str = "\n") -> str:
    """Delimited text; a value is quoted where it needs to be."""
    def field(v):
        v = v or ""
        return '"' + v.replace('"', '""') + '"' if set(v) & set('|"\r\n') else v
    return end.join(["|".join(columns), *("|".join(field(r[c]) for c in columns) for r in rows), ""])


def put(path: str, text: str, mark: bool = False) -> str:
    with open(path, "wb") as file:
        file.write((b"\xef\xbb\xbf" if mark else b"") + text.encode())
    return path


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_value_survives(spark, scratch, end):
    rows = [carrier_line(CLM_ID=f"K-{k}", HCPCS_CD=v, BENE_ID=v) for k, v in enumerate(ODD_VALUES)]
    path = put(f"{scratch}/lines.csv", text_of(rows, CARRIER_COLUMNS, end), mark=True)
    found = conform_header(read_delivery(spark, path, "csv"), "carrier")
    assert found.columns == CARRIER_COLUMNS
    assert {r.CLM_ID: (r.HCPCS_CD, r.BENE_ID) for r in found.collect()} == {r["CLM_ID"]: (r["HCPCS_CD"],) * 2 for r in rows}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_is_read_in_parts(spark, scratch, end):
    """Only where every line is a row of its own; the lines are made up."""
    rows = [carrier_line(CLM_ID=f"K-{k}", HCPCS_CD=v) for k, v in enumerate(
        [v for v in ODD_VALUES if not set(v) & set("\r\n")] * 300)]
    path = put(f"{scratch}/lines.csv", text_of(rows, CARRIER_COLUMNS, end), mark=True)
    assert not needs_whole_files(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        found = conform_header(read_delivery(spark, path, "csv", whole_files=False), "carrier")
        assert found.rdd.getNumPartitions() > 5
        assert {r.CLM_ID: r.HCPCS_CD for r in found.collect()} == {r["CLM_ID"]: r["HCPCS_CD"] for r in rows}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for k, odd in enumerate(('"two\nlines"|x', "  ", "\t\r")):
        assert needs_whole_files(spark, put(f"{scratch}/odd-{k}.csv", f"a|b\n1|2\n{odd}\n"))
