"""Tests for the text format parsers. All file contents are synthetic, and some are deliberately malformed."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support.tables import timestamp_at, make_spark_table, collect_sorted_tuples
from trajmill.functions.text import try_parse_number
from trajmill.sources import index_groups, pdb, solver_logs, xvg

DECOMPOSITION = """\
Complex:
Total Energy Decomposition:
Residue,TOTAL,,
R:A:GLN:843,-99.0,0.1,0.01

DELTAS:
Sidechain Energy Decomposition:
Residue,Internal,,,TOTAL,,
R:A:GLN:843,0,0,0,-50.0,1,1

Total Energy Decomposition:
Residue,Internal,,,TOTAL,,
,Avg.,Std. Dev.,Std. Err. of Mean,Avg.,Std. Dev.,Std. Err. of Mean
R:A:GLU:638,0.0,0.0,0.0,nan,0.20,0.02
R:A:GLN:843,0.0,0.0,0.0,-2.50,0.30,0.03
R:A:LYS:591,0.0,0.0,0.0,-2.50,0.40,0.04
R:A:SER:613,0.0,0.0,0.0,bad,0.40,0.04
R:A:ARG:609,0.0,0.0,0.0,1.25
L:B:MOL:1,0.0,0.0,0.0,-9.00,0.50,0.05
HIS12,0.0,0.0,0.0,-0.75,0.20,0.02

Total Energy Decomposition:
R:A:TRP:1,0,0,0,-77,0,0
"""


def make_setup_file_df(spark, file_name, content):
    return make_spark_table(
        spark, "setup_files", [("T", "Hit1", file_name, timestamp_at(0), content)]
    )


def test_try_parse_number_accepts_only_decimals_nan_and_infinity(spark):
    valid_tokens = [
        "1",
        "+1.",
        "-.5",
        "1e3",
        "1E-3",
        "-nan",
        "NaN",
        "+Inf",
        "-INFINITY",
    ]
    invalid_tokens = [
        "",
        ".",
        "1e",
        "1.0d",
        "1f",
        "0x1p3",
        "1_0",
        "١",
        " 1",
        "1\n",
        "infinit",
    ]
    tokens_df = spark.createDataFrame(
        [(token,) for token in valid_tokens + invalid_tokens], "token string"
    )
    parsed = dict(tokens_df.select("token", try_parse_number(F.col("token"))).collect())
    assert [parsed[token] for token in valid_tokens] == pytest.approx(
        list(map(float, valid_tokens)), nan_ok=True
    )
    assert [parsed[token] for token in invalid_tokens] == [None] * len(invalid_tokens)


@pytest.mark.parametrize("bad_line", ["bad row", " # indented note"])
def test_malformed_line_truncates_series_unless_salvaged(spark, bad_line):
    files = make_setup_file_df(
        spark,
        "a.xvg",
        f'# c\r\n@ title "x"\n 0.0 3 1\r0.1   4 1\n\n7\n0.2\t5\n{bad_line}\n0.3 6',
    )
    assert collect_sorted_tuples(xvg.read_series(files), "line_no", "x", "y") == [
        (3, 0.0, 3.0),
        (4, 0.1, 4.0),
        (7, 0.2, 5.0),
    ]
    points, bad_lines = xvg.salvage_series(files)
    assert collect_sorted_tuples(points.filter("recovered"), "line_no", "x", "y") == [
        (9, 0.3, 6.0)
    ]
    assert collect_sorted_tuples(bad_lines, "line_no", "line") == [(8, bad_line)]


def test_unreadable_latest_version_supersedes_older_versions(spark):
    versions = [
        ("T", "Hit1", "a.xvg", timestamp_at(0), "1 2"),
        ("T", "Hit1", "a.xvg", timestamp_at(1), None),
    ]
    assert xvg.read_series(make_spark_table(spark, "xvg_files", versions)).isEmpty()


def test_index_groups_are_numbered_by_header_even_if_empty(spark):
    files = make_setup_file_df(
        spark, "index.ndx", "9\n[ A 7 ]\n1 2 x\n02\n[empty]\r\n [ A 7 ] \n3"
    )
    groups = index_groups.read_groups(files)
    assert collect_sorted_tuples(groups, "group_no", "atom_id", "group_name") == [
        (0, 1, "A 7"),
        (0, 2, "A 7"),
        (2, 3, "A 7"),
    ]


def test_pdb_residues_are_read_from_first_model_in_file_order(spark):
    residues = ["SER A 840", "SER A 840", "ALA A  12B", "GLY A****", "HOH A 900"]
    records = [f"ATOM      1  CA  {residue}" for residue in residues] + [
        "ENDMDL",
        "ATOM      1  CA  TRP A   1",
    ]
    sequence = pdb.read_residue_sequence(
        make_setup_file_df(spark, "frame_0.pdb", "\n".join(records))
    )
    assert collect_sorted_tuples(sequence, "ordinal", "resid", "insertion_code") == [
        (1, 840, ""),
        (2, 12, "B"),
    ]


def test_log_decoding_falls_back_to_gbk_and_drops_invalid_bytes(spark):
    raw_lines = ["  完成\u3000\n".encode(), "失败".encode("gbk") + b"\xff!\x81", None]
    rows = [
        (i, "T", "Hit1", "hbonds", timestamp_at(0), raw)
        for i, raw in enumerate(raw_lines)
    ]
    decoded = collect_sorted_tuples(
        solver_logs.decode_lines(make_spark_table(spark, "solver_logs", rows)),
        "log_id",
        "encoding",
        "message",
    )
    assert decoded == [(0, "utf-8", "  完成"), (1, "gbk", "失败!"), (2, "utf-8", "")]
