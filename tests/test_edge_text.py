import gzip
import os

import pytest

from linkcomp.plans.edge_files import malformed_line_quarantine, parsed_lines

# Dirty edge-list lines made up for the test: (line, expected src, dst, malformed, reason); None = skipped.
LINES = [
    ("# comment", None),
    ("2\t3", (2, 3, False, None)),
    ("3   4 0.5", (3, 4, False, None)),
    ("-1 0", (-1, 0, False, None)),
    (" 5 6", (5, 6, False, None)),
    ("", None),
    ("  # note", None),
    ("\ufeff# header", None),
    ("\ufeff 8 9", (8, 9, False, None)),
    ("3000000000 1", (3000000000, 1, False, None)),
    ("7", (7, None, True, "one_token")),
    ("8,9", (None, None, True, "one_token")),
    ("1.9 2", (None, 2, True, "bad_first")),
    ("+5 007", (5, 7, False, None)),
    ("1 99999999999999999999", (1, None, True, "bad_second")),
    ("１２ 3", (None, 3, True, "bad_first")),
    ("4 5 # trailing comment\r", (4, 5, False, None)),
    ("\t\x0b 6 7 \f", (6, 7, False, None)),
    ("9223372036854775807 -9223372036854775808", (9223372036854775807, -9223372036854775808, False, None)),
]


def lines_df(spark):
    rows = [("f.txt", i + 1, v) for i, (v, _) in enumerate(LINES)]
    rows.append(("f.txt", 2, "2\t3"))  # a re-delivered line
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def test_parse_dirty_lines(spark):
    got = {r.line_no: (r.src, r.dst, r.malformed) for r in parsed_lines(lines_df(spark)).collect()}
    want = {i + 1: exp[:3] for i, (_, exp) in enumerate(LINES) if exp is not None}
    assert got == want


def test_quarantine_reasons(spark):
    got = {r.line_no: (r.value, r.reason) for r in malformed_line_quarantine(lines_df(spark)).collect()}
    want = {i + 1: (v, exp[3]) for i, (v, exp) in enumerate(LINES) if exp is not None and exp[2]}
    assert got == want
