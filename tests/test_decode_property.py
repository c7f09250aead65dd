"""The Spark decoder agrees with a plain-Python statement of the line rules on generated lines."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from haulstream.functions.codec import accepts, reject_reason
from haulstream.schemas import TRAFFIC_FIELDS, TRUCK_FIELDS

LIMITS = {"int": 2**31, "bigint": 2**63}


def python_reason(value, fields):
    if value is None:
        return "null_value"
    parts = value.split("|")
    if len(parts) != len(fields):
        return "field_count"
    if "" in parts:
        return "empty_field"
    for token, (_, kind) in zip(parts, fields):
        if kind in LIMITS:
            if not re.fullmatch(r"-?[0-9]+", token) or not -LIMITS[kind] <= int(token) < LIMITS[kind]:
                return "bad_number"
        elif kind == "double" and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", token):
            return "bad_number"
    return None


# Token pieces for generated lines, broken ones included; all made up for the test.
TOKENS = ["0", "7", "-12", "007", "2147483647", "2147483648", "-2147483648", "99999999999", "9223372036854775807",
          "9223372036854775808", "40.5", "-0.25", "1.", ".5", "1e3", " 5", "5 ", "6\r", "NaN", "sixty", "Normal",
          "normal", "A B", "é", "", "３"]


def generated_lines(fields, n, seed):
    rnd = random.Random(seed)
    lines = [None, ""]
    for _ in range(n):
        count = len(fields) + rnd.choice([0, 0, 0, 0, -1, 1])
        lines.append("|".join(rnd.choice(TOKENS) for _ in range(max(count, 1))))
    return lines


def test_decoder_matches_python_rules(spark):
    for fields, seed in ((TRAFFIC_FIELDS, 1), (TRUCK_FIELDS, 2)):
        lines = generated_lines(fields, 3000, seed)
        df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
        got = df.select("i", reject_reason(F.col("value"), fields).alias("r"),
                        accepts(F.col("value"), fields).alias("ok")).collect()
        for row in got:
            expected = python_reason(lines[row["i"]], fields)
            assert row["r"] == expected, (lines[row["i"]], row["r"], expected)
            assert row["ok"] == (expected is None)
