from pyspark.sql import functions as F

from encore.functions import dot, field, has_fields, int32, java_double, java_hash, jtrim, split_fields


def test_java_hash_matches_string_hashcode(spark):
    # Known values of Java's String.hashCode.
    cases = {"": 0, "u1": 3676, "u2": 3677, "u3": 3678, "u9": 3684, "muse": 3363322, "portishead": 504932811,
             "radiohead": -969642917, "björk": 93902951, "坂本龍一": 692139453, "a\U0001F600": 1866116,
             "polygenelubricants": -2147483648, "Aa": 2112, "BB": 2112}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.h for r in df.select("s", java_hash("s").alias("h")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_trim_removes_control_and_space_only(spark):
    # Strings padded with control characters, made up for the test.
    df = spark.createDataFrame([(" \t\r x y \x00",), ("\xa0x\xa0",), ("",), (None,)], "s string")
    assert [r.t for r in df.select(jtrim("s").alias("t")).collect()] == ["x y", "\xa0x\xa0", "", None]


def test_int32_is_strict(spark):
    texts = ["42", "0042", "000", "-12", "+7", "2147483647", "-2147483648", "2147483648", "x", "1.5", "", " 4", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(int32(F.col("s")).alias("v")).collect()]
    assert got == [42, 42, 0, -12, 7, 2147483647, -2147483648, None, None, None, None, None, None]


def test_java_double_literals(spark):
    texts = ["7.5", " 3 ", "NaN", "-Infinity", "1e3", "1.5d", ".5", "1,5", "", "inf", "nan", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(java_double(F.col("s")).alias("v")).collect()]
    assert got[:2] == [7.5, 3.0]
    assert got[2] != got[2]
    assert got[3:7] == [float("-inf"), 1000.0, 1.5, 0.5]
    assert got[7:] == [None] * 5


def test_split_keeps_positions_and_counts_trailing_empties(spark):
    df = spark.createDataFrame([("a\t\tb\t4",), ("a\tb\t\t",), ("a\tb\tc\t\t5",), ("",)], "s string")
    f = split_fields("s", "\t")
    rows = df.select(field(f, 2).alias("f2"), has_fields(f, 4).alias("four"), has_fields(f, 3).alias("three")).collect()
    assert [(r.f2, r.four, r.three) for r in rows] == [("b", True, True), ("", False, False),
                                                       ("c", True, True), (None, False, False)]


def test_a_dot_product_written_out_is_the_same_and_needs_no_array_loops(spark):
    vectors = [[0.1, 0.7, -3.3], [0.3, 1e-9, 2.5], [1.5, 2.5], [0.25], [], [None, 1.0, 2.0], None]
    pairs = spark.createDataFrame([(a, b) for a in vectors for b in vectors], "a array<float>, b array<float>")
    both = pairs.select(dot("a", "b").alias("looped"), dot("a", "b", 3).alias("written"))
    assert [r.looped for r in both.collect()] == [r.written for r in both.collect()]
    assert "lambda" not in both.select("written")._jdf.queryExecution().executedPlan().toString()
