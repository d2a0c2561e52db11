from dwell.functions.columns import parse_whole_int


def test_whole_numbers_are_exact(spark):
    whole = {"25": 25, "25.0": 25, "2.5e1": 25, "-0": 0, "0.000": 0, "0e-5": 0, "2500e-2": 25, "2147483647": 2147483647, "25.": 25}
    broken = ["1e-30", "25.0000000000000000000001", "25.5", "2.5", "2.55e1", "25e-1", "2147483648", "NaN", "", None]
    frame = spark.createDataFrame([(t,) for t in [*whole, *broken]], "t string")
    got = {r[0]: r[1] for r in frame.select("t", parse_whole_int(frame.t)).collect()}
    assert got == whole | dict.fromkeys(broken)
