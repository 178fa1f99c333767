from pyspark.sql import functions as F
from nextoffer.functions import cleaning as cl


def test_parsers_follow_the_extract_rules(spark):
    values = [" 12 ", "NA", "  NA", "N/A", "nan", "None", "null", "", "1e9", "-999999", "12x45", "0.5e3", "1.0", " 1", "2", "28.0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        cl.text_value("v").alias("t"),
        cl.number_value("v").alias("n"),
        cl.key_value("v").alias("k"),
        cl.flag_value("v").alias("f"),
    ).collect()
    got = {r["v"]: r for r in rows}
    assert got[" 12 "]["t"] == "12" and got[" 12 "]["k"] == 12
    for token in ["NA", "  NA", "N/A", "nan", "None", "null", ""]:
        assert got[token]["t"] is None and got[token]["n"] is None
    assert got["1e9"]["n"] == 1e9 and got["1e9"]["k"] is None
    assert got["-999999"]["k"] == -999999
    assert got["12x45"]["k"] is None and got["0.5e3"]["k"] is None and got["0.5e3"]["n"] == 500.0
    assert got["1.0"]["f"] == 1 and got[" 1"]["f"] == 1 and got["2"]["f"] is None
    assert got[None]["t"] is None


def test_dates_reject_impossible_days(spark):
    df = spark.createDataFrame([("2015-02-30",), ("28/02/2016",), ("2016-02-28",), ("",)], "v string")
    got = [r[0] for r in df.select(cl.date_value("v")).collect()]
    assert [str(g) if g else None for g in got] == [None, None, "2016-02-28", None]



def test_usual_flags_are_compared_before_any_text_is_parsed(spark):
    values = ["0", "1", "0.0", "1.0", " 1\t", "1e0", "+0.", "2", "NA", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(cl.flag_value("v").alias("f"), cl.flag_value("v", ("0",)).alias("g"))
    assert [r["f"] for r in df.collect()] == [0, 1, 0, 1, 1, 1, 0, None, None, None, None]
    assert df.first()["g"] is None
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.index(" IN ") < plan.index("regexp_extract")


def test_only_decimal_numbers_are_numbers(spark):
    want = {"-5": -5.0, "+.5": 0.5, "5.": 5.0, "1e3": 1000.0, "0x1p3": None, "0X1.8P1": None, "1d": None, "2f": None, "Infinity": None,
            "1e400": None, "1 2": None, "1,5": None, "-": None, "\x011": None, "1\x01": None, "1-2": None, "1_0": None, "--1": None}
    df = spark.createDataFrame([(v,) for v in want], "v string")
    assert {r["v"]: r["n"] for r in df.select("v", cl.parse_number(F.col("v")).alias("n")).collect()} == want
