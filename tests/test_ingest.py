from pyspark.sql import functions as F

from adlens.functions.numbers import parse_decimal, parse_double, parse_int
from adlens.schema import AD_LOG_FIELDS, N_FIELDS
from adlens.sources.dictionaries import load_app_dict, load_stopwords
from adlens.sources.logs import rejected_log_lines, split_log_lines, type_log


def test_number_parsing(spark):
    cases = [
        ("12", 12, 12.0), ("+7", 7, 7.0), (" 12", 0, 12.0), ("1.5", 0, 1.5), ("1e3", 0, 1000.0),
        ("2147483648", 0, 2147483648.0), ("", 0, 0.0), ("x", 0, 0.0), ("NaN", 0, 0.0),
        ("inf", 0, 0.0), ("１２", 0, 0.0), ("-0", 0, 0.0), (None, 0, 0.0),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = df.select(parse_int(F.col("v")), parse_double(F.col("v"))).collect()
    assert [(r[0], r[1]) for r in got] == [(c[1], c[2]) for c in cases]


def test_decimal_degrees(spark):
    df = spark.createDataFrame([(" 39.9 ",), ("39,9",), ("1e400",), ("NaN",), ("-73.5",), ("1.5d",)], "v string")
    assert [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()] == [39.9, 0.0, 0.0, 0.0, -73.5, 0.0]


def _line(values: dict[str, str], n: int = N_FIELDS) -> str:
    fields = [values.get(name, "") for name, _ in AD_LOG_FIELDS]
    return ",".join((fields + [""] * n)[:n]) if n <= N_FIELDS else ",".join(fields + ["extra"] * (n - N_FIELDS))


def test_field_count_rules(spark):
    lines = [
        _line({"sessionid": "a"}, 84),
        _line({"sessionid": "b", "mediatype": ""}),
        _line({"sessionid": "c", "mediatype": "3"}, 86),
        "",
        "," * 84,
        _line({"sessionid": "d", "title": '"x,y"'})[: -1],
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    counts = [r.n_fields for r in split_log_lines(df).collect()]
    assert counts == [84, 85, 86, 1, 85, 85]
    assert sorted(r.n_fields for r in rejected_log_lines(df).collect()) == [1, 84]
    typed = {r.sessionid: r for r in type_log(df).collect()}
    assert set(typed) == {"b", "c", "", "d"}
    assert typed["b"].mediatype == 0 and typed["c"].mediatype == 3
    assert typed[""].requestmode == 0 and typed[""].winprice == 0.0


def test_quoted_comma_splits(spark):
    df = spark.createDataFrame([('a,"b,c",d',)], "value string")
    assert split_log_lines(df).first().fields == ["a", '"b', 'c"', "d"]


def test_app_dictionary_last_line_wins(spark):
    lines = spark.createDataFrame(
        [
            (1, "seq\tname\tcat\tmaker\tid\turl\tdesc"),
            (2, "0\tOld\tc\tm\ta1\tu\td"),
            (3, "1\tNews\tc\tm\ta1\tu\td"),
            (4, "2\tShort\tc\tm"),
            (5, ""),
            (6, "3\t\tc\tm\ta2"),
            (7, "4\tTwo words\tc\tm\ta3"),
        ],
        "line_no bigint, value string",
    )
    got = {r.appid: r.appname for r in load_app_dict(lines).collect()}
    assert got == {"id": "name", "a1": "News", "a2": "", "a3": "Two words"}


def test_stopwords_exact(spark):
    lines = spark.createDataFrame([("the",), ("The",), ("the ",), ("the",), ("",)], "value string")
    assert sorted(r.word for r in load_stopwords(lines).collect()) == ["", "The", "the", "the "]
