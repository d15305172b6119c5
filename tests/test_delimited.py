"""Positional CSV parsing: quoting, empty fields, type rules and reject reasons.

Every line here is made up for the test, including the deliberately broken
ones.
"""

import pytest

from seasonstats.plans import loads
from seasonstats.sources.delimited import BATTING_LAYOUT, PEOPLE_LAYOUT, parse_lines

GOOD = "abc01,1990,1,ABC,AL,150,500,80,150,30,5,20,90,10,4,60,70,3,5,2,5,9"


def _parse(spark, layout, *lines):
    rows = [(f"d/{layout.kind}/f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    return parse_lines(df, layout).orderBy("line_no").collect()


@pytest.mark.parametrize("line,reason", [
    (GOOD, None),
    (GOOD + "\r", None),
    ("", "field_count"),
    ("abc01,1990,1,ABC", "field_count"),
    (GOOD + ",", "field_count"),
    ("," + GOOD.split(",", 1)[1], "empty_key"),
    ("abc01,,1,ABC,AL,150,500,80,150,30,5,20,90,10,4,60,70,3,5,2,5,9", "empty_key"),
    (GOOD.replace(",500,", ",12a,"), "bad_value"),
    (GOOD.replace(",500,", ",3.0,"), "bad_value"),
    (GOOD.replace(",500,", ", 12,"), "bad_value"),
    (GOOD.replace(",500,", ",99999999999,"), "bad_value"),
    (GOOD.replace(",500,", ",-4,"), None),
    ("x" * 3000, "field_count"),
])
def test_batting_acceptance(spark, line, reason):
    (row,) = _parse(spark, BATTING_LAYOUT, line)
    assert row.reason == reason
    if reason is None:
        assert row.playerid == "abc01" and row.games == 150


def test_empty_is_null_and_text_is_exact(spark):
    line = 'ab c,1871,1," X,Y",NA,16,55,8,10,4,0,0,4,1,,8,3,,0,,,'
    (row,) = _parse(spark, BATTING_LAYOUT, line)
    assert row.reason is None
    assert (row.playerid, row.teamid, row.lgid) == ("ab c", " X,Y", "NA")
    assert row.cs is None and row.gidp is None and row.sb == 1


def test_people_quotes_dates_and_weights(spark):
    base = ['p1', '1905', '2', '10', 'P.R.', 'Ontario', 'New Ñoro  ', '', '', '', '', '', '',
            'Kaka', 'Gareberg', '"Kaka ""Dutch"", Jr."', '195.5', '6-2', 'R', 'R',
            '1932-09-02', '1932-09-02', '', 'p1']
    ok = ",".join(base)
    bad_date = ok.replace("1932-09-02,1932-09-02", "1987-02-30,1932-09-02")
    us_date = ok.replace("1932-09-02,1932-09-02", "04/12/1987,1932-09-02")
    bad_weight = ok.replace(",195.5,", ",heavy,")
    rows = _parse(spark, PEOPLE_LAYOUT, ok, bad_date, us_date, bad_weight)
    assert [r.reason for r in rows] == [None, "bad_value", "bad_value", "bad_value"]
    first = rows[0]
    assert first.namegiven == 'Kaka "Dutch", Jr.'
    assert first.birthcity == "New Ñoro  "
    assert first.weight == 195.5 and first.height == "6-2"
    assert str(first.debut) == "1932-09-02"


def test_headers_are_skipped_whatever_their_names(spark):
    rows = [("d/batting/a.csv", 1, "player_id,year,stint"), ("d/batting/a.csv", 2, GOOD),
            ("d/people/P.csv", 1, "﻿playerID,birthYear"), ("d/batting/b.csv", 1, "junk")]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    mapped = loads.mapped_stints(lines).collect()
    assert [(r.path, r.line_no) for r in mapped] == [("d/batting/a.csv", 2)]
    summary = {r.path: r for r in loads.file_summary(lines).collect()}
    assert summary["d/batting/a.csv"].header_style == "snake"
    assert summary["d/people/P.csv"].header_style == "camel"
    assert summary["d/batting/b.csv"].header_style == "other"
    assert summary["d/batting/a.csv"].accepted == 1 and summary["d/people/P.csv"].data_lines == 0


def test_real_delivery_reject_counts_add_up(spark, medium):
    lines = loads.read_source(spark, medium, "csv_lines")
    summary = loads.file_summary(lines).collect()
    rejects = loads.all_rejects(lines).count()
    assert sum(r.rejected for r in summary) == rejects
    assert all(r.accepted + r.rejected == r.data_lines for r in summary)


def test_positional_csv_files_from_storage(spark, tmp_path):
    from seasonstats.sources.delimited import read_positional_csv

    # A made-up delivery file with a header, a quoted comma, a short line and a bad count.
    text = "\n".join([
        "player_id,year,stint,team_id,league_id,g,ab,r,h,double,triple,hr,rbi,sb,cs,bb,so,ibb,hbp,sh,sf,g_idp",
        GOOD,
        'q01,1991,1,"A,B",NA,1,2,,1,0,0,0,0,0,0,0,0,0,0,0,,0',
        "short01,1991,1",
        GOOD.replace(",500,", ",12a,"),
    ])
    path = tmp_path / "Batting.csv"
    path.write_text(text + "\n")
    rows = read_positional_csv(spark, str(path), BATTING_LAYOUT).collect()
    by_reason = sorted((r.reason or "ok", r.playerid) for r in rows)
    assert by_reason == [("bad_value", None), ("field_count", None), ("ok", "abc01"), ("ok", "q01")]
    q = next(r for r in rows if r.playerid == "q01")
    assert q.teamid == "A,B" and q.lgid == "NA" and q.runs is None and q.sf is None


def test_metric_projection_names_its_column(spark):
    from seasonstats.plans.seasons import metric

    df = spark.createDataFrame([("p", 1990, 10, 40)], "playerid string, yearid int, hits int, ab int")
    out = metric(df, "batting_avg")
    assert out.columns == ["playerid", "yearid", "batting_avg"] and out.first().batting_avg == 0.25
    with pytest.raises(ValueError):
        metric(df, "nope")
