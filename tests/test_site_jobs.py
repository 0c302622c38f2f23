"""Site exports from made-up files, and site comparisons against pandas."""

from __future__ import annotations

import csv
import io

import numpy as np
import pandas as pd
import pytest

from cohortlab.plans import site_jobs
from cohortlab.plans.inputs import DIAGNOSIS_NAMES
from cohortlab.sources.site_exports import read_exports, records
from cohortlab.sources.tables import read_table

COLUMNS = {"RID": "bigint", "MMSE": "double", "REMARK": "string"}


def test_records_match_the_csv_module():
    text = '\ufeffa,b\r\n"x, ""y""\r\nz",1\n\n,\n"",é\r\n x , "q"\nlast,"2"'
    assert [fields for fields, _ in records(text)] == [row for row in csv.reader(io.StringIO(text[1:], newline="")) if row]


def test_broken_records_are_kept_apart(spark):
    files = [
        (1, "a.csv", 'REMARK,RID,EXTRA,MMSE\nfine,7,x,-1.5\n"a ""b""\nc",8,,NA\nshort,9\n"text" after,10,x,1\n'
                     'word,ten,x,2\n,11,x,.5\n"open,12,x\n13'),
        (2, "b.csv", "RID\r\n1\r\n\r\n99999999999999999999"), (3, "empty.csv", ""), (4, "header.csv", "RID,MMSE\n"), (5, "null.csv", None),
        (6, "index.csv", ",RID\n1,5")]
    got = read_exports(spark.createDataFrame(files, "file_id long, file_name string, content string"), COLUMNS)
    assert [tuple(r)[2:] for r in got.where("file_id = 1").orderBy("record").collect()] == [
        (1, 7, -1.5, "fine", None, None), (2, 8, None, 'a "b"\nc', None, None), (3, None, None, None, "fields", "short,9"),
        (4, None, None, None, "fields", '"text" after,10,x,1'), (5, None, 2.0, "word", "value", "word,ten,x,2"),
        (6, 11, 0.5, None, None, None), (7, None, None, None, "fields", '"open,12,x\n13')]
    assert [(r.file_id, r.record, r.RID, r.problem) for r in got.where("file_id > 1").orderBy("file_id", "record").collect()] == [
        (2, 1, 1, None), (2, 2, None, "value"), (6, 1, 5, None)]


def test_import_writes_sound_and_broken_records(spark, small_dir, tmp_path):
    found = site_jobs.import_site_exports(spark, small_dir, str(tmp_path / "out"))
    sound, broken = (spark.read.parquet(str(tmp_path / "out" / name)) for name in ("visits", "broken"))
    assert sound.count() + broken.count() == found.count() > 0 and broken.where("raw_text IS NULL").isEmpty()
    assert found.where("problem IS NULL").count() == sound.count() > 10 * broken.count()


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    df = read_table(spark, small_dir, "visit_records").toPandas()
    return df[df["DX"].isin(DIAGNOSIS_NAMES)]


def test_site_monitoring(spark, small_dir, frame):
    got = site_jobs.site_monitoring(spark, small_dir).toPandas().set_index(["SITE", "measure"])
    assert got.index.is_unique and set(got.index.get_level_values(0)) == set(frame["SITE"])
    for site in frame["SITE"].unique()[:12]:
        own, others = frame[frame["SITE"] == site], frame[frame["SITE"] != site]
        for measure in ("MMSE", "FDG", "MOCA"):
            row = got.loc[(site, measure)]
            values = own[own[measure].notna()]
            means = others.groupby("DX")[measure].mean()
            assert row["visits"] == len(own) and np.isclose(row["missing_rate"], own[measure].isna().mean())
            assert np.isclose(row["missing_elsewhere"], others[measure].isna().mean())
            assert np.isclose(row["mean"], values[measure].mean(), equal_nan=True)
            assert np.isclose(row["expected"], values["DX"].map(means).mean() if len(values) else np.nan, equal_nan=True)


def test_progression_rates(spark, small_dir, frame):
    dates = frame["EXAMDATE"].str.extract(r"(\d{4})\D(\d{1,2})\D(\d{1,2})")
    day = pd.to_datetime(dates[0] + "-" + dates[1] + "-" + dates[2], errors="coerce", format="%Y-%m-%d")
    rows = frame.assign(day=day).dropna(subset="day").sort_values(["RID", "day", "row_id"]).drop_duplicates(["RID", "day"], keep="last")
    rows["next"], rows["until"] = rows.groupby("RID")["DX"].shift(-1), rows.groupby("RID")["day"].shift(-1)
    steps = rows.dropna(subset="until")
    years = (steps["until"] - steps["day"]).dt.days.groupby(steps["DX"]).sum() / 365.25
    got = site_jobs.progression_rates(spark, small_dir).collect()
    assert len(got) == 6
    for row in got:
        moves = ((steps["DX"] == row.from_dx) & (steps["next"] == row.to_dx)).sum()
        assert row.moves == moves and np.isclose(row.years, years[row.from_dx]) and np.isclose(row.rate, moves / years[row.from_dx])
