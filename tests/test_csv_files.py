"""CSV exchange: text and numbers come back unchanged, headers are matched by name."""

import datetime as dt
import os

import pytest

from labelbench.plans import enrichment
from labelbench.sources.csv_files import export_csv, load_csv, load_exported
from labelbench.sources.tables import MissingColumnsError

SCHEMA = enrichment.EVALUATED_SCHEMA
# Made up for the test: text that careless CSV readers damage.
TEXTS = ["a,b", 'say "hi"', '"', "back\\slash\\", '\\"', "two\nlines", "two\r\nlines", "\r", "  outer  ", "\t", "nan", "NULL",
         "0012", "", None, "José 😀", "#x", "a;b", "'", "\n"]


def _rows():
    at = dt.datetime(2025, 3, 30, 1, 30, 0, 123456)
    for i, text in enumerate(TEXTS):
        row = dict.fromkeys(SCHEMA.names, text)
        row |= {"record_id": i, "provider": "p", "origin": ["x/y", "", "ü=1"][i % 3], "api_accuracy": None if i % 2 else 2**60 + i,
                "api_samples": i, "api_confidence": 0.1 + i / 3, "api_scale": None, "evaluated_at": at, "gender_infered": "u"}
        yield tuple(row[n] for n in SCHEMA.names)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_round_trip_keeps_every_value(spark, scratch):
    rows = list(_rows())
    want = [tuple("" if v is None and f.dataType.typeName() == "string" else v for v, f in zip(r, SCHEMA.fields)) for r in rows]
    export_csv(spark.createDataFrame(rows, SCHEMA), scratch + "/one")
    once = load_exported(spark, scratch + "/one", SCHEMA)
    assert _sorted(once) == want
    export_csv(once, scratch + "/two")
    assert _sorted(load_exported(spark, scratch + "/two", SCHEMA)) == want


def test_columns_are_found_by_name(spark, scratch):
    with open(scratch + "/other.csv", "w", encoding="utf-8") as file:
        file.write("gender,full_name,last_name,middle_name,first_name,record_id\nf,ann roe,roe,,ann,7\n")
    [row] = load_csv(spark, scratch + "/other.csv", SCHEMA).collect()
    assert (row.record_id, row.first_name, row.middle_name, row.gender, row.api_samples) == (7, "ann", "", "f", None)
    with open(scratch + "/short.csv", "w", encoding="utf-8") as file:
        file.write("record_id,first_name\n7,ann\n")
    with pytest.raises(MissingColumnsError):
        load_csv(spark, scratch + "/short.csv", SCHEMA)


def test_folders_with_one_header_share_a_scan(spark, scratch):
    export_csv(spark.createDataFrame(list(_rows()), SCHEMA), scratch + "/all")
    folder = scratch + "/all/provider_folder=other/origin_folder=o"
    os.makedirs(folder)
    with open(folder + "/a.csv", "w", encoding="utf-8") as file:
        file.write("gender,full_name,last_name,middle_name,first_name,record_id\nf,ann roe,roe,,ann,99\n")
    got = load_exported(spark, scratch + "/all", SCHEMA)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
    assert sorted(r.record_id for r in got.collect()) == [*range(len(TEXTS)), 99]
    assert got.where("record_id = 99").first().last_name == "roe"
    with open(folder + "/b.csv", "w", encoding="utf-8") as file:
        file.write("record_id,first_name\n7,ann\n")
    with pytest.raises(MissingColumnsError):
        load_exported(spark, scratch + "/all", SCHEMA)


def test_whole_table(spark, odd_dir):
    got = enrichment.csv_exchange(spark, odd_dir)
    want = enrichment._evaluated(spark, odd_dir).select(SCHEMA.names)
    want = want.fillna("", [f.name for f in SCHEMA.fields if f.dataType.typeName() == "string"])
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
