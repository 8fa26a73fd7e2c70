"""Readers: malformed feed lines, geolocation CSVs with a preamble, snapshot markers."""

import os
import tempfile

import pytest

from trapline import schemas
from trapline.sources import feeds, geo_csv


def test_malformed_json_lines_become_rows(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    with open(os.path.join(folder, "feed.json"), "w") as f:
        f.write('{"event_id": 1, "msg_type": 2, "ip": "1.2.3.4", "user": "a"}\n')
        f.write('{"event_id": 2, "ip": \n')
        f.write('{"event_id": 1, "msg_type": 2, "ip": "1.2.3.4", "user": "a"}\n')
    rows = feeds.read_events(spark, folder).orderBy("event_id").collect()
    assert [(r["event_id"], r["reject_reason"]) for r in rows] == [(None, "malformed"), (1, None), (1, None)]


def _write(folder, name, lines, encoding="latin-1"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding) as f:
        f.write("\n".join(lines) + "\n")


def test_location_csv_keeps_text_and_nulls_empty_codes(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    _write(folder, "loc.csv", ["Copyright note", "locId,country,region,city,postalCode,latitude,longitude,metroCode,areaCode",
                               '2,"NA","01","Évry","",48.6,2.4,,'])
    row = geo_csv.load_locations(spark, folder).first()
    assert tuple(row) == (2, "NA", "01", "Évry", "", 48.6, 2.4, None, None)


def test_blocks_csv_fails_on_a_third_non_data_line(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    _write(folder, "blocks.csv", ["Copyright", "startIpNum,endIpNum,locId", "1,2,3", "1,2,3", "oops,4,5"])
    with pytest.raises(geo_csv.BadGeoFile):
        geo_csv.load_blocks(spark, folder).collect()
    ok = tempfile.mkdtemp(dir="/tmp")
    _write(ok, "blocks.csv", ["Copyright", "startIpNum,endIpNum,locId", "1,2,3", "1,2,3"])
    assert [tuple(r) for r in geo_csv.load_blocks(spark, ok).collect()] == [(1, 2, 3), (1, 2, 3)]


def test_csv_parts_may_each_have_a_preamble_and_doubled_quotes(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    for part in (1, 2):
        _write(folder, f"part{part}.csv", ["Copyright", "locId,country", f'{part},"FR","","He said ""hi""",,1.5,2.5,,'])
    rows = geo_csv.load_locations(spark, folder).orderBy("loc_id").collect()
    assert [(r["loc_id"], r["region"], r["city"], r["postal_code"]) for r in rows] == [(1, "", 'He said "hi"', None), (2, "", 'He said "hi"', None)]


def test_countries_gain_the_catch_all_code_once(spark):
    with_o1 = spark.createDataFrame([("O1", "Other"), ("FR", "France ")], schemas.COUNTRIES)
    without = spark.createDataFrame([("FR", "France ")], schemas.COUNTRIES)
    assert sorted(tuple(r) for r in geo_csv.load_countries(with_o1).collect()) == [("FR", "France "), ("O1", "Other")]
    assert sorted(tuple(r) for r in geo_csv.load_countries(without).collect()) == [("FR", "France "), ("O1", "Other Country")]
