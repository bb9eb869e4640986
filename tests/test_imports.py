"""Readers of files: location exports cut anywhere, and folders of track files in three formats."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from trailhead.sources.exports import read_location_exports


def record(r: random.Random) -> dict:
    """A made-up fix whose texts hold quotes, braces and backslashes."""
    text = lambda: "".join(r.choices('0123{}[]",\\ é', k=r.randint(0, 6)))
    seen = [{"timestampMs": text(), "activity": [{"type": text(), "confidence": r.randint(0, 99)} for _ in range(r.randint(0, 2))]} for _ in range(r.randint(0, 2))]
    full = {"timestampMs": text(), "latitudeE7": r.randint(-9, 9), "longitudeE7": 0, "accuracy": None, "altitude": r.randint(0, 9), "activity": seen}
    keys = r.sample(list(full), r.randint(1, len(full)))
    return {k: full[k] for k in keys}


@pytest.mark.parametrize("block", ["40b", "300b", "128m"])
def test_exports_are_read_whole_from_blocks_of_any_size(spark, scratch, block):
    r = random.Random(7)
    folder = Path(scratch.removeprefix("file:"))
    expected = []
    for name, indent, n in (("a b+%25", None, 60), ("é", 3, 25), ("none", None, 0), ("one", 1, 1)):
        records = [record(r) for _ in range(n)]
        (folder / f"{name}.json").write_text(json.dumps({"locations": records}, indent=indent, ensure_ascii=indent == 3))
        fields = ("timestampMs", "latitudeE7", "longitudeE7", "accuracy", "altitude", "verticalAccuracy", "activity")
        expected += [json.dumps([f"{name}.json", *(x.get(f) for f in fields)]) for x in records]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = read_location_exports(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    plain = lambda x: x.asDict(recursive=True) if hasattr(x, "asDict") else x
    found = [json.dumps([[plain(o) for o in v] if isinstance(v, list) else v for v in row]) for row in found]
    assert sorted(found) == sorted(expected)


GPX = '<g:gpx xmlns:g="http://www.topografix.com/GPX/1/1"><g:trk><g:trkseg>{}</g:trkseg></g:trk></g:gpx>'
PLACE = "<Position><LatitudeDegrees>{}</LatitudeDegrees><LongitudeDegrees>2</LongitudeDegrees></Position>"
POINT = "<Trackpoint><Time>2020-01-01T00:00:0{}Z</Time>{}</Trackpoint>"
