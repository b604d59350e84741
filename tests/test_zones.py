import json
import re

import pytest
from castlight.sources.jdbc import range_predicates

TYPES = {"POINT": "Point", "LINESTRING": "LineString", "POLYGON": "Polygon",
         "MULTIPOINT": "MultiPoint", "MULTILINESTRING": "MultiLineString",
         "MULTIPOLYGON": "MultiPolygon"}


def brute_geometry(wkt):
    """A plain recursive-descent reading of 2-D WKT, for comparison."""
    if wkt is None:
        return None
    m = re.match(r"\s*([A-Za-z]+)\s*(.*?)\s*$", wkt, re.S)
    kind, rest = m.group(1).upper(), m.group(2)
    if rest.upper() == "EMPTY":
        return {"type": TYPES[kind], "coordinates": []}
    pos = 0

    def parse():
        nonlocal pos
        while rest[pos].isspace():
            pos += 1
        if rest[pos] == "(":
            pos += 1
            items = [parse()]
            while True:
                while rest[pos].isspace():
                    pos += 1
                if rest[pos] == ",":
                    pos += 1
                    items.append(parse())
                else:
                    assert rest[pos] == ")"
                    pos += 1
                    return items
        nums = re.match(r"\s*(\S+?)\s+([^\s,()]+)", rest[pos:])
        pos += nums.end()
        return [float(nums.group(1)), float(nums.group(2))]

    coords = parse()
    if kind == "POINT":
        coords = coords[0]
    if kind == "MULTIPOINT":
        coords = [c[0] if isinstance(c[0], list) else c for c in coords]
    return {"type": TYPES[kind], "coordinates": coords}


@pytest.mark.parametrize("lo,hi,n", [(1, 100, 7), (5, 5, 4), (1, 20000, 8), (-3, 3, 2)])
def test_range_predicates_cover_each_key_once(spark, lo, hi, n):
    keys = spark.range(lo - 5, hi + 6).withColumnRenamed("id", "zone_id")
    keys = keys.unionByName(spark.createDataFrame([(None,)], "zone_id long"))
    total = 0
    for pred in range_predicates("zone_id", lo, hi, n):
        total += keys.where(pred).count()
    assert total == keys.count()


def _bytes_read(spark) -> int:
    return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
