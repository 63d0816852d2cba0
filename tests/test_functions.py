"""Edge cases of the column rules: prices, descriptions, floors, directions, scores."""

from __future__ import annotations
from roomflow.functions.scoring import amenity_points, monthly_cost
from roomflow.functions.text import floor_level, translate_direction, validate_direction


def test_floor_levels(spark):
    floors = ["2", "3층", "14", "15층", "옥탑방", "반지층", "고층", None, "0", "B1"]
    df = spark.createDataFrame([(f,) for f in floors], "floor string")
    got = [r[0] for r in df.select(floor_level("floor")).collect()]
    assert got == ["저", "중", "중", "고", "옥탑", "반지하", "기타", "기타", None, None]


def test_directions(spark):
    df = spark.createDataFrame([("SE",), ("X",), ("se",), ("S ",), (None,), ("동남",)], "d string")
    got = [tuple(r) for r in df.select(translate_direction("d"), validate_direction("d")).collect()]
    assert got == [("남동", ""), (None, ""), (None, ""), (None, ""), (None, None), (None, "")]


def test_monthly_cost_example(spark):
    df = spark.createDataFrame([(1200, 50)], "deposit long, rent long")
    assert df.select(monthly_cost()).first()[0] == 55.0


def test_amenity_points_bounds(spark):
    cols = ("market_count long, subway_count long, restaurant_count long, nearest_store_distance long, "
            "nearest_cafe_distance long, hospital_count long, direction string")
    df = spark.createDataFrame([(1, 1, 20, 0, 100, 20, "남동"), (0, 0, 0, None, None, None, "북서"),
                                (None, None, None, None, None, None, None), (0, 0, 6, 301, 501, 9, "동")],
                               cols)
    assert [r[0] for r in df.select(amenity_points()).collect()] == [21, -3, 0, 5]


def _geohash_reference(lat: float, lon: float, length: int) -> str:
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even, ch, n = 0, [], True, 0, 0
    while len(out) < length:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bit = lon >= mid
            lon_lo, lon_hi = (mid, lon_hi) if bit else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bit = lat >= mid
            lat_lo, lat_hi = (mid, lat_hi) if bit else (lat_lo, mid)
        ch = (ch << 1) | int(bit)
        even = not even
        n += 1
        if n == 5:
            out.append(alphabet[ch])
            ch, n = 0, 0
    del bits
    return "".join(out)


def test_conform_types_lenient_and_strict(spark):
    import pytest
    from pyspark.sql import types as T
    from roomflow.sources.tables import conform_types
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([("12",), ("x",)], "a string")
    assert [tuple(r) for r in conform_types(df, schema).collect()] == [(12, None), (None, None)]
    with pytest.raises(Exception):
        conform_types(df, schema, strict=True).collect()


def _deposit_rule(title):
    import re
    if title is None or "/" not in title:
        return None
    left = title.split("/", 1)[0] + "만"
    return sum(int(m.group(1)) * (10_000 if m.group(2) == "억" else 1)
               for m in re.finditer(r"([0-9]+)(억|만)", left))


def _rent_rule(title):
    if title is None or "/" not in title:
        return None
    right = title.split("/", 1)[1].strip(" ")
    return int(right) if right.isascii() and right.lstrip("+-").isdigit() else None


def test_district_and_floor_rules_on_random_texts(spark):
    import random
    import re
    from roomflow.functions.text import assign_district, label_floor
    from roomflow.settings import DISTRICTS
    rng = random.Random(7)
    words = list(DISTRICTS) + ["서울시", "인천광역시", "분당구", "동", " ", "중", "구"]
    addresses = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 4))) for _ in range(300)]
    floors = ["3", "3층", "12", "반지층", "옥탑", "옥탑방", "고층", "중층", "저층", "B1", "0", "4\n", " 5", "15층"]
    rows = [(a, rng.choice(floors + [None])) for a in addresses]
    df = spark.createDataFrame(rows, "address string, floor string")
    out = df.select("address", "floor", assign_district("address").alias("d"),
                    floor_level("floor").alias("lvl"), label_floor("floor").alias("lab")).collect()
    for r in out:
        want = next((n for n in DISTRICTS if n in r.address), "기타")
        assert r.d == want
        f = r.floor
        if f is None:
            assert r.lvl == "기타" and r.lab is None
            continue
        if "옥탑" in f:
            lvl = "옥탑"
        elif "반지" in f:
            lvl = "반지하"
        elif any(c in f for c in "저중고"):
            lvl = "기타"
        else:
            text = f.replace("층", "") if f.endswith("층") else f
            n = int(text.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else None
            lvl = None if n is None or n < 1 else "저" if n <= 2 else "중" if n <= 14 else "고"
        assert r.lvl == lvl, f
        lab = ("반지하" if "반지층" in f else f + "층" if re.fullmatch(r"[0-9]+", f)
               else "옥탑방" if f == "옥탑" else f)
        assert r.lab == lab, f
