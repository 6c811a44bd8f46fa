"""Band joins against a brute-force comparison of every value with every band."""

import pytest

from quarry.operators.joins import band_join

# Made-up bands: narrow, wide, overlapping, touching, empty, reversed, incomplete and far from the rest.
BANDS = [(1, 0.0, 1.0), (2, 1.0, 2.0), (3, -50.0, 1000.0), (4, 1.5, 1.75), (5, 3.0, 3.0), (6, 9.0, 4.0),
         (7, None, 5.0), (8, 1e9, 1e9 + 3), (9, 0.0, 2.0), (10, -8.0, -2.0)]
VALUES = [None, -50.0, -8.0, -7.999, -2.0, 0.0, 0.5, 1.0, 1.0, 1.6, 1.75, 2.0, 3.0, 1000.0, 1000.5, 1e9 + 1, 1e12]


@pytest.mark.parametrize("bands", [BANDS, BANDS[:1], [], [(i, i / 7, i / 7 + i % 5) for i in range(500)]])
def test_every_value_meets_its_bands(spark, bands):
    values = spark.createDataFrame(list(enumerate(VALUES)), "id INT, v DOUBLE")
    frame = spark.createDataFrame(bands, "band INT, low DOUBLE, high DOUBLE")
    got = band_join(values, frame, "v", "low", "high")
    assert got.columns == ["id", "v", "band", "low", "high"]
    want = [(i, band) for i, v in enumerate(VALUES) for band, low, high in bands
            if None not in (v, low, high) and low < v <= high]
    assert sorted((r.id, r.band) for r in got.collect()) == sorted(want)
