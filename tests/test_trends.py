import math

from obsgrid.plans.products import store_trend_maps
from tests.builders import row
from tests.compare import assert_rows


def test_trend_is_robust_to_seasonality_gaps_and_outliers(raw, tmp_path):
    january_values = {2001: 10, 2002: 11, 2003: 90, 2005: 14}
    july_values = {2001: 70, 2004: 73, 2005: 73}
    rows = [
        row(when=f"{year}-{month}-01T00:00:00", dry_bulb=value)
        for month, values in ((1, january_values), (7, july_values), (9, {2002: -40}))
        for year, value in values.items()
    ]
    trends_df = store_trend_maps(raw([*rows, row(lat=5, dry_bulb=1)]), str(tmp_path))
    # The nine pairwise slopes are -38, 0, 0.75, 1, 1, 1, 1, 40 and 79.
    variance = (4 * 3 * 13 + 3 * 2 * 11) / 18
    assert_rows(
        trends_df,
        [("DryBulbTemperature", 40.5, -74.25, 9, 1, 7, 1, 6 / math.sqrt(variance))],
    )
    assert (tmp_path / "trends/field=DryBulbTemperature").is_dir()
