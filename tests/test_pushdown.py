"""Range filters reach the Parquet scan and keep their results."""

import pytest

from marketlens.operators import filters as flt
from marketlens.plans import jobs


@pytest.mark.parametrize("name", ["filter_range", "filter_listings", "browse_listings"])
def test_ranges_reach_the_scan(spark, data_root, name):
    folder = f"{data_root}/odd"
    ranges = flt.ListingFilters(price=(10.0, 50.0))
    options = {} if name == "filter_range" else {"filters": ranges}
    found = getattr(jobs, name)(spark, folder, **options)
    plan = found._jdf.queryExecution().toString()
    assert "LessThanOrEqual(price,50.0)" in plan.split("PushedFilters")[1]
    if name != "browse_listings":
        prices = jobs.listings(spark, folder).select("listing_id", "price").collect()
        want = sorted(r.listing_id for r in prices if r.price is not None and 10 <= r.price <= 50)
        assert want and sorted(r.listing_id for r in found.collect()) == want
