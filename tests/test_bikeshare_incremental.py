"""Monthly loads end with the same tables as one load of everything."""

import datetime as dt
import random
from collections import Counter

import pytest

from lakeloom.plans import bikeshare, bikeshare_incremental
from lakeloom.plans.bikeshare_incremental import MonthlyStar
from lakeloom.tables import read_table


def rows(frame, *left_out):
    return Counter(map(str, frame.drop(*left_out).select(sorted(set(frame.columns) - set(left_out))).collect()))


@pytest.mark.parametrize(("folder", "steps"), [("sf0.001", [(2021, 3), (2021, 4), (2022, 2)]), ("odd", [(2020, 5), (2022, 9)])])
def test_months_add_up_to_the_whole(spark, data_dir, folder, steps, monkeypatch):
    root = f"{data_dir}/{folder}"
    sources = {name: read_table(spark, root, name) for name in ("riders", "stations", "trips", "payments")}
    database = f"monthly_{random.randrange(10 ** 9)}"
    kept = {}
    for year, month in steps:
        assert MonthlyStar(spark, database).load(sources, dt.date(year, month, 1)) > 0
        assert MonthlyStar(spark, database).load(sources, dt.date(year, month, 1)) == 0
        stored = {r["ride_id"]: r for r in MonthlyStar(spark, database).table("trips").collect()}
        assert all(stored[i] == r for i, r in kept.items()) and min(stored.keys() - kept.keys(), default=1) > max(kept, default=0)
        kept = stored

    # A load that stops before its months are recorded leaves no trace.
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(bikeshare_incremental, "assign_serial_ids", stop)
        with pytest.raises(InterruptedError):
            MonthlyStar(spark, database).load(sources)
    star = MonthlyStar(spark, database)
    assert star.table("trips").count() == len(kept)
    assert star.load(sources) > 0

    whole = bikeshare.BikeshareStar.from_folder(spark, root)
    assert rows(star.table("trips"), "ride_id") == rows(whole.trip_fact, "ride_id")
    assert star.table("trips").select("ride_id").distinct().count() == star.table("trips").count()
    assert rows(star.table("payments"), "pay_ride_id") == rows(whole.payment_fact, "pay_ride_id")
    for name, frame in (("dates", whole.date_dim), ("riders", whole.rider_dim), ("stations", whole.station_dim)):
        assert rows(star.table(name)) == rows(frame)
    riders = {r["rider_id"] for r in sources["riders"].collect()}
    unknown = {r["table_name"]: r["rows"] for r in star.waiting().collect()}
    assert unknown["payments"] == len({tuple(r) for r in sources["payments"].collect() if r["rider_id"] not in riders})
