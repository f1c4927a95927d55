"""Spend forecasts on made-up monthly histories and on landed claims."""

from __future__ import annotations

import datetime as dt
import random

from clinlake.plans import forecast

SCHEMA = "state string, claim_type string, month int, spend double, n bigint"
START = 2023 * 12


def test_each_series_takes_the_method_that_fits_it(spark):
    r = random.Random(1)
    rows = []
    for m in range(30):
        rows.append(("TX", "rising", START + m, 1000.0 + 50 * m + r.uniform(-5, 5), 10))
        rows.append(("TX", "level", START + m, 1000.0 + r.uniform(-300, 300), 10))
        rows.append((None, "moved", START + m, 1000.0 if m < 14 else 3000.0, 10))
    rows.append(("UT", None, START + 29, 70.0, 1))
    found = {}
    for x in forecast.forecast_spend(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault((x.state, x.claim_type), {})[x.service_month] = x
    coming = [dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1)]
    assert all(sorted(months) == coming for months in found.values()) and len(found) == 4
    for n, month in enumerate(coming):
        assert abs(found["TX", "rising"][month].forecast - (1000 + 50 * (30 + n))) < 10
        assert abs(found["TX", "level"][month].forecast - 1000) < 150
        assert abs(found[None, "moved"][month].forecast - 3000) < 150
        single = found["UT", None][month]
        assert (single.forecast, single.method, single.typical_error, single.months) == (70.0, "average", None, 1)
    assert found["TX", "rising"][coming[0]].method == "trend"


def test_typical_error_uses_only_earlier_months(spark):
    values = [10.0, 20.0, 60.0, 10.0]
    rows = [("TX", "x", START + m, v, 1) for m, v in enumerate(values)]
    found = forecast.forecast_spend(spark.createDataFrame(rows, SCHEMA)).first()
    errors = {}
    for method, weight in (("average", lambda age: 1.0), ("recent average", lambda age: 0.5 ** (age / forecast.HALF_LIFE))):
        missed = []
        for origin in range(3):
            weights = [weight(origin - m) for m in range(origin + 1)]
            guess = sum(w * v for w, v in zip(weights, values)) / sum(weights)
            missed += [abs(guess - v) for v in values[origin + 1 : origin + 1 + forecast.HORIZON]]
        errors[method] = sum(missed) / len(missed)
    best = min(errors, key=errors.get)
    assert found.method == best and abs(found.typical_error - errors[best]) < 1e-9


def test_every_series_of_the_claims_is_forecast(spark, small_dir):
    from clinlake.sources import landing

    history = forecast.monthly_spend(landing.claim_rows(spark, small_dir))
    series = history.select("state", "claim_type").distinct().count()
    rows = forecast.spend_forecast(spark, small_dir).collect()
    assert len(rows) == 3 * series and all(x.forecast > 0 for x in rows)
    assert forecast.forecast_spend(history.limit(0)).collect() == []
