"""Date parsers that fail on bad text when asked to."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from clinlake.functions.dates import parse_iso_date_strict


def test_strict_iso_dates_fail_on_bad_text(spark):
    dates = lambda *texts: [str(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date_strict("t", strict=True)).collect()]
    assert dates("1980-02-29", None) == ["1980-02-29", "None"]
    for bad in ("1980", "1981-02-29", ""):
        with pytest.raises(PySparkException, match="not a yyyy-MM-dd date"):
            dates(bad)
