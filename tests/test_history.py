"""History features, stored snapshots and running summaries against plain Python, on made-up customers."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from nextoffer.operators.summaries import running_profile, summarise_months
from nextoffer.plans import history_jobs

MONTHS = [f"2015-{m:02d}-28" for m in range(8, 13)] + [f"2016-{m:02d}-28" for m in range(1, 5)]


@pytest.mark.parametrize("spread", [3, 40_000])
def test_running_profile_stays_within_its_rank_error(spark, spread):
    rng = random.Random(spread)
    rows = [(rng.randrange(6_000), MONTHS[m], float(rng.randrange(-spread, spread)) if m else None) for m in range(4) for _ in range(5_000)]
    panel = spark.createDataFrame(rows, "ncodpers long, fecha_dato string, renta double").withColumn("fecha_dato", F.to_date("fecha_dato"))
    got = running_profile(summarise_months(panel, ["renta"]), history_jobs.QUANTILES).orderBy("month").collect()
    assert len(got) == 4 and (got[0]["count"], got[0]["p50"], got[0]["max"]) == (0, None, None)
    for m, r in enumerate(got):
        upto = [x for x in rows if x[1] <= MONTHS[m]]
        values = sorted(x[2] for x in upto if x[2] is not None)
        assert r["rows"] == len(upto) and r["count"] == len(values)
        assert r["approx_customers"] == pytest.approx(len({x[0] for x in upto}), rel=0.05)
        if values:
            assert (r["min"], r["max"]) == (values[0], values[-1])
            for name, q in history_jobs.QUANTILES.items():
                first = values.index(r[name]) + 1
                last = first + values.count(r[name]) - 1
                goal, slack = q * len(values), 0.001 * len(values) + 1
                assert first <= goal + slack and last >= goal - slack
                assert math.isfinite(r[name])
