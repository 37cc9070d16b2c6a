"""Jobs over the stored tables that have no single right result: what must hold for any of them."""

import os

import pytest
from pyspark.sql import functions as F

from equimeans.plans import centre_jobs
from equimeans.plans.deployment import Deployment
from equimeans.workspace import output_path


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fast_assignment_differs_only_in_near_ties(spark, base):
    totals = [
        {r.center_set_id: (r.n, r.cost) for r in job(spark, base).groupBy("center_set_id").agg(F.count("*").alias("n"), F.sum("sq_dist").alias("cost")).collect()}
        for job in (centre_jobs.assign_nearest, centre_jobs.assign_nearest_fast)
    ]
    assert totals[0].keys() == totals[1].keys()
    assert all(totals[1][k] == pytest.approx(v, rel=1e-9) for k, v in totals[0].items())
