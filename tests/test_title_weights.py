"""Reports from the export agree with a built model when only an untitled record names a class."""

from __future__ import annotations

from trialspark.plans.registry import title_trials
from trialspark.schemas import STAGING


def test_classes_of_untitled_records_count(spark):
    names = [f.name for f in STAGING.fields]
    rows = [  # made-up records: sponsor X has a second class on a record without a title
        {"organization_full_name": "X", "organization_class": "INDUSTRY", "brief_title": "T"},
        {"organization_full_name": "X", "organization_class": "OTHER", "brief_title": None},
    ]
    stg = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING)
    assert [(r.brief_title, r.trials) for r in title_trials(stg).collect()] == [("T", 2)]
