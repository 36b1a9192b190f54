"""Complete records per trial, on a small model made up for the test."""

from __future__ import annotations

from trialspark.plans.model import Model
from trialspark.plans.reports import trial_records
from trialspark.schemas import MODEL_SCHEMAS


def test_lists_of_names(spark):
    def trial(trial_id, organization_id):
        values = {"trial_id": trial_id, "brief_title": f"t{trial_id}", "organization_id": organization_id}
        return tuple(values.get(f.name) for f in MODEL_SCHEMAS["trials"])

    rows = {
        "organizations": [(1, "B", "OTHER"), (1, "A", "NIH"), (2, None, "OTHER")],
        "trials": [trial(10, 1), trial(10, 1), trial(11, 2), trial(12, None), trial(None, 1)],
        "conditions": [(1, "asthma"), (2, "Asthma"), (3, ""), (3, None)],
        "interventions": [(1, "Placebo", "x"), (2, "Placebo", "y")],
        "trial_conditions": [(10, 1), (10, 1), (10, 2), (10, 3), (11, 9), (99, 1), (None, 1), (12, None)],
        "trial_interventions": [(10, 1), (10, 2), (12, 2)],
    }
    model = Model(**{name: spark.createDataFrame(r, MODEL_SCHEMAS[name]) for name, r in rows.items()})
    got = [(r.trial_id, r.organizations, r.conditions, r.interventions) for r in trial_records(model).collect()]
    full = (10, ["A", "B"], ["", "Asthma", "asthma"], ["Placebo"])
    assert sorted(got, key=str) == sorted([full, full, (11, [], [], []), (12, [], [], ["Placebo"]), (None, ["A", "B"], [], [])], key=str)
