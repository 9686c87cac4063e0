"""Checks on physical plans: no Cartesian products, no per-device windows over readings, and
filters pushed to the scan."""

import contextlib
import io
import re

import pytest

from gridsense.plans import history, ml, plants, registry, silver


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def window_specs(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Window\s*\nInput.*\nArguments: (.*)", plan)


@pytest.mark.parametrize("job", [silver.lag_lead, silver.interpolate_sentinels, silver.status_transitions,
                                 history.fault_episodes])
def test_neighbour_windows_are_bucketed(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    specs = window_specs(plan)
    assert specs
    for spec in specs:
        assert "_seq_key" in spec, spec


@pytest.mark.parametrize("job", [ml.window_features, plants.plant_cross_counts, plants.plant_as_of_reading,
                                 history.latest_per_device, plants.plant_hourly_load])
def test_no_pairing_of_readings(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_window_features_window_runs_on_aggregates(spark, sf01):
    plan = plan_of(ml.window_features(spark, sf01))
    window_inputs = re.findall(r"Window \((\d+)\)", plan)
    assert window_inputs
    # The only window is the lag over per-window means, fed by an aggregate.
    assert re.search(r"Window \(\d+\)\n\s+\+- Sort \(\d+\)\n\s+\+- Exchange \(\d+\)\n\s+\+- HashAggregate", plan)


def test_lookup_filters_reach_the_scan(spark, sf01):
    plan = plan_of(history.device_exceptions(spark, sf01))
    assert "EqualTo(device_id,9Y9N7T)" in plan
    assert "Not(EqualTo(device_operational_status,NOMINAL))" in plan


def test_plant_counts_aggregate_before_join(spark, sf01):
    from gridsense.operators.joins import plant_group_counts
    from gridsense.sources.tables import read_table
    plan = plan_of(plant_group_counts(read_table(spark, sf01, "readings"), read_table(spark, sf01, "plants")))
    tree = plan.split("\n\n")[0]
    join_at = tree.index("Join")
    # Below the join, the readings side is already aggregated per device and group.
    assert "HashAggregate" in tree[join_at:]


def test_run_search_has_no_window_per_experiment(spark, sf01):
    plan = plan_of(registry.search_runs(spark, sf01))
    for spec in window_specs(plan):
        assert "_rank_slice" in spec, spec
