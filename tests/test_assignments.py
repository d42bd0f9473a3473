"""Compare incremental crash site assignments with a full recompute after each type of change."""

from random import Random

import pytest

from roadlens.analytics.segments import assign_sites
from roadlens.functions.geo import with_lat_lon
from roadlens.plans.assignments import ASSIGNMENTS, update_assignments
from roadlens.sources.scratch import pin
from roadlens.sources.store import TableStore
from tests.support import assert_same_rows


def test_recomputes_only_affected_sites(spark, tmp_path, monkeypatch):
    rng = Random(2)
    store = TableStore(spark, tmp_path)

    def random_lat_lon():
        return -34.9 + rng.uniform(0, 0.07), -56.18 + rng.uniform(0, 0.08)

    sites = [
        (rng.uniform(575e3, 583e3), rng.uniform(6138e3, 6146e3), 1) for _ in range(900)
    ]
    detectors = {code: random_lat_lon() for code in range(10, 90)} | {90: (None, None)}

    def update_and_verify(sites, detectors):
        sites_df = pin(
            spark.createDataFrame(sites, "x double, y double, injuries long")
        )
        rows = [(code, *position) for code, position in detectors.items()]
        detectors_df = pin(
            spark.createDataFrame(rows, "codigo long, latitud double, longitud double")
        )
        recomputed_count = update_assignments(store, sites_df, detectors_df)
        assert_same_rows(
            store.read(ASSIGNMENTS), assign_sites(with_lat_lon(sites_df), detectors_df)
        )
        return recomputed_count

    assert update_and_verify(sites[:-5], detectors) == 895
    assert update_and_verify([(*sites[1][:2], 7), *sites[2:]], detectors) == 5
    # Move one detector, delete one, and add one with a lower code at another's coordinates.
    changed_detectors = detectors | {12: random_lat_lon(), 1: detectors[13]}
    del changed_detectors[11]
    assert 5 < update_and_verify(sites, changed_detectors) < 80

    original_revise = TableStore.revise

    def fail_after_merge(self, table, change):
        original_revise(self, table, change)
        raise OSError("made-up power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(TableStore, "revise", fail_after_merge)
        update_and_verify(sites, detectors)
    assert update_and_verify(sites, changed_detectors) < 80
