import pytest

from gridsense.plans import registry
from tests.compare import assert_same_rows, duck

CASES = [
    (registry.search_runs, registry.SEARCH_RUNS_SQL),
    (registry.best_and_worst_run, registry.BEST_AND_WORST_RUN_SQL),
    (registry.run_history_by_model, registry.RUN_HISTORY_BY_MODEL_SQL),
    (registry.registry_current_stages, registry.REGISTRY_CURRENT_STAGES_SQL),
    (registry.production_versions, registry.PRODUCTION_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_registry_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))
