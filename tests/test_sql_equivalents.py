"""Test non-spatial queries against their DuckDB SQL equivalents."""

import pytest

from landledger.queries import backlog, exports, fact_audits, loading, planning
from tests.support.compare import assert_rows
from tests.support.world import run_sql

SQL_EQUIVALENTS = {
    planning.work_list: planning.WORK_LIST_SQL,
    planning.work_list_check: planning.WORK_LIST_CHECK_SQL,
    planning.period_append: planning.PERIOD_PLAN_SQL,
    planning.fact_key_lookup: planning.FACT_KEYS_SQL,
    backlog.new_source_data: backlog.SOURCE_CHANGES_SQL,
    backlog.new_pieces: backlog.PENDING_PIECES_SQL,
    backlog.new_features: backlog.UNPUBLISHED_FACTS_SQL,
    backlog.run_log: backlog.RUN_LOG_SQL,
    loading.yearly_view: loading.VIEW_CONTENTS_SQL,
    exports.export_classes: exports.CLASSES_SQL,
    exports.export_filters: exports.FILTERS_SQL,
    exports.export_zones: exports.REGISTRATIONS_SQL,
    exports.export_layers: exports.LAYERS_SQL,
    exports.export_periods: exports.PERIODS_SQL,
    fact_audits.fact_duplicate_cleanup: fact_audits.DEDUPLICATED_FACTS_SQL,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_matches_sql_on_synthetic_data(spark, world, query):
    assert_rows(query(spark, world.dir), run_sql(world.dir, SQL_EQUIVALENTS[query]))


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_matches_sql_on_sample_data(spark, sample_data, query):
    data_dir = str(sample_data / "sf0.001")
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, SQL_EQUIVALENTS[query])
    assert result_df.columns == list(expected[0])
    assert_rows(result_df, expected)
