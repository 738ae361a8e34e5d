import os

import pytest

from tests.oracle import assert_same_rows
from verdant.plans import trips as T
from verdant.plans import trips_sql as S

CASES = [
    ("read_trip_files_query", S.READ_TRIP_FILES),
    ("first_rows_per_file_query", S.FIRST_ROWS_PER_FILE),
    ("pickup_year_month_query", S.PICKUP_YEAR_MONTH),
    ("stray_trip_audit_query", S.STRAY_TRIP_AUDIT),
    ("trip_batch_index_query", S.TRIP_BATCH_INDEX),
    ("trips_of_year_query", S.TRIPS_OF_YEAR),
    ("monthly_trip_counts_query", S.MONTHLY_TRIP_COUNTS),
    ("scan_available_months_query", S.SCAN_AVAILABLE_MONTHS),
    ("delete_trip_month_query", S.DELETE_TRIP_MONTH),
    ("append_trips_query", S.APPEND_TRIPS),
    ("load_month_sample_query", S.LOAD_MONTH_SAMPLE),
    ("reload_year_query", S.RELOAD_YEAR),
    ("reload_year_rerun_query", S.RELOAD_YEAR_RERUN),
    ("reload_year_strict_query", S.RELOAD_YEAR_STRICT),
    ("reload_year_resume_query", S.RELOAD_YEAR_RESUME),
    ("reload_year_preview_query", S.RELOAD_YEAR_PREVIEW),
    ("redelivery_changes_query", S.REDELIVERY_CHANGES),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(T, fn)(spark, d), d, sql)
