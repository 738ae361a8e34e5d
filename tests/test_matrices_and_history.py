"""Matrix files, yields by species and station histories against plain Python."""

from datetime import datetime

import pytest

from verdant.plans.features import count_cells, feature_table, species_yield_contrast_query
from verdant.plans.matrices import load_matrices_job, matrix_cells, misfit_lines
from verdant.sources.readers import read_table


def test_cells_of_matrix_lines(spark):
    lines = spark.createDataFrame([
        ("a", 2, "X ,12.0, 7 ,NA"), ("a", 0, ",s1,s2,s1"), ("a", 1, "x,0"), ("a", 3, ""), ("a", 4, "y,1,2,3,4"),
        ("b", 1, "x,1")], "file_name string, line_no long, line string")
    assert sorted(map(tuple, matrix_cells(lines).collect()), key=str) == sorted([
        ("s1", "X ", 12), ("s2", "X ", 7), ("s1", "X ", None), ("s1", "x", 0), ("s2", "x", None), ("s1", "x", None)], key=str)
    assert {tuple(r) for r in misfit_lines(lines).collect()} == {
        ("a", 1, "too_few_fields"), ("a", 4, "too_many_fields"), ("b", 1, "no_header")}


def test_lines_read_by_one_task_are_shared_among_tasks(spark, tmp_path):
    lines = spark.range(200).coalesce(1).selectExpr(
        "'a' as file_name", "id as line_no", "if(id = 0, ',s1,s2', concat('x', id, ',1,2')) as line")
    assert load_matrices_job(lines, str(tmp_path)).count() == 398
    assert len(list((tmp_path / "cells").glob("part-*"))) > 1


def test_yields_with_and_without_a_species(spark, data_dir):
    samples = feature_table(read_table(spark, data_dir, "sample_metadata"), count_cells(spark, data_dir)).collect()
    found = species_yield_contrast_query(spark, data_dir).collect()
    assert {r.feature for r in found} == set(samples[0].counts)
    for r in found:
        for side, has in (("present", True), ("absent", False)):
            rows = [s for s in samples if (s.counts[r.feature] > 0) == has]
            assert r[f"{side}_samples"] == len(rows)
            for name, column in (("yield", "yield"), ("high_share", "yield_category")):
                mean = sum(s[column] for s in rows) / len(rows) if rows else None
                assert r[f"{side}_{name}"] == (mean if mean is None else pytest.approx(mean))
