"""Physical-plan properties the jobs rely on to scale."""

from luxlake.operators import cleaning, regression as R
from luxlake.plans import models
from luxlake.sources.export import export_documents
from luxlake.sources.tables import read_table


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_model_inputs_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(cleaning.model_inputs(read_table(spark, sf001, "doc_store")), capsys)
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    for needed in ("_id", "lat", "lng", "flux", "timestamp"):
        assert needed in schema_line
    for unused in ("xcoor", "ycoor", "seq", "_rev"):
        assert unused not in schema_line


def test_slot_model_table_is_broadcast(spark, sf001, capsys):
    rows = models._slot_rows(spark, sf001)
    fitted = R.fit_ols(rows)
    plan = _plan(R.predict(rows, fitted), capsys)
    assert "BroadcastHashJoin" in plan


def test_outlier_bound_is_a_scalar_subquery(spark, sf001, capsys):
    readings = cleaning.readings_before_outliers(export_documents(read_table(spark, sf001, "bulk_export")))
    plan = _plan(cleaning.trim_outliers(readings), capsys)
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fit_is_one_aggregation_per_group_key(spark, sf001, capsys):
    plan = _plan(R.fit_ols(models._slot_rows(spark, sf001)), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    assert "MapInPandas" in tree
