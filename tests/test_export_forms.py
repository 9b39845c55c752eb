"""The dashboard export as JSON: read in any layout, written and read back. The documents are made up for the tests."""

import json

from luxlake.plans import dashboard
from luxlake.session import table_path
from luxlake.sources.export import read_json_export, typed_documents

NAMES = ("_id", "_rev", "lat", "lng", "flux", "URI", "timestamp", "xcoor", "ycoor")


def _page(offset, docs, total):
    rows = [{"id": d["_id"] if d else f"gone{i}", "key": None, "doc": d} for i, d in enumerate(docs)]
    return {"total_rows": total, "offset": offset, "rows": rows}


def test_numbers_and_strings_and_layouts_give_the_same_documents(spark, tmp_path):
    docs = [{"_id": "a", "_rev": "1-x", "lat": 41.25, "lng": -96.5, "flux": " 412", "URI": 7, "timestamp": "2025-4-2 9:5:7", "xcoor": None},
            None, {"_id": "b", "_rev": "1-é日", "lat": "n/a", "flux": "5\n\t\"6\"", "URI": "100.0", "timestamp": None, "ycoor": 1e-3},
            {"_id": "_design/dashboard", "_rev": "9-z"}]
    text = [d and {k: v if v is None else str(v) for k, v in d.items()} for d in docs]
    (tmp_path / "one").mkdir(), (tmp_path / "two").mkdir()
    (tmp_path / "one" / "p.json").write_text(json.dumps(_page(0, docs, 4), indent=2))
    (tmp_path / "two" / "p.json").write_text(json.dumps(_page(0, text[:2], 4)))
    (tmp_path / "two" / "q.json").write_text(json.dumps(_page(2, text[2:], 4), indent=1, ensure_ascii=False))
    want = {("a", "1-x", 41.25, -96.5, " 412", 7, "2025-4-2 9:5:7", None, None), ("b", "1-é日", None, None, "5\n\t\"6\"", 100, None, None, 0.001),
            ("_design/dashboard", "9-z") + (None,) * 7}
    for folder in ("one", "two"):
        assert {tuple(r) for r in dashboard.import_json_export(spark, str(tmp_path / folder)).select(*NAMES).collect()} == want


def test_a_page_is_read_once(spark, tmp_path):
    docs = [{"_id": str(i), "_rev": "1-x", "lat": 41.25, "lng": -96.5, "flux": "4", "URI": i, "timestamp": None} for i in range(3000)]
    page = tmp_path / "p.json"
    page.write_text(json.dumps(_page(0, docs, 3000), indent=1))
    read = lambda: sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
    before = read()
    assert typed_documents(read_json_export(spark, str(tmp_path))).selectExpr("sum(URI) s", "min(lat) a", "max(lng) o").first() == (4498500, 41.25, -96.5)
    assert read() - before < 3 * page.stat().st_size


def test_written_export_is_read_back(spark, odd_dir):
    for _ in range(2):
        entries = dashboard.export_document_pages(spark, odd_dir)
    stored = spark.read.parquet(f"{odd_dir}/doc_store.parquet")
    rows = sorted(entries.collect(), key=lambda r: r.position)
    assert [r._id for r in rows] == sorted(r._id for r in stored.select("_id").collect())
    assert [(r.position, r.page_offset, r.total_rows) for r in rows] == [(i, i // 1000 * 1000, len(rows)) for i in range(len(rows))]
    back = typed_documents(read_json_export(spark, table_path(spark, "export_pages", odd_dir), multi_line=False))
    plain = lambda df: sorted((tuple(r) for r in df.select(*NAMES).collect()), key=str)
    assert plain(back) == plain(stored.na.replace(float("nan"), None))


def test_history_counts_every_usable_document(spark, odd_dir):
    from luxlake.operators import cleaning
    history = dashboard.reading_history(spark, odd_dir)
    assert history.count() == history.select("sensor_id", "ts", "flux", "lat", "lng").distinct().count()
    export = cleaning.readings_before_outliers(dashboard._export_docs(spark, odd_dir)).count()
    total = history.selectExpr("sum(store_copies) s", "sum(export_copies) e").first()
    assert total.s > 0 and total.e >= export  # legacy documents count besides
