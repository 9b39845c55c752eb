"""Fill-in-the-middle texts against plain slicing, and back again; all texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from luxlake.llm import fill_middle as fim


def test_skip_list_finds_every_unit():
    widths = [random.Random(3).randint(1, 9) for _ in range(5000)]
    lanes = fim.SkipList(widths)
    assert len(lanes.lanes) > 3
    assert [lanes.seek(r) for r in range(0, 5001, 7)] == [sum(widths[:r]) for r in range(0, 5001, 7)]
    assert fim.SkipList([]).seek(0) == 0


def _expected(doc_id, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_at_lines_and_restored(spark):
    rng = random.Random(5)
    texts = [None, "", "\n", "\n\n\n", "one line", "é\r\n😀\n<", "a <P> b\nc", "<S", "x\n<M>", "\x85  not a line end\n"]
    texts += ["".join(rng.choice("ab é😀<>PSM\n\n") for _ in range(rng.randint(1, 300))) for _ in range(60)]
    texts += ["line of a very long text\n" * 40_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "y")]
    moved = fim.fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, output string"))
    found = sorted(moved.collect(), key=lambda r: r.doc_id)
    assert [tuple(r) for r in found] == sorted((_expected(i, t or "") for i, t, _ in rows), key=lambda r: r[0])
    back = moved.select("doc_id", fim.restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in back)
    assert {"plain", "spm", "psm"} == {r.form for r in found}


def test_null_ids_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    assert fim.fill_in_middle(spark.createDataFrame([(None, "a\nb")], schema)).first().doc_id is None
    assert fim.fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    assert fim.fill_in_middle(spark.createDataFrame([(1, "a\nb")], schema), moved=0).first().form == "plain"
