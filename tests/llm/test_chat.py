"""Conversations written as training texts and read back; all turns are made up."""

import hashlib
import random

from luxlake.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, segments string"  # the last one clashes with a result
MARKS = ["[INST]", "[/INST]", "</s>", "[OUT]", "[SYS]", "[/SYS]", "[ROLE]", "[TEXT]", "[/TEXT]", "[\\INST]", "<\\\\/s>", "<", "[", "\\", "$1", "/s>", " é\n", "😀"]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted([r for r in rows if r[0] == conv], key=lambda r: r[1])
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        out[conv] = (len(turns), _sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)), len(learned), _sha(learned))
    return out


def test_every_turn_is_read_back(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "system", "tool [TEXT]", None, ""]
    rows = [(c, t, rng.choice(roles), rng.choice([None, "", *("".join(rng.choices(MARKS, k=9)) for _ in range(6))]), "x")
            for c in range(60) for t in range(rng.randint(1, 12))]
    rows += [(99, t, "assistant" if t % 2 else "user", "long text </s> " * 5000, "x") for t in range(40)]
    rng.shuffle(rows)
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.digests(formatted).collect()}
    assert found == _expected(rows)


def test_segments_and_order_of_turns(spark):
    turns = {1: ["system", "user", "assistant", "user"], 2: ["user", "user"], 3: ["assistant"], 4: ["user", None, "assistant"], None: ["user"]}
    rows = [(c, t, role, f"{role} says", "x") for c, order in turns.items() for t, role in enumerate(order)]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: r.first_fault for c, r in found.items()} == {1: None, 2: 1, 3: 0, 4: 1, None: None}
    assert "".join(s.text for s in found[1].segments) == "[SYS]system says[/SYS][INST]user says[/INST][OUT]assistant says</s>[INST]user says[/INST]"
    assert [s.text for s in found[1].segments if s.learned] == ["assistant says"]


def test_repeated_and_missing_turns(spark):
    rows = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (1, None, "system", "first", "x")]
    texts = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first().segments
    assert "".join(s.text for s in texts) == "[SYS]first[/SYS][INST]a[/INST][INST]a[/INST]"
    assert chat.digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_formatting_runs_without_python_workers(spark):
    frame = chat.digests(chat.format_conversations(spark.createDataFrame([(1, 0, "user", "a", "x")], SCHEMA)))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
