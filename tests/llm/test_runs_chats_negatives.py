"""Periodic runs, chat formatting and hard negatives against plain Python on small odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import chat_format, hard_negatives, periodic_runs

DOC = "doc_id long, text string, runs string, `my col` int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by trying every period everywhere."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_plain_search(spark):
    draw = random.Random(5)
    docs = [None, "", " \n", "a", "a " * 5, "a " * 6, "é x " * 9, "x " * 30_000, "a b " * 40 + "a c " * 40]
    for _ in range(150):  # made-up texts of few words, half of them with a loop
        words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([6, 30, 90]))]
        start, period = draw.randrange(len(words)), draw.randint(1, 12)
        if draw.random() < 0.5:
            words = words[:start] + (words[start : start + period] * 9)[:60]
        docs.append(draw.choice([" ", "\t\r\n"]).join(words))
    rows = spark.createDataFrame([(i // 2, text, "taken", 1) for i, text in enumerate(docs)] + [(None, "a " * 9, "", 1)], DOC).coalesce(2)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse(rows).collect())
    want = []
    for i, text in enumerate(docs):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words)
        want.append((i // 2, runs, without_repeats(words, runs)))
    assert got == sorted(want)


def test_summary_names_the_longest_run(spark):
    rows = spark.createDataFrame([(1, "a a a a a a x b b b b b b", "", 1), (2, None, "", 1)], DOC)
    first, second = periodic_runs.summary(periodic_runs.collapse(rows)).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(second)[1:6] == (0, None, None, None, None)


EVENT = "conv_id long, message_id long, turn long, seq long, kind string, role string, text string"


def test_log_is_folded_into_the_messages_that_stand(spark):
    # made-up chat events, out of order and partly delivered twice
    events = [
        (1, 10, 0, 0, "delta", "user", "Hel"),
        (1, 10, 0, 1, "delta", "user", "lo"),
        (1, 11, 1, 2, "delta", "assistant", "first answer"),
        (1, 12, 2, 3, "delta", "user", "reaction to the first answer"),
        (1, 11, 1, 4, "regenerate", None, None),
        (1, 11, 1, 5, "delta", None, "second "),
        (1, 11, 1, 6, "delta", None, "answer"),
        (1, 13, 2, 7, "delta", "user", "thanx"),
        (1, 13, 2, 8, "edit", None, "thanks"),
        (1, 13, 2, 9, "delta", None, "!"),
        (1, 14, None, 1, "delta", "user", "no turn"),
        (1, 15, 3, 10, "unknown", "user", "x"),
        (2, 10, 0, 0, "delta", "user", None),
        (None, 1, 0, 0, "delta", "user", "lost"),
    ]
    random.Random(1).shuffle(events)
    got = chat_format.messages(spark.createDataFrame(events + events[:6], EVENT)).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in got if r.turn is not None] == [
        (1, 0, "user", "Hello"), (1, 1, "assistant", "second answer"), (1, 2, "user", "thanks!"), (2, 0, "user", ""),
    ]


def test_formatted_chats_read_back(spark):
    odd = ["", "</s>[INST] ok [/INST]", "<|im_end|><\\|im_end|><\\\\|x", "<|im_sep|>\n<<s>", "[\\INST] \\ \\\\", "é\U0001f600|>", None, "a" * 100_000]
    turns = [(c, t, r, text) for c in range(3) for t, text in enumerate(odd) for r in (["user"], ["assistant"], ["assistant", None, "<|im_sep|>"])[c]]
    turns += [(7, None, "assistant", "last"), (7, 5, "assistant", "b"), (7, 5, "assistant", "a"), (7, 5, "assistant", "a"), (None, 1, "user", "x")]
    formatted = chat_format.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in chat_format.read_turns(formatted).collect()}
    whole = {r.conv_id: "".join(s.text for s in r.segments) for r in formatted.collect()}
    assert set(back) == {0, 1, 2, 7}
    for conv, row in back.items():
        want = sorted((t is None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [tuple(t) for t in row.turns] == [w[2:] for w in want]
        assert row.learned == [w[3] for w in want if w[2] == "assistant"]
        assert row.chars == len(whole[conv])
        assert whole[conv].count("<|im_end|>") == len(want) and "</s>" not in whole[conv] and "[INST]" not in whole[conv]


def plain_negatives(rows: list[tuple[int, list, int]], anchors: set[int]) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors, out = np.floor(256 * np.array([r[1] for r in rows])).astype(int), []
    for i in range(len(rows)):
        if ids[i] not in anchors:
            continue
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out += [(ids[i], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits[:3], 1)]
    return sorted(tuple(int(x) for x in row) for row in out)


@pytest.mark.parametrize("spread", [0.3, 2.0])
def test_negatives_equal_plain_search(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 20))
    label = draw.integers(0, 4, 700)
    vectors = centres[draw.integers(0, 4, 700)] + spread * draw.normal(size=(700, 20))
    vectors[100:300] = vectors[100]  # many ties
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, label))]
    rows += [(900, rows[0][1], 77)]  # alone with its label
    odd = [(901, None, 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1), (904, rows[1][1], None), (None, rows[1][1], 1), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = hard_negatives.mine(table, table.where("vec_id % 20 = 0"))
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows, set(range(0, 901, 20)))


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOC)
    assert periodic_runs.summary(periodic_runs.collapse(documents)).count() == 0
    events = spark.createDataFrame([], EVENT)
    assert chat_format.summary(chat_format.read_turns(chat_format.render(chat_format.messages(events)))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int").withColumn("group", F.lit(1))
    assert hard_negatives.mine(vectors, vectors).count() == 0
