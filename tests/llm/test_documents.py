"""Document operators on small tables built here, against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import exact_dedup, language_id, line_dedup, mixing, near_duplicates, packing, quality, sharding, token_files, vector_search
from fleetwatch.llm.tokens import Encoder, vocabulary

SCHEMA = "doc_id bigint, text string, lang string, source string, keep_id string, count int"


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def corpus() -> list[tuple]:
    """Plain, copied, nearly copied, empty, null, very long and repeated rows, with clashing extra columns."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 200)), "xx", rng.choice(["a", "b", "é", None]), "x", 1) for i in range(60)]
    base = sentence(rng, 120).split()
    for i in range(60, 90):
        words = list(base)
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = "changed" + str(i)
        rows.append((i, " ".join(words), None, "a", "x", 1))
    rows += [(90 + i, "same  text\tfor all\n of us" if i % 2 else "same text for all of us", "yy", "a", None, None) for i in range(20)]
    rows += [(110, None, None, None, None, None), (111, "", "xx", None, None, None), (112, " \n\t", None, "b", None, None), (113, sentence(rng, 30_000), "xx", "b", None, None)]
    return [*rows, rows[0], (None, "no id", "xx", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def rows():
    return [(r[0], r[1] or "", r[3]) for r in corpus() if r[0] is not None]


def test_exact_copies_and_second_batch(spark, docs, rows, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    found = exact_dedup.find_copies(docs, index).collect()
    groups: dict[str, list[int]] = {}
    for i, text, _ in rows:
        groups.setdefault(hashlib.sha256(re.sub("[ \t-\r]+", " ", text).encode()).hexdigest(), []).append(i)
    expected = sorted((i, min(ids), len(ids), i == min(ids), h) for h, ids in groups.items() for i in ids)
    assert sorted(map(tuple, found)) == expected

    later = spark.createDataFrame([(500, "same text for all of us"), (501, "new"), (502, "new")], "doc_id bigint, text string")
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.find_copies(later, index).collect()}
    assert again == {500: (90, False), 501: (501, True), 502: (501, False)}


@pytest.mark.parametrize("shards", [3, 40])
def test_shards_are_even_and_gapless(docs, rows, shards):
    found = sharding.shard(docs, shards=shards).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == sorted((i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t, _ in rows)
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_reaches_targets(docs, rows):
    found = mixing.mix(docs).collect()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall("[^ \t-\r]+", text))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    targets, left, free = {}, sum(sizes.values()), set(names)
    while free:
        rate = left / sum(weights[s] for s in free)
        above = {s for s in free if weights[s] * rate >= 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in above} if above else {s: weights[s] * rate for s in free}
        left -= sum(3 * sizes[s] for s in above)
        free = free - above if above else set()
    taken: dict = {}
    for r in found:
        assert r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert list(r["positions"]) == sorted(r["positions"]) and all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in names)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path, file = str(tmp_path / "tokens"), vocabulary("byte_bpe_50k.json")
    token_files.write(docs, path, file)
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    ids = {i: [*plain.encode(t, add_special_tokens=False).ids, 0] for i, t, _ in rows}
    found = sorted(map(tuple, token_files.checksums(spark, path).collect()))
    start, expected = 0, []
    for i in sorted(i for i, _, _ in rows):
        expected.append((i, start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4"))))
        start += len(ids[i])
    assert found == expected
    assert {r["doc_id"]: r["ids"] for r in token_files.fetch(spark, path, [7, 113]).collect()} == {7: ids[7], 113: ids[113]}


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    file = vocabulary("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    ids = {i: np.array([*plain.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t, _ in rows}
    pieces = sorted(packing.pack(docs, file).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    end = 0
    for r in pieces:
        assert r["sequence_id"] * 2048 + r["offset"] == end and r["offset"] + r["length"] <= 2048
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]])
        end += r["length"]
    assert end == sum(len(ids[i]) for i, _, _ in rows)


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {}
    for i, text, _ in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.link(docs).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_repeated_lines_go_once(spark):
    rng = random.Random(8)
    passage = [sentence(rng, 8) for _ in range(300)]
    texts = ["\n".join([*(sentence(rng, 8) for _ in range(k)), *passage, sentence(rng, 8)]) for k in range(1, 6)] + ["alone\nhere", "", None]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert len(found) == 8 and found[0]["text"] == texts[0] and found[5]["text"] == texts[5] and found[7]["text"] == ""
    for k in range(1, 5):
        own = [line for line in texts[k].split("\n") if line not in passage]
        left = found[k]["text"].split("\n")
        assert found[k]["removed_lines"] >= 225 and len(left) == found[k]["lines"] - found[k]["removed_lines"]
        assert [line for line in left if line not in passage] == own


def test_chunk_borders_resist_shifts():
    rng = random.Random(4)
    passage, before = [sentence(rng, 8) for _ in range(200)], [sentence(rng, 8) for _ in range(7)]
    alone, shifted = line_dedup._borders(passage), line_dedup._borders(before + passage)
    assert 20 < len(alone) < 150
    assert [b - len(before) for b in shifted if b > len(before) + 1] == [b for b in alone if b > 1]


def test_groups_that_fit_a_shard_stay_whole(spark):
    sizes = [80, 70, 60, 50, 50, 40, 30, 20]
    rows = [(i, f"text {k}") for i, k in enumerate(k for k, size in enumerate(sizes) for _ in range(size))]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=4).collect()
    texts, shards = dict(rows), {}
    for r in found:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(found) == 400 and all(len(s) == 1 for s in shards.values())
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, k) for s in range(4) for k in range(100)]


def test_short_passages_go_whole_and_nothing_else(spark):
    rng = random.Random(9)
    passages = [[sentence(rng, 60 // n) for _ in range(n)] for n in range(1, 6)]
    firsts = ["\n".join([sentence(rng, 9), *p, sentence(rng, 9)]) for p in passages]
    own = [[sentence(rng, 9), sentence(rng, 9)] for _ in passages]
    texts = firsts + ["\n".join([a, *p, b]) for p, (a, b) in zip(passages, own)] + ["\n\n".join([a, *p, b]) for p, (a, b) in zip(passages, own)]
    for _ in range(60):  # lines of a few characters, many of them equal
        texts.append("\n".join(rng.choice(["", " ", "}", "end", "a b c d e f g h", "one line of thirty characters.", passages[2][1]]) for _ in range(rng.randint(1, 12))))

    seen: set[tuple[str, ...]] = set()
    expected = {}
    for i, text in enumerate(texts):
        lines = [line for line in text.split("\n") if line.strip()]
        gone: set[int] = set()
        for b in range(1, len(lines) + 1):
            for a in range(b):
                if sum(len(line.strip()) for line in lines[a:b]) >= 50:
                    if tuple(lines[a:b]) in seen:
                        gone.update(range(a, b))
                    seen.add(tuple(lines[a:b]))
        expected[i] = [line for k, line in enumerate(lines) if k not in gone]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)).collect()}
    assert {i: [line for line in r["text"].split("\n") if line.strip()] for i, r in found.items()} == expected
    for k, lines in enumerate(own):
        assert found[k]["text"] == firsts[k] and found[5 + k]["text"] == "\n".join(lines) and found[5 + k]["removed_lines"] == k + 1


def test_languages_and_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    alphabets = {"one": "abcdefgh", "two": "éàmnopqr"}
    texts = [(i, sentence(rng, 40, alphabets[lang]), lang) for i in range(300) for lang in [rng.choice(["one", "two"])]]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 200"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in texts)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 &&"), (4, "a")], "doc_id bigint, text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r["lang_pred"] for r in language_id.predict(odd, language_id.train(docs.limit(0))).collect()} == {"und"}

    mixed = [(i, sentence(rng, 60) if i % 5 else "BUY NOW!! " * 30, int(i % 5 > 0)) for i in range(600)]
    docs = spark.createDataFrame(mixed, "doc_id bigint, text string, quality int")
    rater = quality.train(docs, docs.where("doc_id < 400"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, rater).collect()}
    assert min(scores[i] for i, _, good in mixed if good) > max(scores[i] for i, _, good in mixed if not good)
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, rater).collect())


def test_every_language_is_learned(spark):
    rng = random.Random(6)
    alphabets = {f"l{k:03}": "".join(chr(0x4E00 + 8 * k + j) for j in range(8)) for k in range(150)}
    languages = [lang for k, lang in enumerate(alphabets) for _ in range(4 + k % 3)]
    texts = [(i, sentence(rng, 30, alphabets[lang]), lang) for i, lang in enumerate(languages)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 > 0"))
    assert model.languages == sorted(alphabets)
    found = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang and found[i]["score"] > 0.99 for i, _, lang in texts)
    assert np.allclose(model.score([""])[1], 1 / 150)
    mixed = [texts[0][1][:20] + texts[-1][1][:20], texts[300][1][:9]]
    whole = np.hstack(model.blocks)
    grams, starts = language_id._grams(mixed)
    total = np.add.reduceat(whole[grams].sum(axis=0, dtype=np.float64), starts)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best, scores = model.score(mixed)
    assert best.tolist() == total.argmax(axis=1).tolist() and np.allclose(scores, 1 / odds.sum(axis=1), rtol=1e-4)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.standard_normal(12) * (40 if i == 3 else 1)).tolist()) for i in range(400)] + [(400 + i, [0.5] * 12) for i in range(50)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (None, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    kept = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors} | {904: np.zeros(12, int)}
    expected = []
    for q in (i for i in kept if i % 25 == 0):
        best = sorted((-int(v @ kept[q]), i) for i, v in kept.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.search(table, table.where("vec_id % 25 = 0")).collect())) == sorted(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    file = vocabulary("word_bpe_49k.json")
    for job in (exact_dedup.find_copies, sharding.shard, mixing.mix, near_duplicates.link, line_dedup.remove_repeated, lambda d: packing.pack(d, file)):
        assert job(docs).collect() == []
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.search(vectors, vectors).collect() == []
    assert quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int")) is None


def test_pipeline_stages(spark, docs):
    import corpus_pipeline

    table, sizes = docs.drop("keep_id", "count"), []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, "")
        assert name == "packing" or result.columns == table.columns
        table = spark.createDataFrame(result.collect(), result.schema)
        sizes.append(table.count())
    assert sizes[0] == 112 and sizes[1] < sizes[0] and sizes[2] < sizes[1] and sizes[4] > 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_tokenizer(name):
    """Random texts of blanks, line ends, no-break spaces, special tokens and letters."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary(name))
    plain.encode_special_tokens = True  # their strings in a text are ordinary text
    draw = random.Random(2)
    parts = ["a", "Bc", "é", "中", "1", "²", ".", "'s", "_", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "　", "\x1c", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(6000)] + ["one\n\ntwo", "one \xa0two", "\n\n", ""]
    ids, counts = Encoder(vocabulary(name)).encode(pa.array(texts))
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_skip_the_costly_cutting(name):
    """Only digits, signs and line ends are cut and normalised again; words go straight to the merges."""
    encoder, sent = Encoder(vocabulary(name)), []

    class Watched:
        model = encoder.tokenizer.model

        def encode(self, pieces, **options):
            sent.extend(pieces)
            return plain.encode(pieces, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Watched()
    text = "Plain words, déjà vus,\nÀ la carte: 42 of them."
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sent and not any(c.isalpha() for piece in sent for c in piece)


def test_rows_that_share_an_id_are_all_found(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.1, 0.0], 1), (1, [0.9, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.5, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_search.search(table, table.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 230 * 256), (2, 128 * 256), (1, 25 * 256)]


def test_language_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "der Hund", "de", 5), (2, None, None, 6)], "doc_id long, text string, lang string, `content-type` int")
    found = language_id.classify(docs, language_id.train(docs)).select("row.*", "lang_pred").orderBy("doc_id")
    assert found.columns == [*docs.columns, "lang_pred"]
    assert [tuple(r) for r in found.collect()] == [(1, "der Hund", "de", 5, "de"), (2, None, None, 6, "und")]


def test_lines_of_texts_that_share_an_id(spark):
    """Made-up passages: the id 1 has two texts, one of which repeats a line of the document before it."""
    shared, own = "a line that two of these documents have in common, word for word", "a line of its own that is as long as the other one, or longer"
    rows = [(0, f"x\n{shared}"), (1, "short"), (1, f"{own}\n{shared}\nend"), (1, f"{own}\n{shared}\nend")]
    found = line_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in found) == sorted(
        [(0, f"x\n{shared}", 0), (1, "short", 0), (1, f"{own}\nend", 1), (1, f"{own}\nend", 1)]
    )


def test_search_hands_each_vector_to_few_tasks(spark, monkeypatch):
    """What reaches the searching tasks grows with the vectors, not with vectors times queries."""
    reached, plain = [], type(spark.range(1)).mapInArrow
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda df, *rest: reached.append(df) or plain(df, *rest))
    table = spark.range(12800).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    vector_search.search(table, table)
    assert reached[0].toArrow().nbytes < (spark.sparkContext.defaultParallelism + 1) * 12800 * 50
