"""Corpus operations on small made-up tables, against brute force and round trips."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tallyhall.llm import (
    bpe, chat_format, jobs, line_quality, mixing, near_duplicates, repeated_passages, topk_search, toxicity, url_filter,
    web_archive,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string"


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def words(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


# Odd texts: NULL, empty, blank, other alphabets, control characters and no spaces at all.
ODD = [None, "", " \n\t ", "Ünïcödé ΣΑΣ İstanbul ß", "a\x1cb\x85c d e", "x" * 5000, "it's <|endoftext|> 12 3!?", "日本語 テキスト", "é ﬁ"]


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(words(rng, 50)).title() for _ in range(20)]
    texts += ["".join(rng.choices("aAbéÉñ ß'sσΣ1٣½-_.\n　𝔘😀", k=60)) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = bpe.encode(F.col("text"), VOCABULARY)
    got = df.select("doc_id", ids.alias("ids"), bpe.decode(ids, VOCABULARY).alias("back")).orderBy("doc_id").collect()
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    for row, text in zip(got, texts, strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want, repr(text)
        assert row.back == library.decode(want, skip_special_tokens=False)


def test_long_pieces_merge_like_short_ones():
    coder = bpe.WordBPE(open(VOCABULARY, encoding="utf-8").read())
    rng = random.Random(2)
    for n in (2, 30, 190):
        parts = [coder._inner[ord(c)] for c in rng.choices("theandgi", k=n)]
        assert coder._scan(list(parts)) == coder._heap(list(parts))


def groups_by_brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        split = (text or "").encode().lower().split()
        sets[i] = {tuple(split[k : k + 5]) for k in range(len(split) - 4)} or ({tuple(split)} if split else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if group[a] < group[b] and x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[b], changed = group[a], True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows = list(enumerate(ODD))
    for _ in range(6):
        base = words(rng, 80)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = words(rng, 1)[0]
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), "One two"), (len(rows) + 1, "one  TWO")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string").repartition(5)
    got = near_duplicates.near_duplicates(df).collect()
    want = groups_by_brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_the_filter_loses_far_fewer_pairs_than_the_bands():
    n = near_duplicates.BANDS * near_duplicates.ROWS
    dropped = sum(math.comb(n, k) * 0.75**k * 0.25 ** (n - k) for k in range(n) if k / n < near_duplicates.AGREEMENT)
    assert dropped < 0.1 * (1 - 0.75**near_duplicates.ROWS) ** near_duplicates.BANDS


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)]
    found = near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_repeated_passages_are_cut_after_their_first_occurrence(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join(words(rng, 7)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(8))
    own = [" ".join(sentence() for _ in range(5)) for _ in range(4)]
    rows = [(1, f"{own[0]}\n{passage}", "s"), (2, f"{passage} {own[1]}", "s"), (3, own[2], None), (4, f"{own[3]}\n{passage}\n{passage}", "s")]
    rows += [(10 + i, t, "odd") for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, DOCS).withColumn("removed_words", F.lit("taken"))
    got = {r.doc_id: r for r in repeated_passages.without_repeats(df).collect()}
    assert got[1].text == rows[0][1] and got[3].text == own[2]
    assert got[2].text.strip() == own[1] and got[4].text.strip() == own[3]
    assert (got[2].removed_words, got[4].removed_words, got[3].removed_words) == (56, 112, 0)
    assert [got[10 + i].text for i in range(len(ODD))] == ODD
    assert repeated_passages.without_repeats(df.limit(0)).count() == 0


def test_a_passage_of_one_word_sentences_is_cut(spark):
    menu = "\n".join(f"{w}." for w in words(random.Random(10), 50))
    df = spark.createDataFrame([(1, menu, ""), (2, f"Something else first.\n{menu}\nAnd last.", "")], DOCS)
    got = {r.doc_id: r for r in repeated_passages.without_repeats(df).collect()}
    assert got[1].text == menu and got[2].text == "Something else first.\nAnd last." and got[2].removed_words == 50


def test_a_long_sentence_repeats_in_parts(spark):
    rng = random.Random(5)
    long = " ".join(words(rng, 60))
    df = spark.createDataFrame([(1, long + ".", ""), (2, f"{long} and more words. Its own end.", "")], DOCS)
    assert "and more words" in repeated_passages.without_repeats(df).where("doc_id = 2").first().text


def test_a_passage_inside_long_sentences_is_cut_at_any_offset(spark):
    rng = random.Random(11)
    passage, before, after = ([f"{w}{i}" for i, w in enumerate(words(rng, n))] for n in (60, 20, 20))
    rows = [(0, " ".join(["start", *passage]), "")]
    rows += [(n, " ".join([*(f"{w}-{n}" for w in before[:n]), *passage, *(f"{w}-{n}" for w in after)]), "") for n in range(1, 20)]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].text == rows[0][1]
    for n in range(1, 20):
        left = got[n].text.split()
        assert 30 <= got[n].removed_words <= 60 and [w for w in left if w not in passage] == [w for w in rows[n][1].split() if w not in passage]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000, 12345])
def test_permutation_hits_every_index_once(size):
    index = np.arange(size)
    images = mixing.permuted(index, np.full(size, size), np.full(size, 99))
    assert sorted(images.tolist()) == index.tolist()


def test_water_fill_shares_what_is_cut_off():
    assert mixing.water_fill([10, 100, 100], [5, 2, 1], 210, 2) == pytest.approx([20, 126.6667, 63.3333], abs=1e-3)
    assert mixing.water_fill([0, 4], [5, 2], 6, 2) == [0, 6]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["b", "a", "c", None, "hot", "hot", "hot"]), rng.choice([0, 1, 7, 300, 5000])) for i in range(300)]
    df = spark.createDataFrame([*rows, (999, "b", None)], "doc_id long, source string, size long")
    targets, placed = mixing.mix(df, block=16)
    taken = Counter({r.doc_id: r.n for r in placed.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()})
    assert all(taken[i] <= 2 * n for i, _, n in rows)
    got = Counter()
    for i, source, _ in rows:
        got[source] += taken[i]
    for t in targets.collect():
        assert abs(got[t.source] - t.target) <= 16 + 1
    again = mixing.mix(df.repartition(7), block=16)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, placed.collect()))
    assert mixing.mix(df.limit(0))[1].count() == 0


def test_shards_hold_the_blocks_of_each_source_in_full(spark, tmp_path):
    rng = random.Random(16)
    rows = [(i, rng.choice("aab"), " ".join(f"{i}.{n}" for n in range(rng.choice([0, 1, 5, 40, 300])))) for i in range(120)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, source string, text string")
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    targets, slots = mixing.pack(sizes, block=16, shard_slots=100)
    shards = mixing.write_shards(slots, str(tmp_path / "shards"))
    found = {(r.shard, r.slot): r for r in shards.collect()}
    texts = {(r.shard, r.slot): r.text.split() for r in mixing.block_texts(shards, docs).collect()}

    # Plain packing: each source's documents end to end, cut every 16 words.
    blocks = defaultdict(set)
    for t in targets.where("source is not null").collect():
        laid = [w for i, source, text in rows if source == t.source for w in text.split()]
        blocks[t.src] = {tuple(laid[i : i + 16]) for i in range(0, len(laid), 16)}
    per_shard, seen = defaultdict(list), defaultdict(list)
    for (shard, slot), r in found.items():
        per_shard[shard].append(slot)
        assert texts[shard, slot] == [f"{p.doc_id}.{p.start + n}" for p in r.pieces for n in range(p.words)]
        seen[r.src, r["pass"]].append(tuple(texts[shard, slot]))
    assert len(per_shard) > 1 and all(sorted(slots) == list(range(len(slots))) for slots in per_shard.values())
    assert len({len(slots) for slots in per_shard.values()}) > 1  # drawn, not dealt evenly
    cut = 0
    for (src, n), got in seen.items():
        whole = [b for b in got if b in blocks[src]]
        cut += len(got) - len(whole)
        assert len(set(got)) == len(got) and all(any(b == w[: len(b)] for w in blocks[src]) for b in got)
        assert (src, n + 1) not in seen or set(got) == blocks[src]
    assert cut <= len(blocks)
    mixed = found[0, 0].src, found[0, 1].src, *(found[0, i].src for i in range(2, 20))
    assert len(set(mixed)) > 1


def test_excerpts_keep_the_white_space_inside():
    assert mixing.excerpt(" a  b\nc d ", [(0, 4)]) == " a  b\nc d "
    assert mixing.excerpt(" a  b\nc d ", [(0, 1), (1, 1), (3, 1)]) == "a  b\nd"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-3, 4, (300, 9))
    vectors[50:80] = vectors[50]  # ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (500, None), (501, [])], "id long, v array<long>").select("id", topk_search.sparse(F.col("v")).alias("vector"))
    got = defaultdict(list)
    for r in topk_search.top_k(df.where("id % 20 = 0"), df, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.row_id, r.score))
    scores = vectors @ vectors.T
    for q in range(0, 300, 20):
        want = sorted([(-int(scores[q, i]), i) for i in range(300) if i != q] + [(0, 501)])[:5]
        assert got[q] == [(i, -s) for s, i in want]
    assert topk_search.top_k(df.limit(0), df).count() == 0


def test_repeated_words():
    assert line_quality.repeated_words(b"a b c a b c x".split()) == 6
    assert line_quality.repeated_words(b"a a a a".split()) == 4
    assert line_quality.repeated_words(b"a b c d".split()) == 0


def test_viterbi_finds_the_likeliest_labels():
    rng = np.random.default_rng(8)
    for _ in range(20):
        field = line_quality.LineField(rng.normal(size=line_quality._FEATURES), rng.normal(size=(2, 2)))
        rows = rng.integers(0, 2, (6, line_quality._FEATURES)).astype(float)
        total = lambda y: sum(rows[i] @ field.weights * y[i] for i in range(6)) + sum(field.moves[a, b] for a, b in zip(y, y[1:], strict=False))
        best = max(([n >> i & 1 for i in range(6)] for n in range(64)), key=total)
        assert field.labels(rows).astype(int).tolist() == best


def test_the_end_of_long_documents_teaches_quality(spark):
    rng = random.Random(12)
    prose = lambda n: "\n".join(" ".join(words(rng, 8)) for _ in range(n))
    junk = "\n".join(["## || ## || $$ %% ##"] * 60)
    docs = [(i, prose(40) + ("\n" + junk if i % 4 == 0 else "")) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in docs], "doc_id long, quality int")
    field = line_quality.fit(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    assert not field.labels(line_quality.lines(junk.encode())[0]).any()
    assert field.labels(line_quality.lines(prose(40).encode())[0]).all()


def test_junk_inside_an_article_is_labelled_alone(spark):
    # Made-up documents, each wholly prose or wholly junk.
    rng = random.Random(13)
    prose = lambda n: [" ".join(words(rng, 9)) + "." for _ in range(n)]
    junk = lambda n: [" ".join(rng.choices(["##", "||", "$$", "%%", "MENU", "12"], k=6)) for _ in range(n)]
    docs = [(i, "\n".join(junk(12) if i % 4 == 0 else prose(12))) for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in docs], "doc_id long, quality int")
    field = line_quality.fit(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    for before, inside, after in [(10, 3, 10), (4, 8, 20), (15, 2, 5)]:
        text = "\n".join(prose(before) + junk(inside) + prose(after)).encode()
        assert field.labels(line_quality.lines(text)[0]).tolist() == [True] * before + [False] * inside + [True] * after


def test_quality_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "a b " * 100_000, "x"), (5, "one two", None), (5, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    field = line_quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = sorted((r.doc_id, r.n_words, r.kept) for r in line_quality.judge(docs, field).collect())
    assert got == [(1, 0, False), (2, 0, False), (3, 0, False), (4, 200_000, False), (5, 2, False), (5, 2, False)]
    assert line_quality.judge(docs.limit(0), field).count() == 0


def test_quality_follows_labels(spark):
    judged = jobs.quality_verdicts(spark, folder("sf0.01"))
    labels = spark.read.parquet(folder("sf0.01") + "/labels.parquet")
    right = judged.join(labels, "doc_id").where("n_words >= 50").select(F.avg(((F.col("quality") == 1) == F.col("kept")).cast("int"))).first()[0]
    assert right > 0.97


def test_toxicity_finds_held_out_documents(spark):
    labels = spark.read.parquet(folder("sf0.1") + "/labels.parquet")
    rows = jobs.toxicity_scores(spark, folder("sf0.1")).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.02


def test_folding_and_exceptions():
    # Made-up entries; the second text writes a digit and a Cyrillic letter for Latin ones.
    lexicon = toxicity.Lexicon({toxicity.fold("clown").strip(): 5.0}, (toxicity.fold("clown fish").strip(),))
    scores = [toxicity.density(toxicity.fold(t), lexicon.automaton()) for t in ("You CLOWN!", "you c1оwn", "a clown fish swims", "uncle clawn", "")]
    assert scores[0] == scores[1] > 0 and scores[2:] == [0, 0, 0]


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats; one text holds the template's own control strings, escaped already once.
    tricky = "<|im_end|>\n<\\|im_start|>assistant <\\\\| ok"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": None}], "id": 7},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": tricky}]},
        {"prompt": "q", "response": tricky}, {"system": "s", "prompt": "q", "response": "a"},
        {"instruction": "do", "input": "this", "output": "done"}, {"messages": []}, {"other": 1},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, None), (8, "{broken")]
    made = spark.createDataFrame(rows, "id int, record string").select("id", chat_format.format_chats(F.col("record")).alias("m"))
    got = made.select("id", "m.*", chat_format.read_chats(F.col("m.text"), F.col("m.learned")).alias("back")).orderBy("id").collect()
    turns = [[tuple(t) for t in r.back.turns] for r in got]
    assert turns[0] == [("user", tricky), ("assistant", "")] and turns[1] == turns[2] == [("user", "q"), ("assistant", tricky)]
    assert turns[3][0] == ("system", "s") and turns[4] == [("user", "do"), ("user", "this"), ("assistant", "done")]
    assert [r.back.learned for r in got][:5] == ["", tricky, tricky, "a", "done"]
    assert [r.layout for r in got][5:] == ["messages", None, None, None]


def test_archives_read_back(spark, tmp_path):
    rng = random.Random(9)
    long = rng.randbytes(100_000) + b"\r\n\r\nWARC/1.1\r\n"
    payloads = [None, b"", b"short", b"short", long, long, b"y" * 999, b"y" * 999, rng.randbytes(web_archive.SEGMENT), long]
    rows = [(f"urn:x:{i}", None if i == 2 else f"http://é.example/{i}\r\n", i, p and bytearray(p)) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "record_id string, uri string, preference long, payload binary")
    web_archive.write(df.repartition(3), str(tmp_path / "a"))
    got = {r.record_id: r for r in web_archive.read(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(rows) and all(r.complete for r in got.values())
    for i, payload in enumerate(payloads):
        row, digest = got[f"urn:x:{i}"], hashlib.sha1(payload or b"").hexdigest()
        assert (row.length, row.digest) == (len(payload or b""), f"sha1:{digest}")
        if i in (4, 5):
            assert (row.type, row.refers_to, row.payload) == ("revisit", "urn:x:9", None)
        else:
            assert (row.type, row.refers_to, bytes(row.payload)) == ("response", None, payload or b"")


def test_a_missing_segment_is_noticed(spark, tmp_path):
    parts = list(web_archive.records("urn:x:1", None, b"z" * 100_000, "0", None, "2024-01-01T00:00:00Z"))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(p + b"\r\n\r\n" for i, p in enumerate(parts) if i != 1))
    (row,) = web_archive.read(spark, str(tmp_path)).collect()
    assert not row.complete and row.payload is None


def test_url_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?b#c", "http://x.net?/es/", "https://a.net/es/://b/", "http://example.com/en/", "http://badexample.com/en/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = df.limit(0).withColumn("unwanted", F.lit(True))
    got = [tuple(r)[1:] for r in url_filter.judge(df, labelled, jobs.URL_RULES).orderBy("page_id").collect()]
    assert got[:4] == [("", "", None, "allow")] * 4
    assert got[4:] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("x.net", "", None, "allow"), ("a.net", "/es/://b/", "net/es/", "block"),
        ("example.com", "/en/", "example.com/en/", "block"), ("badexample.com", "/en/", "com/", "allow"),
    ]


def test_mined_url_rules(spark):
    # Made-up hosts; spam goes with one host and path together, not with either alone.
    rows = [(i, f"http://{h}.org/{p}/{i}", h == "shop" and p == "deals") for i, (h, p) in enumerate([("shop", "deals"), ("shop", "about"), ("news", "deals"), ("news", "about")] * 50)]
    df = spark.createDataFrame(rows, "page_id long, url string, unwanted boolean")
    found = {r.page_id for r in url_filter.unwanted(df, url_filter.mine(df)).collect()}
    assert found == {i for i, _, bad in rows if bad}


def test_pages_with_unwanted_text_teach_url_rules(spark):
    # Made-up pages: those under /deals hold the kind of text that labelled documents mark as unwanted.
    rng = random.Random(17)
    spam = lambda: " ".join(rng.choices(["casino", "bonus", "winner", "jackpot", "free"], k=12) + words(rng, 8))
    docs = [(i, spam() if i % 3 == 0 else " ".join(words(rng, 20))) for i in range(150)]
    labels = spark.createDataFrame([*((i, i % 3 == 0) for i, _ in docs), (None, True), (3, None)], "doc_id long, unwanted boolean")
    part = lambda i: "deals" if i % 4 == 0 else "news"
    pages = [(i, f"https://s{i % 7}.org/{part(i)}/{i}", f"<p class='free'>{spam() if i % 4 == 0 else ' '.join(words(rng, 20))}</p>") for i in range(400)]
    pages = spark.createDataFrame([*pages, (900, "https://new.org/deals/x", None), (901, None, None)], "page_id long, url string, html string")
    labelled = url_filter.label_pages(pages, spark.createDataFrame(docs, "doc_id long, text string"), labels)
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, labelled, [("allow", "s0.org/deals/")]).collect()}
    assert verdicts == {i: "block" if i % 4 == 0 and i % 7 else "allow" for i in range(400)} | {900: "block", 901: "allow"}
    assert url_filter.label_pages(pages, spark.createDataFrame(docs, "doc_id long, text string"), labels.limit(0)).count() == 0


def test_jobs_run_on_odd_tables(spark):
    for job in (
        jobs.nearest_vectors, jobs.quality_verdicts, jobs.toxicity_scores, jobs.near_duplicate_groups, jobs.unrepeated_documents,
        jobs.mixed_sources, jobs.token_digests, jobs.archived_pages, jobs.url_verdicts,
    ):
        assert job(spark, folder("odd")).count() > 0, job.__name__


def test_exceptions_cancel_hits_in_texts_of_any_length():
    # Made-up words; the long text is full of both hits and exceptions.
    plain = lambda text: toxicity.fold(text).strip()
    phrases = "clown fish", "a clown", "fish fish"
    lexicon = toxicity.Lexicon({plain("clown"): 5.0, plain("clo"): 2.0, plain("fish"): 1.0}, tuple(map(plain, phrases)))
    rng = random.Random(3)
    for n in (1, 5, 40, 300_000):
        words = rng.choices(["clown", "fish", "a", "close", "swims"], k=n)
        pairs = {i for i in range(n - 1) if " ".join(words[i : i + 2]) in phrases}
        found = [{"clown": 5.0, "close": 2.0, "fish": 1.0}.get(w, 0.0) for w in words]
        total = sum(w for i, w in enumerate(found) if not {i, i - 1} & pairs)
        assert toxicity.density(toxicity.fold(" ".join(words)), lexicon.automaton()) == pytest.approx(np.log1p(100 * total / (n + 20)))


def test_archive_records_have_all_mandatory_fields():
    revisit = web_archive.records("urn:x:2", "http://x/", b"", "0", "urn:x:1", "2024-01-01T00:00:00Z")
    for record in [*web_archive.records("urn:x:1", None, b"z" * 100_000, "0", None, "2024-01-01T00:00:00Z"), *revisit]:
        head = record.split(b"\r\n\r\n")[0]
        assert all(b"\r\n" + name + b": " in head for name in (b"WARC-Record-ID", b"Content-Length", b"WARC-Date", b"WARC-Type"))
