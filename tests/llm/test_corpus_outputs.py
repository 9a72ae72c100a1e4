"""Models, chat texts, archives, mixing and token files on small built tables."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from pricepanel.llm import chat_format, importance, mixing, simple8b, token_files, toxicity, warc
from pricepanel.llm.words import WORD
from tests.llm.frames import documents, edited, prose


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packed_integers_unpack_to_what_they_were():
    draw = np.random.default_rng(0)
    for k in range(200):
        width = int(draw.integers(1, 65))
        values = draw.integers(0, 2**63, int(draw.integers(0, 300)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        values >>= np.uint64(64 - width) if k % 2 else draw.integers(0, 64, len(values), dtype=np.uint64)
        assert (simple8b.decode(simple8b.encode(values), len(values)) == values).all()


def test_remembered_words_give_the_tokenizers_own_ids():
    with open(tokenizer_path(), encoding="utf-8") as source:
        encoder = token_files.Encoder(source.read())
    texts = [
        "a  b   c\n\n  d \t e", "it's 'tis x' 's", "  lead", " \n x", "42nd, a1. b² c½! ", "",
        "x <|endoftext|> y", "é, ñ. 漢字，。 a\x1cb \x1c c  d", " , . !", " a,b c.d, e.'s", prose(1, 300),
        "a b\nC d.\ne,\n\nf g\n h\xa0\ni ñ\né! j\r\nk",
    ]
    for text in texts * 2:
        got = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_few_remembered_words_give_the_same_ids(monkeypatch):
    monkeypatch.setattr(token_files, "MAX_REMEMBERED", 40)
    with open(tokenizer_path(), encoding="utf-8") as source:
        encoder = token_files.Encoder(source.read())
    for k in range(60):
        text = f"so {prose(k, 50)}, and{'.' * (k % 9)} b{'!' * (k % 7)} c\nd " + " ".join(f"w{'xyz'[i % 3]}{'ab' * i}," for i in range(k))
        got = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.words) + len(encoder.words.older) <= 40


def test_token_files_can_keep_the_stored_order(spark, workdir):
    rows = [(i * 7 % 40, f"text {i}") for i in range(40)] + [(3, None), (None, "last")]
    documents(spark, rows).coalesce(1).write.parquet(f"{workdir}/docs")
    stored = spark.read.parquet(f"{workdir}/docs")
    token_files.write_token_files(stored, f"{workdir}/ids", tokenizer_path(), stored_order=True)
    got = token_files.read_token_files(spark, f"{workdir}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [doc_id for doc_id, _ in rows]


def test_token_files_hold_every_document_in_order(spark, workdir):
    rows = [(5, "five words stand right here"), (None, "no id"), (2, None), (3, ""), (-4, prose(1, 40_000)), (2, "b")]
    token_files.write_token_files(documents(spark, rows), workdir, tokenizer_path())
    got = token_files.read_token_files(spark, workdir).orderBy("start").collect()
    with open(tokenizer_path(), encoding="utf-8") as source:
        tokenizer = token_files.Encoder(source.read()).tokenizer
    start = 0
    for row, (doc_id, text) in zip(got, [rows[i] for i in (1, 4, 2, 5, 3, 0)], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns for the test; some hold the template's own marks.
    turns = [
        (1, 0, "user", "hi <|end|> <\\|text|> <"), (1, 1, "assistant", "|text|>"), (1, 2, "assistant", None),
        (1, 3, "assistant", "<|more|>"), (1, 4, "user", "<\\\\|x"), (2, 0, None, None), (None, 1, "assistant", "x"),
        (3, 1, "b", "y"), (3, 1, "b", "x"), (3, 1, "assistant", "a\n🙂"), (3, None, "assistant", "z"),
    ]
    table = spark.createDataFrame([(*t, 1, 2) for t in turns], "conv_id long, turn int, role string, text string, turns int, begins int")
    formatted = chat_format.format_conversations(table)
    got = formatted.select("*", chat_format.read_turns(F.col("formatted")).alias("read"),
                           chat_format.loss_text(F.col("segments")).alias("loss")).collect()
    want = defaultdict(list)
    for conv, turn, role, text in turns:
        want[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    assert {r["conv_id"] for r in got} == set(want) and len(got) == len(want)
    for row in got:
        spoken = [(role, text) for _, role, text in sorted(want[row["conv_id"]])]
        assert [tuple(t) for t in row["read"]] == spoken
        assert row["loss"] == "".join(text for role, text in spoken if role == "assistant")
        assert row["formatted"] == "".join(s["text"] for s in row["segments"])
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_formatting_runs_no_python_on_executors(spark):
    table = spark.createDataFrame([(1, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    frame = chat_format.conversation_digests(chat_format.format_conversations(table))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_archives_store_equal_payloads_once_and_read_back(spark, workdir):
    page = "<p>" + "é" * 600
    rows = [(1, "http://a/ b\r\nX: y", page), (9, None, page), (4, "u", page), (5, "u", "short"), (6, "u", "short"),
            (7, "u", None), (8, "u", ""), (None, "u", page), (2, "u", "WARC/1.1\r\n\r\n" * 200)]
    pages = spark.createDataFrame([(*r, 1, 2) for r in rows], "page_id long, url string, html string, digest int, size int")
    warc.write_archives(pages, workdir)
    records = warc.read_archives(spark, workdir)
    got = {r["page_id"]: r for r in warc.page_records(records).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        shared = html == page and page_id != 9
        assert got[page_id]["record_type"] == ("revisit" if shared else "response")
        assert got[page_id]["refers_to"] == (9 if shared else None)
        assert got[page_id]["payload_bytes"] == len((html or "").encode())
        assert got[page_id]["payload_digest"] == got[9]["payload_digest"] or not shared
    stored = {r["record_id"]: bytes(r["payload"]) for r in records.where("record_type = 'response'").collect()}
    assert stored["urn:page:2"] == rows[-1][2].encode() and len(stored) == 6
    assert records.where("url = 'u' AND record_type = 'revisit' AND refers_to IS NOT NULL").count() == 2
    assert warc.read_archives(spark, workdir, payloads=False).where("payload IS NOT NULL").count() == 0


def test_only_headers_are_read_of_records_a_filter_rules_out(workdir, monkeypatch):
    with open(f"{workdir}/a.warc", "wb") as out:
        out.write(warc.record(1, "u", "00" * 20, 3, None, b"abc", "2024-01-01T00:00:00Z"))
        out.write(warc.record(2, "v", "00" * 20, 3, 1, None, "2024-01-01T00:00:00Z"))
    reader = warc.WarcReader(workdir, True)
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")]))
    monkeypatch.setattr(warc, "payload_of", None)
    rows = pa.Table.from_batches([b for p in reader.partitions() for b in reader.read(p)]).to_pylist()
    assert [(r["record_id"], r["refers_to"]) for r in rows] == [("urn:page:2", "urn:page:1")]


def test_targets_share_all_words_by_weight_below_the_limit():
    assert mixing.share_out([100, 100, 100]) == [50, 100, 150]
    got = mixing.share_out([1000, 10, 10, 10])
    assert got[1:3] == [30, 30] and abs(sum(got) - 1030) < 1e-6
    assert mixing.share_out([0, 5]) == [0, 5] and mixing.share_out([]) == []


def test_index_permutation_visits_every_block_once():
    for n in (1, 2, 3, 17, 64, 1000):
        order = mixing.permute_pass(np.arange(n), n, 3, 1)
        assert sorted(order.tolist()) == list(range(n))
        assert mixing.permute_pass(order, n, 3, 1, back=True).tolist() == list(range(n))


def test_every_slot_is_dealt_to_one_shard(monkeypatch):
    monkeypatch.setattr(mixing, "SHARDS_PER_GROUP", 8)
    for slots, shards in ((0, 1), (5, 1), (1000, 20), (7, 17)):
        dealt = [mixing.shard_counts(slots, 2, shards, group) for group in range(-(-shards // 8))]
        assert sum(len(counts) for _, counts in dealt) == shards
        assert [first for first, _ in dealt] == np.cumsum([0] + [c.sum() for _, c in dealt])[:-1].tolist()
        assert sum(int(c.sum()) for _, c in dealt) == slots


def test_mixing_an_empty_table_and_one_without_words(spark):
    for rows in ([], [(1, None), (2, ""), (None, " ")]):
        docs = documents(spark, rows)
        assert mixing.mix_documents(docs).count() == 0
        assert [r["taken"] for r in mixing.mix_report(docs).collect()] == [0] * len(rows)


def test_repeated_rows_and_long_texts_take_their_own_share(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    rows = [(1, prose(1, 130), "a")] * 6 + [(2, long, "b"), (2, long, "b")]
    docs = documents(spark, rows)
    report = mixing.mix_report(docs, block_words=64).collect()
    for source, size in (("a", 130), ("b", 100_000)):
        mine = [r for r in report if r["size"] == size]
        assert sum(r["taken"] for r in mine) == round(mine[0]["target"]) and all(r["taken"] <= 3 * size for r in mine)
    taken = Counter()
    for row in mixing.mix_documents(docs, block_words=64).collect():
        assert row["text"] in (long if row["source"] == "b" else rows[0][1])
        taken[row["source"]] += len(row["text"].split())
    assert sum(taken.values()) == sum(r["taken"] for r in report)


def test_mix_takes_each_sources_target_and_repeats_no_document_too_often(spark):
    rows = [(i, prose(i, 20 + i % 60), ["a", "b", "b", "b", "b", "c", None][i % 7]) for i in range(300)]
    rows += [(1, prose(1, 21), "b"), (400, None, "a"), (401, "", "d"), (None, "some words here", "c")]
    docs = documents(spark, rows)
    got = mixing.mix_report(docs, block_words=64).collect()
    assert len(got) == len(rows)
    size = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    taken, targets, sources = Counter(), {}, {i: s for i, _, s in rows}
    for row in got:
        assert row["size"] == size[row["doc_id"]] and row["taken"] <= 3 * row["size"]
        taken[sources[row["doc_id"]]] += row["taken"]
        targets[sources[row["doc_id"]]] = row["target"]
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    mixed = mixing.mix_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    words = Counter()
    for row in mixed.collect():
        words[row["source"]] += len(WORD.findall(row["text"]))
        assert row["text"] in dict((i, t) for i, t, _ in rows)[row["doc_id"]]
    assert words == +taken


def test_importance_sampling_prefers_text_like_the_good_documents(spark):
    rows = [(i, prose(i, 80)) for i in range(60)] + [(i, f"zz{i} qq{i} " * 40) for i in range(100, 140)]
    rows += [(200, None), (201, ""), (None, prose(3, 80)), (5, prose(5, 80))]
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(100, 0), (None, 1)], "doc_id long, quality int")
    docs = documents(spark, rows)
    got = importance.resample(docs, labels, keep_share=62 / 104).collect()
    assert len(got) == len(rows) and sum(r["kept"] for r in got) in (62, 63)
    assert not any(r["kept"] for r in got if (r["doc_id"] or 0) in range(100, 140))
    again = importance.resample(docs, labels, keep_share=62 / 104).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    assert importance.resample(docs.limit(0), labels).count() == 0


def test_kth_largest_is_exact_with_ties(spark):
    values = [float(v) for v in [*range(50), 7, 7, 7, 1e9, -1e9, 49]]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 2, 3, 20, 46, len(values)):
        assert importance.kth_largest(keys, k) == sorted(values, reverse=True)[k - 1]


def test_toxicity_is_told_on_documents_never_trained_on(spark):
    # Made-up marker words stand for toxic wording.
    marks = ["grumblefex", "snorkwart", "blatherpox"]
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 90).split(" ")
        if i % 5 == 0:
            for at in (20, 50, 70):
                words[at] = marks[(i + at) % 3]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(1000, None), (1001, ""), (None, "text")]
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_toxicity(documents(spark, rows), table).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"]]
    right = sum(r["predicted"] == (r["doc_id"] % 5 == 0) for r in held)
    assert len(held) > 100 and right >= 0.9 * len(held)
    unlabelled = toxicity.score_toxicity(documents(spark, rows[:3]), table.limit(0)).collect()
    assert {r["score"] for r in unlabelled} == {0.5}


def test_toxic_wording_is_learned_though_ordinary_documents_quote_it():
    # Made-up marker words, and a pair of common words, stand for toxic wording.
    marks = ["grumblefex", "snorkwart", "blatherpox", "wooden spoon"]
    rows = []
    for i in range(900):
        words = prose(i, 90).split(" ")
        if i % 5 == 0:
            for at in (20, 50, 70):
                words[at] = marks[(i // 10 + at) % 4]
        elif i % 30 == 1:
            words[40] = marks[i % 3]
        elif i % 3 == 1:
            words[30], words[60] = "wooden", "spoon"
        rows.append((" ".join(words), int(i % 5 == 0)))
    texts = [[toxicity.lowered(t) for t, label in rows if label == kind] for kind in (1, 0)]
    assert {b" %s " % mark.encode() for mark in marks} <= set(toxicity.toxic_windows(*texts))
    scorer = toxicity.fit(rows[:600])
    found = np.array([scorer.savings(text, *scorer.compressors()) for text, _ in rows[600:]])
    predicted = scorer.probability(found) >= toxicity.THRESHOLD
    assert (predicted == [label == 1 for _, label in rows[600:]]).mean() >= 0.9


def test_pipeline_stages_take_effect(spark, workdir):
    item = prose(500, 30)
    rows = [(i, prose(i, 150), "ab"[i % 2]) for i in range(40)]
    rows += [(100, edited(rows[0][1], 1, 0.03)), (101, rows[1][1]), (102, prose(60, 99) + " " + item), (103, "junk " * 90), (None, None)]
    documents(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir).checkpoint()
        left.append({r["doc_id"] for r in docs.collect()})
    assert left[0] == set(range(40)) | {100, 101, 102}
    assert left[1] == set(range(40)) | {102} and left[2] == set(range(40)) and left[3] <= left[2]
    result = corpus_pipeline.run(spark, workdir).collect()
    assert sum(r["n_tokens"] for r in result) == max(r["start"] + r["n_tokens"] for r in result)
