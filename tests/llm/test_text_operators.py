"""Quality rules, decontamination, near duplicates and line dedup on small built tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pricepanel.llm import decontamination, line_dedup, order_minhash, quality_rules
from pricepanel.llm.components import connected_components
from pricepanel.llm.edit_distance import edit_distance, edit_similarity
from pricepanel.llm.words import PIECE_BYTES, WORD, shingles, word_hashes
from tests.llm.frames import documents, edited, prose

ODD = [
    (1, prose(1, 120)),
    (1, prose(1, 120)),
    (2, None),
    (3, ""),
    (None, prose(2, 90)),
    (4, " \n\t "),
    (5, "one"),
    (6, "漢字 é ñ 🙂 " * 30),
    (7, prose(3, 60) + "\n" + "x" * 200_000),
]


def test_word_hashes_agree_exactly_when_words_do():
    text = "ab  c\tab é c\nñandú " + "q" * (PIECE_BYTES + 3) + " ab " + "q" * (PIECE_BYTES + 3)
    words, hashes = WORD.findall(text), word_hashes(text).tolist()
    assert len(words) == len(hashes)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert len(word_hashes("")) == 0 and len(shingles(word_hashes("a b"), 5)) == 1


def plain_measures(text):
    words = re.findall("[^ \t-\r]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = sum(
        any(windows[tuple(words[i : i + 3])] > 1 for i in range(max(0, at - 2), min(at, len(words) - 3) + 1))
        for at in range(len(words))
    )
    lines = (text or "").split("\n")
    same = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, same, repeated


def test_quality_measures_match_plain_counts(spark):
    rows = [*ODD, (8, "a b c a b c d\na b\na b\n\n\n#*$"), (9, "spam spam " * 80), (10, "a b c\x1cd e")]
    got = quality_rules.quality_measures(documents(spark, rows)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r["doc_id"], *(r[n] for n in names)) for r in got) == Counter(
        (i, *plain_measures(t)) for i, t in rows
    )
    kept = {r["doc_id"]: r["kept"] for r in got}
    assert kept[1] and kept[None]
    assert not any(kept[i] for i in (2, 3, 4, 5, 6, 7, 9))


def test_quality_rules_reject_what_does_not_read_like_prose(spark):
    draw = random.Random(5)
    noise = " ".join("".join(chr(draw.randint(33, 900)) for _ in range(40)) for _ in range(80))
    menu = " ".join(f"item{i % 7}{i} of item{i % 7}{i - 1} is item" for i in range(900))
    docs = documents(spark, [(1, prose(1, 800)), (2, noise), (3, menu)])
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_an_encoded_stretch_shows_in_any_length(spark):
    draw = random.Random(6)
    encoded = "".join(draw.choice("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/") for _ in range(40_000))
    clean = prose(1, 60_000)
    docs = documents(spark, [(1, clean), (2, clean[:150_000] + " " + encoded + " " + clean[150_000:])])
    bands = ((0, 0.0, 100.0),)
    got = {r["doc_id"]: r for r in quality_rules.quality_measures(docs, bands).collect()}
    assert got[1]["kept"] and got[1]["bad_run"] <= 1
    assert not got[2]["kept"] and got[2]["bad_chunks"] < quality_rules.MAX_BAD_CHUNKS and got[2]["bad_run"] >= 9


def test_benchmark_copies_are_found_and_clean_documents_left_alone(spark):
    items = [(i, prose(100 + i, 30)) for i in range(20)] + [(90, None), (91, ""), (92, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = list(ODD)
    for i, text in items[:20]:
        rows.append((100 + i, prose(i, 80) + " " + text.upper() + " " + prose(i + 50, 80)))
        rows.append((200 + i, prose(i, 80) + " " + edited(text, i, 0.1) + " " + prose(i + 50, 80)))
    docs = documents(spark, rows)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(base + i, i) for i in range(20) for base in (100, 200)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(ODD)


def test_a_long_quote_from_a_longer_item_is_a_copy(spark):
    item = prose(700, 200).split(" ")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    quotes = {1: item[:90], 2: item[60:100], 3: item[-35:], 4: item[80:100]}
    rows = [(i, " ".join([prose(i, 90), *quote, prose(i + 50, 90)])) for i, quote in quotes.items()]
    found = decontamination.find_benchmark_items(documents(spark, rows), benchmark)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2, 3]


def test_local_alignment_matches_the_cell_by_cell_recurrence():
    draw = random.Random(2)
    for _ in range(60):
        a = [draw.randint(0, 4) for _ in range(draw.randint(1, 12))]
        b = [draw.randint(0, 4) for _ in range(draw.randint(1, 15))]
        best, above = 0, [0] * (len(b) + 1)
        for x in a:
            row = [0]
            for j, y in enumerate(b):
                row.append(max(0, above[j] + (1 if x == y else -1), above[j + 1] - 1, row[-1] - 1))
            above, best = row, max(best, *row)
        got = decontamination.align(np.array(a, np.uint64), [np.array(b, np.uint64)])
        assert got[0][0] == best


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_matches_the_full_table():
    draw = random.Random(3)
    for k in range(400):
        a = [draw.randint(0, k % 9 + 1) for _ in range(draw.randint(0, 14))]
        b = [draw.randint(0, k % 9 + 1) for _ in range(draw.randint(0, 14))]
        assert edit_distance(a, b, 20) == plain_distance(a, b)
        assert edit_distance(a, b, 3) == min(plain_distance(a, b), 4)


def test_edit_similarity_is_close_to_exact_and_never_overstated():
    for seed in range(20):
        a, b = word_hashes(prose(seed, 150)), word_hashes(edited(prose(seed, 150), seed, 0.1))
        exact = 1 - plain_distance(a.tolist(), b.tolist()) / max(len(a), len(b))
        assert exact - 0.02 <= edit_similarity(a, b, 0.8) <= exact


def test_connected_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: 0 if n < 50 else 100 if n < 200 else 200 for pair in links for n in pair}


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(7, 200)
    rows = [*ODD, (50, base), (49, base), (51, edited(base, 1, 0.05)), (52, edited(base, 2, 0.05))]
    rows += [(53, prose(8, 200)), (54, base[: len(base) // 2])]
    got = sorted(map(tuple, order_minhash.near_duplicates(documents(spark, rows)).collect()), key=str)
    classes = {i: 49 if i in (49, 50, 51, 52) else 2 if i in (2, 3, 4) else i for i, _ in rows}
    classes[4] = 4  # blanks alone are a text of their own
    assert got == sorted(((i, classes[i]) for i, _ in rows), key=str)
    kept = order_minhash.keep_one_per_class(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    want = [None, 1, 2, 4, 5, 6, 7, 49, 53, 54]
    assert sorted((r["doc_id"] for r in kept.collect()), key=lambda i: (i is not None, i)) == want


def shared_runs(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (a, b))
    return len(a & b) / len(a | b)


def test_classes_hold_the_copies_found_by_comparing_all_pairs(spark):
    draw = random.Random(8)
    texts = [prose(400 + i, 60) for i in range(12)]
    for i in range(90):
        # Copies of copies, some just below the least similarity to most of their family.
        texts.append(edited(draw.choice(texts), 500 + i, draw.choice([0, 0.02, 0.02, 0.12, 0.2])))
    words = [word_hashes(t.lower()).tolist() for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            apart = root[a] != root[b] and plain_distance(words[a], words[b]) <= 0.2 * 60
            if apart:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(documents(spark, enumerate(texts))).collect()}
    # No class joins texts that no chain of copies joins, and pairs that share 0.8 of their runs are together.
    assert all(root[a] == root[c] for a, c in got.items())
    alike = [(a, b) for a in range(len(texts)) for b in range(a) if shared_runs(words[a], words[b]) >= 0.8]
    assert len(alike) > 50 and all(got[a] == got[b] for a, b in alike)


def test_copies_alike_only_to_their_original_share_its_class(spark):
    base = prose(20, 300).split(" ")
    rows = [(1, " ".join(base))]
    for i in range(2, 62):
        at = i * 37 % 300
        rows.append((i, " ".join([*base[:at], prose(1000 + i, 60), *base[at:]])))
    got = order_minhash.near_duplicates(documents(spark, rows)).collect()
    assert {r["class_id"] for r in got} == {1} and len(got) == len(rows)


def test_no_copy_is_lost_among_many_texts_with_a_common_passage(spark):
    passage = prose(30, 60)
    # Made-up pairs: all texts share the passage, and only the two of a pair are alike.
    texts = [f"{passage} {prose(600 + i // 2, 60)}" for i in range(240)]
    texts = [edited(t, 900 + i, 0.06) if i % 2 else t for i, t in enumerate(texts)]
    words = [word_hashes(t.lower()) for t in texts]
    with np.errstate(over="ignore"):
        drawn = [set(order_minhash.sketches(w).tolist()) for w in words]
    alike = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if drawn[a] & drawn[b] and edit_similarity(words[a], words[b], 0.8) >= 0.8
    ]
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(documents(spark, enumerate(texts))).collect()}
    assert len(alike) > 100 and [pair for pair in alike if got[pair[0]] != got[pair[1]]] == []
    assert len(set(got.values())) == len(texts) - len(alike)


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BLOCK_WORDS", 2_000)
    test_no_copy_is_lost_among_many_texts_with_a_common_passage(spark)


def test_repeated_runs_of_lines_are_deleted_after_their_first_copy(spark):
    passage = prose(9, 70)
    rows = [
        (1, prose(10, 40) + " " + passage + "\n" + prose(11, 40)),
        (2, prose(12, 35) + " cut " + passage + " " + prose(13, 40)),
        (3, prose(14, 60)),
        (4, None),
        (5, ""),
        (6, "Yes. No. Yes. No. Yes. No."),
        (7, prose(15, 100) + "\n" + prose(15, 100)),
    ]
    got = {r["doc_id"]: r for r in line_dedup.delete_repeated_lines(documents(spark, rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1]
    assert got[4]["text"] is None and got[5]["text"] == "" and got[6]["deleted_lines"] == 0
    # The line that the cut word runs into differs from the first copy's.
    sentences = re.split(r"(?<=\.)\s", passage)
    assert not any(s in got[2]["text"] for s in sentences[1:])
    assert prose(13, 40) in got[2]["text"] and prose(12, 30) in got[2]["text"]
    assert len(got[7]["text"]) < len(rows[6][1]) / 2 + 50


def test_one_long_repeated_line_is_deleted_between_different_neighbours(spark):
    line = prose(30, 60).replace(".", "")
    rows = [(i, f"{prose(30 + i, 40)}\n{line}\n{prose(40 + i, 40)}") for i in (1, 2)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: rows[1][1].replace(line + "\n", "")}


def test_repeated_runs_around_a_more_frequent_passage_are_deleted_whole(spark):
    lines = prose(50, 80).split(". ")
    run = ". ".join(lines)
    rows = [(i, ". ".join([prose(60 + i, 39), *lines[i : i + 2], prose(80 + i, 40)])) for i in range(7)]
    rows += [(i, f"{prose(60 + i, 40)} {run} {prose(80 + i, 40)}") for i in (10, 11)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(documents(spark, rows)).collect()}
    assert got[11] == f"{prose(71, 40)} {prose(91, 40)}"


def without_repeats(rows, least):
    """Every stretch of lines looked up in all earlier places, one by one."""
    lines = {i: line_dedup.split_lines(text) for i, text in rows}
    first, gone = {}, {i: set() for i in lines}
    for i in sorted(lines):
        own = [line.strip() for line in lines[i]]
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(own[a:b])
                if sum(len(line.split()) for line in run) >= least:
                    if first.setdefault(run, (i, a)) != (i, a):
                        gone[i].update(range(a, b))
    return {i: "".join(line for k, line in enumerate(lines[i]) if k not in gone[i]) for i in lines}


def test_deleted_lines_agree_with_a_search_of_all_earlier_places(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_ROWS", 20)
    draw = random.Random(12)
    pool = [prose(200 + i, draw.choice([1, 2, 4, 7, 13])).replace(".", "") for i in range(25)]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(0, 14)))) for i in range(60)]
    copied = [draw.choice(rows)[1] + "\n" + draw.choice(rows)[1] for _ in range(30)]
    rows += [(100 + i, text) for i, text in enumerate(copied)]
    deleted = line_dedup.delete_repeated_lines(documents(spark, rows), window=24)
    got = {r["doc_id"]: r["text"] for r in deleted.collect()}
    # Every run of two dozen words and more goes, and nothing that stands nowhere else.
    most, least = without_repeats(rows, line_dedup.MIN_WORDS), without_repeats(rows, 24)
    assert all(len(most[i]) <= len(got[i]) <= len(least[i]) for i in got)
    assert all(got[i] == most[i] for i in got if most[i] == least[i]) and least != dict(rows)


def test_lines_of_equal_short_hash_both_stay(spark):
    heading, seen = prose(300, 60).replace(".", ""), {}
    for i in range(1_000_000):
        line = f"made up line number {i}"
        short = line_dedup.line_digests([line])[:4]
        if short in seen:
            break
        seen[short] = line
    rows = [(1, f"{heading}\n{seen[short]}"), (2, f"{heading}\n{line}"), (None, None), (2, f"{heading}\n{line}")]
    rows.append((9, "word " * 200_000 + "\n" + heading))
    got = line_dedup.delete_repeated_lines(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got) == [
        (0, ""), (1, rows[0][1]), (2, line), (2, line), (9, "word " * 200_000 + "\n")
    ]


@pytest.mark.parametrize("text", ["", "a", "a\n\nb. c!  d\n", " lead\n", "no end. ", "\n\n"])
def test_lines_join_back_to_the_text(text):
    assert "".join(line_dedup.split_lines(text)) == text


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.quality_measures(docs).count() == 0
    assert decontamination.find_benchmark_items(docs, benchmark).count() == 0
    assert order_minhash.near_duplicates(docs).count() == 0
    assert order_minhash.keep_one_per_class(docs).count() == 0
    assert line_dedup.delete_repeated_lines(docs).count() == 0
