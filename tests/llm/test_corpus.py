"""The corpus operators against brute force on small rows made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendline.llm import (bpe, common, decontaminate, exact_dedup, jaccard_join, licences, line_dedup, lm_score,
                           repeats, toxicity, warc)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, row string, digest string"


def _words(text):
    return WORD.findall((text or "").translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, nulls and odd characters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    out = [None, "", " ", "one", "ONE", "a" * 3000, "a" * 120, "x\ty  z", "x y z", "漢字 🎉 <|endoftext|>"]
    for i in range(60):
        out.append("\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(rng.randint(1, 12))))
        if i % 5 == 0:
            out.append(out[-1])
        if i % 6 == 0:
            out.append(out[-1] + " end")
        if i % 7 == 0:
            out.append(out[-1][:80] + passage + out[-1][80:])
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns only clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, "r", "d") for i, t in texts], DOCS).repartition(3)


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_exact_duplicates_keep_one_of_repeated_rows_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(rows).collect()) == ["a", "b"]


@pytest.mark.parametrize("broadcast_rows", [10 ** 6, 0])
def test_contamination(spark, docs, texts, broadcast_rows):
    items = [(1, " ".join(_words(texts[20][1])[:25])), (2, "one"), (3, None), (4, " ".join(_words(texts[30][1])[:7]))]
    windows = {}
    for item, text in items:
        found = _words(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(str(item))
    got = {r.doc_id: r for r in decontaminate.contamination(
        docs, spark.createDataFrame(items, "item_id long, text string"), broadcast_rows=broadcast_rows).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        found, hit, names = _words(text), set(), set()
        for window, ids in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= ids
        assert (got[i].n_words, got[i].n_hit, got[i].n_items) == (len(found), len(hit), len(names))
        assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_near_duplicates(docs, texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts if (w := _words(t))}
    near = {i: {j for j in sets if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for r in jaccard_join.near_duplicates(docs).collect():
        todo, group = [r.doc_id], {r.doc_id}
        while todo:
            new = near.get(todo.pop(), set()) - group
            group |= new
            todo += new
        assert r.class_id == min(group)
        assert r.n_links == len({frozenset(sets[j]) for j in near.get(r.doc_id, ())} - {frozenset(sets.get(r.doc_id, ()))})


def test_copies_similar_to_the_original_alone_meet_it_in_crowded_buckets(spark):
    rng = random.Random(3)
    original = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(original))]
    for i in range(1, 901):
        copy = list(original)
        for k, at in enumerate(rng.sample(range(5, 145, 10), 3)):
            copy[at] = f"n{i}x{k}"
        rows.append((i, " ".join(copy)))
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.class_id == 0 for r in found) >= 0.995 * len(rows)


def test_crowded_groups_lose_no_link(spark):
    """Copies made up for the test: all share a passage, and each is similar to some of the others."""
    rng = random.Random(4)
    original = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(2600):
        copy = list(original)
        for at in rng.sample(range(5, 145, 10), rng.choice([1, 2, 3])):
            copy[at] = f"n{i % 1300}x{at}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    numbers = {shingle: k for k, shingle in enumerate(set().union(*sets))}
    common = jaccard_join.common_numbers([np.array(sorted(numbers[x] for x in s)) for s in sets])
    near = common >= 0.8 * (2 * len(sets[0]) - common)
    copies = common == len(sets[0])
    want = [len({frozenset(sets[j]) for j in np.flatnonzero(near[i] & ~copies[i])}) for i in range(0, 2600, 100)]
    found = {r.doc_id: r.n_links for r in jaccard_join.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    got = [found[i] for i in range(0, 2600, 100)]
    assert all(0.99 * w <= g <= w for g, w in zip(got, want)) and max(want) > 1500


def test_near_copies_of_a_near_copy_are_dropped_from_crowded_groups(spark):
    """Texts made up for the test: 2,000 copies of one text, and 40 pairs whose second is similar to the first alone."""
    rng = random.Random(6)
    original = [f"w{i}" for i in range(150)]

    def changed(text, name, places):
        return [f"{name}x{i}" if i in places else word for i, word in enumerate(text)]

    rows = [changed(original, f"n{i}", {rng.randrange(5, 75, 10)}) for i in range(2000)]
    for i in range(40):
        link = changed(original, f"link{i}", {85, 95})
        rows += [link, changed(link, f"end{i}", {105, 115, 125})]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    assert [r.doc_id for r in jaccard_join.drop_near_duplicates(docs).collect()] == [0]


def test_repeated_passages(docs, texts):
    got, seen = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}, set()
    for i, text in texts:
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + n for k, part in enumerate(own) if part in seen for n in range(50)}
        seen.update(own)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_common_lines_are_cut_from_the_later_document(spark):
    block = "a line that both of them have\nand another one after it"
    rows = [(1, f"first\n{block}\nlast"), (2, f"other\n{block}\nend"), (3, None), (4, "short\nx"), (5, "long\nx")]
    got = {r.doc_id: r.text for r in line_dedup.drop_common_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "other\nend", 3: "", 4: "short\nx", 5: "long\nx"}


def _without_common_lines(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    return [r.text for r in line_dedup.drop_common_lines(rows).orderBy("doc_id").collect()]


def test_common_blocks_are_cut_whoever_has_their_lines_first(spark):
    a, b = "sixteen letters.", "eighteen letters.."
    assert _without_common_lines(spark, [a, b, f"{a}\n{b}", f"{a}\n{b}"]) == [a, b, f"{a}\n{b}", ""]
    one, two = "a first line of more than thirty characters", "a second line of more than thirty characters"
    assert _without_common_lines(spark, [f"{one}\n{two}", f"{two}\n{one}", f"{two}\n{one}"])[1:] == ["", ""]


def test_a_line_repeated_by_its_first_holder_is_cut_from_later_documents(spark):
    line = "a line of boilerplate that is long enough"
    first = f"p\n{line}\nq\n{line}\nr"
    assert _without_common_lines(spark, [first, f"x\n{line}\ny", f"{line}\nz"]) == [first, "x\ny", "z"]


def test_common_blocks_equal_brute_force(spark):
    rng = random.Random(7)
    lines = ["", " ", "x", "ten chars.", "fifteen chars..", "twenty-five characters...", "y" * 30, "z" * 40]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(2, 9))) for _ in range(60)]
    seen, want = set(), []
    for text in texts:
        own = text.split("\n")
        blocks = [(i, j) for i in range(len(own)) for j in range(i + 1, len(own) + 1)
                  if sum(len(x.strip(" ")) for x in own[i:j]) >= 30]
        gone = {k for i, j in blocks if tuple(own[i:j]) in seen for k in range(i, j)}
        seen.update(tuple(own[i:j]) for i, j in blocks)
        want.append("\n".join(x for k, x in enumerate(own) if k not in gone))
    assert _without_common_lines(spark, texts) == want


def test_token_ids_equal_the_tokenizer_file(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_texts(docs, path).collect()}
    for i, text in texts:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].decoded == (text or "")


def test_licences(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved"), (2, None), (3, "the general public")]
    got = {r.doc_id: r for r in licences.licence_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 2, 7, "cc-by,cc-by-nc,reserved")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[3].labels) == (0, 0, None, "")


def test_licence_places_equal_brute_force(spark):
    pick = random.Random(8)
    phrases = [key.split() for _, key, _ in licences.NOTICES]
    loose = sorted({w for p in phrases for w in p})
    rows = [(None, None), (1, ""), (1, ""), (2, "all rights all rights reserved reserved " * 20_000)]
    for i in range(150):
        found = [w for _ in range(pick.randrange(30)) for w in pick.choice([*phrases, pick.choices(loose, k=3)])]
        rows.append((i, pick.choice([" ", ", ", "-\n"]).join(found).title()))
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, matches string")
    got = Counter((r.doc_id, r.n_words, tuple(sorted((m.notice, m.start) for m in r.matches)))
                  for r in licences.scan_licences(docs).collect())
    want = Counter()
    for doc_id, text in rows:
        found = _words(text)
        want[doc_id, len(found), tuple((n, i) for n, p in enumerate(phrases) for i in range(len(found))
                                       if found[i] == p[0] and found[i:i + len(p)] == p)] += 1
    assert got == want


def test_archives(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a.org/x", long), (2, "http://b.org", long), (3, None, None), (4, "http://a.org/\n", "short"),
            (5, "http://a.org/x", "short")]
    got = warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in got} == {
        (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None)}
    assert {r.page_id: r.payload_bytes for r in got}[1] == len(long.encode())
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_scores_on_held_out_rows(spark, data_dir):
    tables = {n: spark.read.parquet(f"{data_dir}/sf0.1/{n}.parquet") for n in ("documents", "labels")}
    scored = toxicity.toxicity(tables["documents"], tables["labels"]).filter("held_out").join(tables["labels"], "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] >= 0.75 * (right[1, 1] + right.get((1, 0), 0))
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0]
    judged = lm_score.cross_entropy_difference(tables["documents"], tables["labels"].filter("quality = 1"))
    means = dict(judged.join(tables["labels"], "doc_id").groupBy("quality").avg("score").collect())
    assert means[1] < means[0]


def test_toxicity_without_labels_is_left_to_the_lexicon(spark):
    # Rude sentence made up for the test.
    docs = spark.createDataFrame([(1, "a calm and friendly text"), (2, "You stupid loser, what a pathetic idiot"), (3, None),
                                  (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(9, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert {r.doc_id: r.predicted for r in toxicity.toxicity(docs, known).collect()} == {1: 0, 2: 1, 3: 0, 4: 0}
        assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, known).collect()) == [1, 3, 4]


def test_slices_of_whole_keys_find_the_same_repeats(monkeypatch):
    rng = np.random.default_rng(6)
    key = rng.integers(0, 40, 500).astype(np.uint64)
    length = rng.integers(50, 114, 500)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 3000)
    slices = list(repeats._key_slices(key, length))
    assert len(slices) > 5 and sorted(np.concatenate(slices)) == list(range(500))
    assert sum(len(set(key[s])) for s in slices) == len(set(key))  # no key is in two slices
    assert max(length[s].sum() for s in slices) < 3000 + 50 * 114
    assert list(repeats._key_slices(key[:0], length[:0])) == []


def test_scores_tell_texts_in_any_script_apart(spark):
    # Made-up texts: much Latin text, and two sets of Chinese and Cyrillic words, one of them the target's.
    rng = random.Random(2)
    sets = ["天地玄黃宇宙洪荒", "日月盈昃辰宿列張"], [["слово", "книга", "школа"], ["шум", "крик", "гам"]]
    rows = [(i, " ".join(rng.choices(["plain", "latin", "words", "only"], k=200))) for i in range(100)]
    for i in range(100, 180):
        rows.append((i, (" " * (i // 2 % 2)).join(rng.choices(sets[i // 2 % 2][i % 2], k=40))))
    docs = spark.createDataFrame([*rows, (180, None)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in lm_score.cross_entropy_difference(
        docs, docs.filter("doc_id between 100 and 139 and doc_id % 2 = 0")).collect()}
    assert len(got) == 181 and (got[180].n_tokens, got[180].score) == (0, 0)
    assert got[0].n_tokens == 200 and got[100].n_tokens == 40
    for script in (0, 1):
        held_out = [[got[i].score for i in range(140, 180) if i // 2 % 2 == script and i % 2 == k] for k in (0, 1)]
        assert max(held_out[0]) + 1 < min(held_out[1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (exact_dedup.exact_duplicates(docs), decontaminate.contamination(docs, items),
                   jaccard_join.near_duplicates(docs), repeats.drop_repeats(docs), line_dedup.drop_common_lines(docs),
                   licences.licence_report(docs), toxicity.toxicity(docs, labels), warc.archive_round_trip(pages),
                   lm_score.cross_entropy_difference(docs, labels)):
        assert result.count() == 0


def test_word_counts_equal_those_of_the_windows(spark):
    texts = [None, "", " - ", "A-b c_D\x7fE", "Über Ünder\u00a0x", "naïve 東京 42!", "[x]`y`{Z}~@", "\x00a\x1fB"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string")
    counted = {r.id: r.n_words for r in decontaminate.word_counts(docs).collect()}
    assert counted == {r.doc_id: r.n for r in docs.selectExpr("doc_id", "text").select(
        "doc_id", F.size(common.words(F.col("text"))).alias("n")).collect()}
    assert counted[0] == 0 and counted[3] == 5 and counted[None] == 2


def test_contamination_runs_without_python(spark, docs, capsys):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    decontaminate.contamination(docs, items).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "MapInArrow" not in plan and "Python" not in plan


def test_contamination_reads_each_text_once(spark, docs, capsys):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    decontaminate.contamination(docs, items).explain()
    plan = capsys.readouterr().out
    assert "n_words" in plan and "text#" not in plan  # words were counted when the passages were looked up


def test_words_end_at_every_other_ascii_character(spark):
    texts = [f"{chr(i)}Ab{chr(i)}Ç{chr(i)}{chr(i)}9" for i in range(200)] + [None, "", " "]
    found = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", common.words(F.col("text")))
    assert dict(found.collect()) == {i: _words(text) for i, text in enumerate(texts)}
