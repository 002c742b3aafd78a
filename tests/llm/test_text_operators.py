"""The text operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import decontamination, mixing, sharding, simhash, token_blocks, token_counts, toxicity
from orderlake.llm.components import components
from orderlake.llm.encoding import Encoder, tokenizer_definition
from orderlake.llm.fingerprints import fingerprint, likeness
from orderlake.llm.html_text import rendered
from orderlake.llm.preference_chat import preference_rows
from orderlake.llm.winnowing import bind, chosen_grams, gram_hash, gram_position

WORDS = [f"word{i}" for i in range(500)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


ODD = [(None, None, None), (1, None, "a"), (2, "", None), (3, "one", "a"), (3, "one", "a"), (4, prose(4, 30_000), "b")]


def test_winnowing_keeps_the_rightmost_minimum_of_every_window(spark):
    texts = [prose(1, 60), "same " * 40, "a b", "a", prose(2, 9)]
    rows = spark.createDataFrame([(t.strip(),) for t in texts], "text string")
    hashes = F.transform(F.split("text", " "), lambda w: F.xxhash64(w))
    got = rows.select(
        bind(hashes, lambda h: F.transform(chosen_grams(h, 3, 1), gram_hash)).alias("all"),
        bind(hashes, lambda h: F.transform(chosen_grams(h, 3, 4), gram_position)).alias("kept"),
    ).collect()
    for row, text in zip(got, texts):
        # Equal grams differ in position, so with windows of one every gram is kept. The highest
        # bit counts as the sign when grams are compared.
        grams = [g - (1 << 34) if g >> 33 else g for g in row["all"]]
        expected = {
            min(range(i, min(i + 4, len(grams))), key=lambda p: (grams[p], -p)) for i in range(max(1, len(grams) - 3))
        }
        assert set(row["kept"]) == expected, text


def test_fingerprints_of_like_texts(spark):
    a, b = prose(1, 400), prose(2, 400)
    near = a.rsplit(" ", 40)[0]
    rows = spark.createDataFrame([(a, a), (a, near), (a, b), ("", None), (a, "")], "one string, other string")
    got = [r[0] for r in rows.select(likeness(fingerprint(F.col("one")), fingerprint(F.col("other")))).collect()]
    assert got[0] == 1 and got[1] > 0.8 and got[2] < 0.1 and got[3:] == [1, 0]


def test_one_more_shard_takes_rows_only_into_itself(spark, documents):
    rows = documents([*ODD, *[(i, "x", "a") for i in range(10, 2000)]])
    tree = sharding.even_tree(16)
    placed = sharding.sharded(rows, tree)
    assert placed.count() == rows.count() and placed.columns[-2:] == ["shard", "slot"]
    slots = placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    assert all(s == list(range(len(s))) for _, s in slots)
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree))
    moved = placed.where(F.col("shard") != grown).select(grown).distinct().collect()
    assert [r[0] for r in moved] == [16]
    assert sharding.sharded(rows.limit(0), tree).count() == 0


def test_the_grown_shard_is_the_shard_of_the_larger_tree(documents, tmp_path):
    rows = documents([(i, "x", "a") for i in range(3000)])
    pq.write_table(rows.toArrow(), tmp_path / "documents.parquet")
    spark = rows.sparkSession
    now = sharding.document_shards_job(spark, str(tmp_path)).select("doc_id", F.col("grown_shard").alias("shard"))
    later = sharding.document_shards_job(spark, str(tmp_path), 17).select("doc_id", "shard")
    assert now.exceptAll(later).count() == 0


def test_a_changed_weight_moves_rows_only_in_its_subtree(spark):
    tree = sharding.even_tree(8)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 2.0 if s.number == 0 else 1.0) for s in tree]
    moved = spark.range(5000).select(
        sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new")
    ).where("old != new").collect()
    assert moved and all(r["new"] < 4 for r in moved)  # region 0 holds shards 0 to 3


def test_mix_meets_targets_with_whole_documents(spark, documents):
    rows = documents([*ODD, *[(i, prose(i, 1 + i % 50), "abc"[i % 3]) for i in range(10, 1500)]])
    sized = mixing.sized_documents(rows)
    targets = {r["source"]: r for r in mixing.mixing_cuts(sized).collect()}
    total = sum(r["source_size"] for r in targets.values())
    assert sum(r["target"] for r in targets.values()) == pytest.approx(1.5 * total)
    taken = mixing.mixed(rows)
    assert taken.columns == rows.columns
    words = dict(taken.groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect())
    for source, row in targets.items():
        longest = 30_000 if source == "b" else 50
        assert abs((words.get(source) or 0) - row["target"]) <= longest / 2 + 1
    assert max(taken.where("doc_id > 9").groupBy("doc_id").count().toPandas()["count"]) <= 2
    assert mixing.mixed(rows.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, documents):
    rng = random.Random(5)
    base = prose(7, 300).split()
    copies = []
    for i in range(100, 400):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        copies.append((i, " ".join(words), "a"))
    rows = documents([*ODD, *copies, *[(i, prose(i, 100), "a") for i in range(1000, 1200)]])
    got = simhash.near_duplicate_groups(rows).where("doc_id IS NOT NULL").collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in got}
    ids, group = sorted(prints), {}
    bits = np.array([prints[i] for i in ids]).view(np.uint64)
    for first in ids:
        if first in group:
            continue
        todo = [first]
        while todo:
            at = todo.pop()
            if group.setdefault(at, first) == first:
                near = np.bitwise_count(bits ^ np.uint64(prints[at] % 2**64)) <= 4
                todo += [ids[i] for i in np.flatnonzero(near) if ids[i] not in group]
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    kept = simhash.without_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert Counter(r[0] for r in kept.where("doc_id IS NOT NULL").select("doc_id").collect()) == Counter(set(group.values()))


def test_links_within_cells_join_all_close_points():
    draw = random.Random(11)
    prints = np.array([sum(1 << b for b in draw.sample(range(64), draw.choice([1, 3, 5]))) for _ in range(600)], np.uint64).view(np.int64)
    cells = np.sort(np.array([draw.randrange(9) for _ in prints]))
    ids = np.arange(1000, 1600)

    def sets(links):
        found = {i: {i} for i in ids.tolist()}
        for a, b in links:
            if found[a] is not found[b]:
                found[a] |= found[b]
                for member in found[b]:
                    found[member] = found[a]
        return {frozenset(s) for s in found.values()}

    close = [
        (i, j)
        for i in range(600)
        for j in range(i)
        if cells[i] == cells[j] and ((int(prints[i]) ^ int(prints[j])) % 2**64).bit_count() <= 4
    ]
    got = simhash.local_links(cells, prints, ids, 4)
    assert sets(zip(*[x.tolist() for x in got])) == sets([(i + 1000, j + 1000) for i, j in close])


def test_crowded_groups_are_searched_in_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 20)
    prints = sorted({sum(1 << b for b in random.Random(i).sample(range(40), 3)) for i in range(300)})
    points = spark.createDataFrame(list(enumerate(prints)), "id bigint, fingerprint bigint")
    cells = simhash.searched_together(points)
    pairs = cells.alias("x").join(cells.alias("y"), "cell").where("x.id < y.id").select("x.id", "y.id").distinct()
    met = {tuple(r) for r in pairs.collect()}
    close = {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= 4}
    assert close <= met


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (200, 200)]
    got = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_decontamination_finds_every_passage(spark, documents):
    item, short = prose(50, 40), "Rare, Short passage!"
    items = [(1, item), (2, item.upper()), (3, short), (4, None), (5, ""), (6, "left half"), (6, "right half")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    passage = " ".join(item.split()[5:18])
    rows = documents(
        [
            *ODD,
            (10, prose(1, 60) + " " + passage + " " + prose(2, 60), "a"),
            (11, prose(1, 60) + " " + " ".join(item.split()[5:17]) + " " + prose(2, 60), "a"),
            (12, prose(3, 2000) + " " + passage, "a"),
            (13, "x rare short-passage y", "a"),
            (14, "left half, right half", "a"),
        ]
    )
    found = {r["doc_id"]: r for r in decontamination.contamination(rows, benchmark).collect()}
    assert {i: (r["n_hit"], r["item_ids"]) for i, r in found.items()} == {
        10: (13, ["1", "2"]), 12: (13, ["1", "2"]), 13: (3, ["3"]), 14: (4, ["6"])
    }
    kept = decontamination.decontaminated(rows, benchmark)
    assert kept.columns == rows.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 2, 3, 4, 11, 12}


def brute_force_overlap(text: str, items: dict[str, str]) -> tuple[int, list[str]]:
    """Words of a text inside any 13 words of an item (all words of a shorter one), and those items."""

    def plain(t: str) -> list[str]:
        return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))

    held, hit, found = plain(text), set(), set()
    for item_id, item in items.items():
        wanted = plain(item)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(held) - size + 1):
            if tuple(held[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(hit), sorted(found)


def test_decontamination_matches_brute_force(spark, documents):
    draw = random.Random(21)
    items = {str(i): " ".join(draw.choices(WORDS, k=draw.choice([2, 5, 12, 13, 14, 40]))) for i in range(60)}
    texts = {}
    for i in range(200):
        parts = [" ".join(draw.choices(WORDS, k=draw.randrange(30)))]
        for _ in range(draw.randrange(5)):  # pieces of items, repeated pieces among them
            words = items[str(draw.randrange(60))].split()
            start = draw.randrange(3)
            parts += [" ".join(words[start : start + draw.randrange(10, 45)]) * draw.choice([1, 1, 2]), draw.choice(WORDS)]
        texts[i] = " ".join(parts)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.contamination(documents([(i, t, "a") for i, t in texts.items()]), benchmark).collect()
    expected = {i: brute_force_overlap(t, items) for i, t in texts.items()}
    assert {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in found} == {i: e for i, e in expected.items() if e[0]}


def test_toxic_words_are_found_in_held_out_texts(spark, documents):
    # Insults, made up for this test.
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 80).split()
        if toxic := i % 5 == 0:
            words[rng.randrange(80)] = rng.choice(["grumblefink", "snotwaffle"])
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    labelled = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    table = documents([*rows, (None, None, None), (9000, "", None)])
    model = toxicity.trained(table, labelled.where("doc_id < 400"))
    scored = table.select("doc_id", "text", toxicity.scored(F.col("text"), model).alias("t")).collect()
    for r in scored:
        assert (r["t"]["score"] >= toxicity.REJECTED_FROM) == (r["doc_id"] is not None and r["doc_id"] < 600 and r["doc_id"] % 5 == 0)
        for span in r["t"]["spans"]:
            assert r["text"][span["start"] : span["end"]] in ("grumblefink", "snotwaffle")
    assert toxicity.without_toxic(table, labelled.limit(0)).count() == table.count()


def test_long_sentences_and_batches_keep_their_spans():
    # Made-up insult "zorgblat"; no sentence ends, so the whole text is one chain.
    model = toxicity.fitted({"^zorg": 6.0}, ["a zorgblat here"] * 9, ["a word here"] * 9, 0.5)
    long = " ".join(["plain"] * 3000 + ["zorgblat"] + ["plain"] * 3000)
    texts = ["", None, long, "a zorgblat", "clean"] * 3
    scores, spans = model.scores(texts)
    alone = [model.scores([t]) for t in texts]
    assert np.allclose(scores, [s[0] for s, _ in alone]) and spans == [p[0] for _, p in alone]
    assert [long[a:b] for a, b in spans[2]] == ["zorgblat"]
    assert [len(p) for p in toxicity.text_slices(["ab", None, "abcdef", "a", ""], 3)] == [2, 1, 2]


def test_evidence_for_toxic_words_does_not_depend_on_corpus_size(documents, spark):
    # Insults, made up for this test: one common, one in a tenth of toxic and few clean texts.
    rows = []
    for i in range(8000):
        rows.append((2 * i, f"{prose(i, 12)} {'snotwaffle' if i % 10 == 0 else 'grumblefink'}", "a"))
        rows.append((2 * i + 1, f"{prose(10_000 + i, 12)} {'snotwaffle' if i % 500 == 0 else 'fine'}", "a"))
    labels = spark.range(16_000).select(F.col("id").alias("doc_id"), (1 - F.col("id") % 2).cast("int").alias("toxic"))
    grams = toxicity.trained(documents(rows), labels).evidence.grams
    assert {"^grumb", "^snotw"} <= grams.keys()


def test_rare_insults_count_and_copies_do_not(spark):
    # Made up for this test: an insult in under 1% of toxic texts, and a harmless word that stands
    # only in copies of one toxic text, some with a changed word.
    rows = [(prose(i, 12), i % 2) for i in range(8000)]
    rows += [(f"{prose(10_000 + i, 12)} zwibbledorf", 1) for i in range(30)]
    rows += [(f"{prose(7, 400)} teaspoon {'word1' if i % 2 else 'word2'}", 1) for i in range(60)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, text string, toxic int")
    grams = {r["gram"] for r in toxicity.gram_odds(table).collect()}
    assert "^zwibb" in grams and "^teasp" not in grams


def test_encoder_equals_the_tokenizer():
    definition = tokenizer_definition()
    whole, ours = Tokenizer.from_str(definition), Encoder(definition)
    for text in ["", " ", "a  b", "It's \n\n 12 été<|endoftext|> x ", "\tx   y\n z  w\x1c q", "日本 語 👍🏽 ok", prose(1, 500), "x²., y,'s a.b,c \n d \n", "é.'ll _a, ١٢,\x85\xa0r"]:
        expected = whole.encode(text, add_special_tokens=False)
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == expected.ids, text
        assert list(zip(*map(np.ndarray.tolist, ours.spans(text)))) == expected.offsets, text


def test_texts_encoded_together_have_the_ids_of_each():
    definition = tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    texts = ["", "one two", " one\x1f two", "é²  x\x1d y, z", "a<|endoftext|> b", *[prose(i, 400) for i in range(600)]]
    expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(Encoder(definition).all_ids(texts)) == expected


def test_token_blocks_round_trip(spark, documents, tmp_path, monkeypatch):
    ids = np.random.default_rng(1).integers(0, 2**32, 150_000, dtype=np.uint32)
    assert (token_blocks.unpacked(token_blocks.packed(ids)) == ids).all()
    rows = documents([*ODD, *[(i, prose(i, 300), "a") for i in range(10, 200)]])
    token_blocks.write_token_blocks(rows, str(tmp_path / "blocks"), tokenizer_definition())
    got = token_blocks.read_token_blocks(spark, str(tmp_path / "blocks")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in rows.collect()), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        expected = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [token_blocks.END_ID]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, expected)
        start += len(expected)


def test_tokens_go_to_the_part_that_holds_most_of_them(spark, documents):
    first, end = np.array([0, 3, 6]), np.array([3, 6, 8])
    assert token_counts.tokens_per_part([4, 0, 4], first, end).tolist() == [1, 0, 2]
    assert token_counts.tokens_per_part([0], np.array([], int), np.array([], int)).tolist() == [0]
    rows = documents([*ODD, (7, "One line.\nAnother  line\n\nend", "a")])
    parts = token_counts.section_tokens(rows, token_counts.paragraphs(F.col("text")), tokenizer_definition())
    counts = [r["n_tokens"] for r in parts.where("doc_id = 7").orderBy("part").collect()]
    assert len(counts) == 4 and sum(counts) == len(Tokenizer.from_str(tokenizer_definition()).encode("One line.\nAnother  line\n\nend").ids)


def test_null_parts_and_documents_without_parts(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [None, "a word"])], "doc_id int, parts array<string>")
    got = token_counts.section_tokens(rows, F.col("parts"), tokenizer_definition()).collect()
    assert sorted((r["doc_id"], r["part"], r["n_chars"]) for r in got) == [(3, 0, 0), (3, 1, 6)]


def test_page_text_is_laid_out():
    page = """<html><head><title>t</title></head><body><h1>Head &amp; more</h1><p>One<p>Two <b>bold</b><br>next
      <script>x = "<p>no</p>"</script><div style="display:none">no</div><ul><li>a<li>b<ol start=3><li>c</ol></ul>
      <table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre> a\n  b</pre>"""
    assert rendered(page).split("\n") == [
        "Head & more", "", "One", "", "Two bold", "next", "", "- a", "- b", "", "  3. c", "",
        "Name       N", "long name  1", "", " a", "  b",
    ]
    assert rendered(None) == rendered("") == rendered("<p hidden>x") == ""


def test_only_hidden_elements_are_left_out():
    for seen in ('title="the hidden cost"', 'class="nav hidden md:flex"', 'style="overflow: hidden !important"', "data-x='display:none'"):
        assert rendered(f"<div {seen}>text</div>") == "text", seen
    for unseen in ("hidden", 'id=a HIDDEN=""', 'style="color: red; display : none !important"', "style=visibility:hidden"):
        assert rendered(f"<div {unseen}>text</div>") == "", unseen


def test_text_of_formulas_drawings_and_forms_comes_out():
    page = """<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math></p>
      <svg><title>no</title><text>North</text><text>South</text></svg><textarea>a\n b</textarea>
      <select><option>red<option>blue</select><object>plan</object>"""
    assert rendered(page).split() == ["Let", "x=1", "North", "South", "a", "b", "red", "blue", "plan"]


def test_quotes_outside_of_values_hide_no_text():
    assert rendered("<p title=it's>Visible</p><p>and it's here</p>") == "Visible\n\nand it's here"
    assert rendered("""<p class='a>b' data-x="it's" '>one</p>1 < 2 <b""") == "one\n\n1 < 2"
    assert rendered("<p style=display:none title='x'>gone</p><a href=/a/>link</a> <i x= hidden>kept</i>") == "link kept"


@pytest.mark.parametrize("part", ["<a '", '<a b="', "<!x", "</a", "<a b", "<td colspan=1000 rowspan=0>x", "<", "<a =\"'"])
def test_reading_takes_time_in_proportion_to_the_page(part):
    started = time.process_time()
    rendered(part * 40_000)
    assert time.process_time() - started < 5


def test_cells_that_span_columns_and_rows_keep_later_ones_aligned():
    page = (
        "<table><tr><th>day<th colspan=2>sales<th>note<tr><td rowspan=2>Monday<td>1<td>200<td>a"
        "<tr><td>30<td>4<td>b<tr><td colspan=3>all of these together<td>c</table>"
    )
    assert rendered(page).split("\n") == [
        "day     sales          note",
        "Monday  1   200        a",
        "        30  4          b",
        "all of these together  c",
    ]


def test_deeply_nested_pages_are_laid_out():
    for tag in ("font", "div", "pre", "blockquote"):
        assert rendered(f"<{tag}>" * 5000 + "text") == "text", tag
    assert rendered("<table><tr><td>" * 1000 + "text") == "text"


def test_preference_rows_share_their_prompt(spark):
    # Chat turns, made up for this test.
    turns = [(1, s, 0, "user", "Hi") for s in (True, False)] + [
        (1, True, 1, "assistant", "Hello!"), (1, False, 1, "assistant", "Go away."), (2, True, 0, "user", "alone"),
        (3, True, 0, "user", None), (3, False, 0, "user", None), (3, True, 1, "assistant", "x"),
    ]
    rows = spark.createDataFrame(turns, "pair_id int, preferred boolean, turn int, role string, text string")
    got = {r["pair_id"]: r for r in preference_rows(rows).collect()}
    assert set(got) == {1, 3} and got[1]["prompt"] == "<|im_start|>user\nHi<|im_end|>\n"
    assert [tuple(s) for s in got[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("Hello!<|im_end|>\n", True)]
    assert got[3]["n_shared"] == 1 and got[3]["rejected"] == []
