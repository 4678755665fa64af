"""Corpus operators on small made-up texts, against plain versions of what they compute."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantline.llm import line_rules, ngram_join, substring_dedup
from plantline.llm.components import connected_components
from plantline.llm.decontamination import drop_leaks, find_leaks, item_blocks
from plantline.llm.language_id import fit_languages, identify_languages
from plantline.llm.license_scan import scan_licenses
from plantline.llm.line_rules import apply_rules
from plantline.llm.mixing import mix_copies, mix_documents
from plantline.llm.ngram_join import drop_near_duplicates, near_duplicates
from plantline.llm.quality_cnn import fit_quality, score_quality
from plantline.llm.substring_dedup import cut_repeats, repeated_passages
from plantline.llm.token_counts import count_tokens
from plantline.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, node string, score string"


def prose(seed, n, letters="etaoinshr"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, "s", "n", "x") for i, t, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Missing and empty texts, a blank one, one word, a repeated row, a missing id and a long text."""
    long = prose(1, 30_000)
    return table(spark, [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t", "en", "a"), (4, "One", "en", "b"), (5, "One two three", None, "b"),
                         (5, "One two three", None, "b"), (None, "no id here", "en", None), (8, long, "en", "a"), (9, prose(2, 60), "en", "b")])


def edited(text, at, word="zzz"):
    words = text.split(" ")
    words[at] = word
    return " ".join(words)


def test_token_counts_equal_whole_texts(spark, odd):
    import sentencepiece

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no vocabulary")
    with open(path, "rb") as file:
        model = file.read()
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["a  b " * 3000, "x" * 9000, " lead" * 2000 + "\n\n tail ", "▁ mark ▁" * 900, "<s> né ｆ </s>"]
    docs = odd.select("doc_id", "text").unionAll(spark.createDataFrame([(20 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, model).collect())
    want = sorted((str(r.doc_id), len((r.text or "").encode()), len(n := whole.encode(r.text or "")), len(n) > 4096) for r in docs.collect())
    assert got == want


def plain_components(texts, n, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.mark.parametrize(("n", "least"), [(3, 0.9), (5, 0.8)])
def test_near_duplicates_equal_all_pairs(spark, n, least):
    base = [prose(10 + k, size) for k, size in enumerate((25, 60, 150, 700))]
    texts, rng = {}, random.Random(3)
    for text in base:  # chains of edits, so that some texts link only through others
        for _ in range(12):
            texts[len(texts)] = text
            if rng.random() < 0.8:
                text = edited(text, rng.randrange(text.count(" ")), prose(rng.random(), 1))
    texts |= {100: None, 101: "", 102: "one", 103: "ONE", 104: "one two"}
    docs = table(spark, [(i, t, "en", "a") for i, t in texts.items()])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, n, least).collect()}
    assert got == plain_components(texts, n, round(100 * least))
    assert {r.doc_id for r in drop_near_duplicates(docs, n, least).collect()} == {root for _, root in got.values()}


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {r.n_shingles for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    groups = defaultdict(set)
    for r in connected_components(edges).collect():
        groups[r.root].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), [100, 101]]


def test_language_of_held_out_texts(spark, odd):
    letters = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}
    rows = [(i, prose(i, 40, letters[lang]), lang, "a") for i, lang in enumerate(list(letters) * 40)]
    filters = fit_languages(table(spark, rows[:90]))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table(spark, rows[90:]), filters).collect()}
    assert {i: lang for i, (lang, _) in got.items()} == {i: lang for i, _, lang, _ in rows[90:]}
    assert all(0 <= score <= 1 for _, score in got.values())
    unknown = {r.doc_id: r.lang_pred for r in identify_languages(odd, filters).collect()}
    assert unknown[1] == unknown[2] == unknown[3] == "und"
    assert identify_languages(odd, fit_languages(odd.limit(0))).count() == odd.count()


def test_many_and_rare_languages(spark):
    """Seventy made-up languages of two letters each; the last has 3 texts where others have 40, and the sample is small."""
    rows, held = [], []
    for lang in range(70):
        letters = chr(0x4E00 + 2 * lang) + chr(0x4E01 + 2 * lang)
        name, texts = f"l{lang:02}", 3 if lang == 69 else 40
        rows += [(100 * lang + i, prose(100 * lang + i, 30, letters), name, "a") for i in range(texts)]
        held.append((10_000 + lang, prose(50_000 + lang, 30, letters), name, "a"))
    filters = fit_languages(table(spark, rows), most=10)
    got = {r.doc_id: r.lang_pred for r in identify_languages(table(spark, held), filters).collect()}
    assert got == {i: name for i, _, name, _ in held}


def test_mix_reaches_its_targets(spark, odd):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 40), "en", "abc"[min(2, i // 300)]) for i in range(1000)]
    copies = mix_copies(table(spark, rows)).collect()
    by = defaultdict(list)
    for r in copies:
        by[r.source].append(r)
        assert 0 <= r.copies <= 2
    total = sum(r["size"] for r in copies)
    targets = {s: v[0].target for s, v in by.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert targets["a"] == 2 * by["a"][0].source_size  # a weighs most and stops at its limit
    for source, rows_of in by.items():
        assert abs(sum(r.copies * r["size"] for r in rows_of) - targets[source]) <= 80
    mixed = Counter(r.doc_id for r in mix_documents(table(spark, rows)).collect())
    assert mixed == {r.doc_id: r.copies for r in copies if r.copies}
    assert mix_copies(odd).count() == odd.count() and mix_documents(odd.limit(0)).count() == 0


def test_leaks_are_found_exactly(spark, odd):
    items = [(i, prose(50 + i, 15 + 9 * i)) for i in range(8)] + [(90, None), (91, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, f"{prose(i + 500, 80)} {text}.*** {prose(i + 600, 30)}", "en", "a") for i, text in items[:8]]
    rows += [(20, prose(700, 20) + " " + edited(items[7][1], 30) + " end", "en", "a"), (21, prose(800, 400), "en", "a"), (22, "this is too short too", "en", "a")]
    docs = table(spark, rows).unionAll(odd)
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(8)} | {(20, 7), (22, 91)}
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 10
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_edited_and_short_items_are_found(spark):
    items = [(i, prose(8000 + i, 100)) for i in range(60)] + [(90, "光合作用是在哪里进行的"), (91, "What is photosynthesis?")]
    rows = [(i, f"{prose(8100 + i, 50)} {edited(edited(text, 30), 70)} {prose(8200 + i, 50)}", "en", "a") for i, text in items[:60]]
    rows += [(90, "问题：光合作用是在哪里进行的？在叶绿体中。", "zh", "a"), (91, "Quiz: what is  photosynthesis", "en", "a"), (92, "what is photosynthesised", "en", "a")]
    found = {(r.doc_id, r.item_id): r.first_word for r in find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, i): 50 for i in range(60)} | {(90, 90): 0, (91, 91): 1}


def test_short_items_and_blocks_of_items(spark):
    related = prose(8400, 60)
    items = [(i, f"{related} {prose(8500 + i, 40)}") for i in range(40)] + [(90, "What is DNA?"), (91, "2 + 2 = 4"), (92, "yes")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [edited(edited(t, 70), 85) for _, t in items[:40]] + ["Say: what is dna? Yes.", "so 2 + 2 = 4 holds", "what is a dna"]
    def found(most_bytes):
        blocks = list(item_blocks(benchmark, "item_id", "text", most_bytes))
        return len(blocks), sorted((text, index.ids[own], round(alike, 9)) for index in blocks for text, own, _, alike in index.search(texts, 0.5))
    (one, whole), (many, parts) = found(8_000_000), found(3_000)
    assert one == 1 and many > 3 and parts == whole
    assert {(40, 90), (41, 91)} == {(text, item) for text, item, _ in whole if text >= 40} and {(i, i) for i in range(40)} <= {(t, i) for t, i, _ in whole}


def test_repeated_passages_are_cut(spark, odd):
    shared = prose(40, 70)
    rows = [(30 + i, f"{prose(900 + i, 50)} {edited(shared, 10 * i + 15) if i else shared} {prose(950 + i, 50)}", "en", "a") for i in range(4)]
    docs = table(spark, [*rows, (50, rows[0][1], "en", "b"), (51, "la " * 200, "en", "b"), (52, "la " * 200, "en", "b")]).unionAll(odd)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {31, 32, 33, 50, 52}
    assert all(60 <= found[i].n_words <= 72 and found[i].first_id == 30 for i in (31, 32, 33))
    left = {r.doc_id: r.text for r in cut_repeats(docs).collect()}
    assert 50 not in left and left[30] == rows[0][1]
    assert len(left[31].split()) <= 110 and left[31].startswith(prose(901, 50))
    assert cut_repeats(odd).count() == odd.count()


def test_edited_passages_are_found(spark):
    rows, want = [], set()
    for i in range(60):  # every 6th, 10th or 15th word of a passage is changed
        every, passage = (6, 10, 15)[i % 3], prose(2000 + i, 60).split(" ")
        changed = [prose(f"{i} {k}", 1, "xyzw") if k % every == every - 1 and k < 55 else w for k, w in enumerate(passage)]
        rows += [(i, f"{prose(3000 + i, 40)} {' '.join(passage)} {prose(4000 + i, 40)}", "en", "a"),
                 (100 + i, f"{prose(5000 + i, 40)} {' '.join(changed)} {prose(6000 + i, 40)}", "en", "a")]
        want.add((100 + i, i))
    assert {(r.doc_id, r.first_id) for r in repeated_passages(table(spark, rows)).collect()} == want


def test_passages_are_found_to_their_ends(spark):
    line = [prose(7000 + i, 150) for i in range(3)]
    links = " ".join(f"https://example.org/{'x' * 60}/{i}" for i in range(52))  # made-up addresses
    rows = [(1, line[0], "en", "a"), (2, line[2], "en", "a"), (3, " ".join(line), "en", "a"), (4, " ".join(line), "en", "a"),
            (5, links, "en", "a"), (6, f"{prose(7100, 30)} {links}", "en", "a")]
    longest = {}
    for r in repeated_passages(table(spark, rows)).collect():
        longest[r.doc_id, r.first_id] = max(r.n_words, longest.get((r.doc_id, r.first_id), 0))
    assert longest[4, 3] == 450 and longest[6, 5] == 52


def test_chain_goes_forward_in_both():
    x, y = np.array([0, 20, 40, 60]), np.array([5, 300, 45, 65])
    chains = substring_dedup.chain(x, y, np.full(4, 10))
    assert sorted(map(tuple, chains)) in ([(0,), (1,), (2, 3)], [(0, 2, 3), (1,)])


def test_models_tell_held_out_texts(spark, odd):
    # Made-up insults and made-up junk stand for the texts that the labels mark.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        text, bad, junk = prose(i, 60), i % 4 == 0, i % 3 == 0
        if bad:
            words = text.split()
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["grumblefoot", "mudbrain", "snotwit"])
            text = " ".join(words)
        rows.append((i, text.replace(" ", "## ") if junk else text, "en", "a"))
        labels.append((i, int(bad), int(not junk)))
    docs, marks = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    train = marks.where("doc_id < 400")
    toxic = score_toxicity(docs.unionAll(odd), fit_toxicity(docs, train))
    good = score_quality(docs.unionAll(odd), fit_quality(docs, train))
    for scores, label in ((toxic, "toxic"), (good, "quality")):
        assert scores.count() == 600 + odd.count() and scores.where("score between 0 and 1").count() == 600 + odd.count()
        held = scores.join(marks, "doc_id").where("doc_id >= 400")
        assert held.where(f"predicted = {label}").count() >= 0.95 * held.count()
    assert score_quality(odd, fit_quality(odd, marks.limit(0))).count() == odd.count()
    assert score_toxicity(odd, fit_toxicity(odd, marks.limit(0))).count() == odd.count()


def test_rule_statistics_equal_plain_counts(spark, odd):
    texts = {r.doc_id: r.text for r in odd.collect() if r.doc_id}
    texts |= {60: "a b c d e f g h " * 5, 61: "x\n x\nx\n\nx y #$", 62: prose(5, 30) + "\n" + prose(5, 30), 63: "la la la la la la la la la la"}
    rows = {r.doc_id: r for r in apply_rules(table(spark, [(i, t, "en", "a") for i, t in texts.items()])).collect()}
    for i, text in texts.items():
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {p for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_shared_lines_reject_depleted_documents(spark):
    menu = prose(70, 40)
    rows = [(i, menu + "\n" + prose(i, 60 if i % 2 else 10), "en", "a") for i in range(60)]
    kept = {r.doc_id for r in apply_rules(table(spark, rows), least_docs=20).where("kept").collect()}
    assert kept == {i for i in range(60) if i % 2}


def test_shared_lines_are_taken_out_and_the_rest_is_judged(spark):
    menu = prose(71, 15)
    rows = [(i, f"{prose(i, 12)}\n{menu.upper()} \n\n{prose(i + 100, 12 if i % 2 else 5)}", "en", "a") for i in range(60)]
    found = {r.doc_id: r for r in apply_rules(table(spark, rows + [(99, prose(99, 40), "en", "a")]), least_docs=20).collect()}
    assert all(found[i].rest == text.replace(f"{menu.upper()} \n", "") for i, text, _, _ in rows)
    assert not any(r.base_failed for r in found.values()) and found[99].rest is None
    assert {i for i, r in found.items() if r.kept} == {i for i in range(60) if i % 2} | {99}


def test_rules_judge_texts_where_they_are_read(spark, monkeypatch):
    menu = prose(72, 15)
    docs = table(spark, [(i, f"{menu}\n{prose(i, 30)}", "en", "a" if i % 2 else None) for i in range(60)])
    joins = lambda df: re.findall(r"(\w+Join) .*LeftOuter", df._jdf.queryExecution().executedPlan().toString())
    sent = apply_rules(docs)
    assert joins(sent) == ["BroadcastHashJoin"]
    monkeypatch.setattr(line_rules, "SENT_LINES", 0)
    dealt = apply_rules(docs)
    assert joins(dealt) == ["SortMergeJoin"] and sorted(dealt.collect()) == sorted(sent.collect())
    assert sent.where("rest IS NOT NULL AND kept").count() == 60


def test_license_notices(spark, odd):
    rows = [(70, "text\nReleased under the MIT license\nmore", "en", "a"), (71, "Licensed under CC BY-NC 4.0.", "en", "a"),
            (72, "Released from the old mine in May.", "en", "a"), (73, "x\n\nThis work is licensed under the\nGNU General Public License, version 3.\n\ny", "en", "a")]
    found = {(r.doc_id, r.license) for r in scan_licenses(table(spark, rows).unionAll(odd)).collect()}
    assert found == {(70, "MIT"), (71, "CC-BY-NC-4.0"), (73, "GPL-3.0")}


def test_long_texts_that_share_half_are_no_candidates():
    rng = np.random.default_rng(11)
    shared, most = rng.integers(0, 2**64, 1500, np.uint64), 2**64
    sets = [np.unique(np.concatenate([shared, rng.integers(0, most, size, np.uint64)])) for size in (1400, 1500, 2600, 2700) for _ in range(10)]
    near = [np.unique(np.concatenate([s[20:], rng.integers(0, most, 20, np.uint64)])) for s in sets[::4]]
    sizes = np.array([len(s) for s in sets + near])
    sketches = [ngram_join.describe(s, 2)[1] for s in sets + near]
    found = set(ngram_join.candidate_pairs(sizes, sketches, np.arange(len(sizes)), 0.8, False))
    assert found == {(4 * i, len(sets) + i) for i in range(len(near))}


def test_unrelated_short_texts_share_no_signature():
    rng = np.random.default_rng(12)
    for least in (0.8, 0.9):
        width = ngram_join.signature_width(least)
        signatures = np.concatenate([ngram_join.describe(np.unique(rng.integers(0, 2**64, size, np.uint64)), width)[0] for size in range(1, 60) for _ in range(5)])
        assert len(np.unique(signatures)) == len(signatures)


def test_few_pairs_just_below_the_limit_are_candidates():
    rng = np.random.default_rng(13)
    shared = rng.integers(0, 2**64, 127, np.uint64)  # 127 of 167 n-grams: a similarity of 0.76
    sets = [np.unique(np.concatenate([shared, rng.integers(0, 2**64, 20, np.uint64)])) for _ in range(100)]
    sketches = [ngram_join.describe(s, 2)[1] for s in sets]
    found = list(ngram_join.candidate_pairs(np.array([len(s) for s in sets]), sketches, np.arange(100), 0.8, False))
    assert len(found) < 0.05 * 100 * 99 / 2


def test_passages_of_known_pieces_are_found(spark):
    a, b = prose(9000, 30), prose(9001, 30)
    texts = [f"{a} {prose(9002, 40)}", f"{prose(9003, 40)} {b}", f"{prose(9004, 40)} {a} {b}", f"{a} {b} {prose(9005, 40)}"]
    rows = [(i + 1, t, "en", "a") for i, t in enumerate(texts)]
    assert [(r.doc_id, r.first_id, r.n_words) for r in repeated_passages(table(spark, rows)).collect()] == [(4, 3, 60)]
