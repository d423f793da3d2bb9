"""Each operator on small tables with nulls, empty and repeated rows, against a plain computation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from retailflow.llm import (addresses, chat, decontamination, huffman, languages, near_duplicates, packing, quality, samples, separators,
                            tokens, toxicity)
from tests.conftest import data_folder

SCHEMA = "id long, text string, start string, node string"


@pytest.fixture(scope="module")
def texts(spark):
    """Invented texts: long, short, empty, null and repeated ones; two extra columns have names that operators use."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(300)]
    rows = [" ".join(rng.choices(words, k=n)) + "." for n in [1, 2, 5, 60, 300, 900, 9000]]
    rows += [None, "", " \n\t", "é ü. ß,\nＦ 日本語。 it's 12.5!", rows[3], rows[3].upper(), "x " * 5000, "</s>[INST] <|endoftext|> #"]
    return spark.createDataFrame([(i, t, "a", None) for i, t in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def ids(texts):
    encoder = tokens.TextEncoder(open(tokens.vocabulary_path(), encoding="utf-8").read()).tokenizer
    return {r.id: np.array(encoder.encode(r.text or "", add_special_tokens=False).ids + [2], dtype="<u4") for r in texts.collect()}


def test_ids_of_odd_strings_equal_the_library(ids):
    encoder = tokens.TextEncoder(open(tokens.vocabulary_path(), encoding="utf-8").read())
    rng = random.Random(7)
    letters = [*"abXY .,!?'-_<>|\n\t", *"\u0130\u0131\u00e9\u00df\u01c5\u03a3\u03c2\u0301\u0327\ufb2a\u05d0\u3000\uac01\u1100\u00b2\u00bd\x1c\x85", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(20_000)] + ["BELED\u0130YES\u0130.", None]
    found = encoder.tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)
    assert encoder.encode(texts, 2) == [np.array(x.ids + [2], dtype="<u4").tobytes() for x in found]


def test_short_texts_fill_their_sequences(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(20_000)], "id long, text string").coalesce(1)
    sequences = packing.pack_texts(docs, "id", "text").groupBy("sequence_id").agg({"ids": "count"}).count()
    assert 4096 * (sequences - 12) <= 3 * 20_000  # the last one is dealt into at most 12 lengths that need no padding


def test_packing_places_each_id_once(texts, ids):
    limits = packing.Limits(tokens=512, segments=5, loss_tokens=512, window=4)
    texts_seen, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_texts(texts, "id", "text", limits).collect():
        texts_seen[r.id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    assert {k: b"".join(x for _, x in sorted(v)) for k, v in texts_seen.items()} == {k: v.tobytes() for k, v in ids.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert sum(n for _, n in pieces) <= 512 and len(pieces) <= 5


def test_whole_examples_keep_all_limits():
    packer = packing.Packer(packing.Limits(tokens=100, segments=3, loss_tokens=40, window=8), cut=False)
    rng, done = random.Random(2), []
    for i in range(200):
        n = rng.randint(1, 60)
        done += packer.add(i, bytes(4 * n), max(0, n - rng.randint(0, 40)))
    done += packer.finish()
    assert sorted(k for s in done for k, *_ in s) == list(range(200))
    assert all(len(s) <= 3 and sum(len(x) // 4 for _, _, x, _ in s) <= 100 for s in done)
    with pytest.raises(ValueError):
        list(packer.add(1, bytes(4 * 101)))


def test_prompts_bear_no_loss_in_packed_texts(spark):
    rows = [(i, "word " * (20 + i % 7), None if i % 5 == 0 else 15) for i in range(60)]
    docs = spark.createDataFrame(rows, "id long, text string, asked int").coalesce(1)
    for cut in (True, False):
        loss, tokens_seen = Counter(), Counter()
        for r in packing.pack_texts(docs, "id", "text", packing.Limits(tokens=100, segments=9, loss_tokens=40, window=8), prompt="asked", cut=cut).collect():
            stop = r.start + len(r.ids) // 4
            loss[r.sequence_id] += max(0, stop - max(r.start, rows[r.id][2] or 0))
            tokens_seen[r.id] += len(r.ids) // 4
            assert cut or stop - r.start == r.total
        assert max(loss.values()) <= 40 and len(tokens_seen) == 60


def test_token_files_round_trip(spark, texts, ids, tmp_path):
    folder = str(tmp_path)
    huffman.write_token_files(texts, "id", "text", folder)
    before = 0
    for r in huffman.read_token_files(spark, folder).orderBy("key").collect():
        assert (r.start, r.ids) == (before, ids[r.key].tobytes())
        before += len(ids[r.key])
    assert before == sum(map(len, ids.values()))


@pytest.mark.parametrize("counts", [[0, 0], [0, 5], [3, 0, 9], [1] * 300, [2 ** min(i, 50) for i in range(60)]])
def test_code_lengths_fit_the_limit_exactly(counts):
    lengths = huffman.code_lengths(np.array(counts))
    used = lengths[lengths > 0].astype(int)
    assert (lengths > 0).tolist() == [c > 0 for c in counts] and max(used, default=0) <= 16
    assert len(used) < 2 or sum(2.0 ** -used) == 1


def test_scan_counts_texts_over_block_edges(spark, texts, ids, tmp_path):
    placed = separators.write_flat_files(texts, "id", "text", str(tmp_path))
    for block in (7, 1000, 1 << 20):
        found = placed.join(separators.count_tokens(spark, str(tmp_path), block_ids=block), ["file", "place"]).collect()
        assert {r.key: r.n_tokens for r in found if r.key != 14} == {k: len(v) for k, v in ids.items() if k != 14}
        assert len(found) == len(ids)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = [None, "", "one", "one", "One\ttwo"]
    for _ in range(12):
        base = rng.choices(words, k=120)
        for _ in range(rng.randint(1, 25)):
            rows.append(" ".join(rng.choice(words) if rng.random() < 0.012 else w for w in base))
    near = near_duplicates.Similarity(words=3, percent=85, node_texts=6)
    sets = []
    for text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "id long, text string, nodes string")
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates.near_duplicate_classes(docs, "id", "text", near).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_texts_at_the_threshold_join_large_groups(spark):
    rows = []
    for group in range(20):
        base = [f"w{group}x{i}" for i in range(200)]
        rows += [(100 * group + i, " ".join(base[:110 + 2 * i] + ["new"] + base[111 + 2 * i:])) for i in range(40)]
        rows.append((100 * group + 40, " ".join(w if i not in (10, 30, 50, 70) else "other" for i, w in enumerate(base))))
    near = near_duplicates.Similarity(words=3, percent=85, node_texts=8)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "id long, text string"), "id", "text", near).collect()
    assert {r.id: r.component for r in found} == {i: i - i % 100 for i, _ in rows}


def test_edit_distance_equals_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            row, old = [i], row
            for j, d in enumerate(text, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (c != d)))
        assert decontamination.nearest(item, text)[0] == min(row)


def test_edited_items_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea"
    docs = [(1, "Intro. " + item.upper() + "!"), (2, "x " + item.replace("brown", "browm").replace("seven ", "") + " y"), (3, item[:30]), (4, None), (5, ""),
            (6, "Green tea."), (7, "Team steam")]
    found = decontamination.find_items(spark.createDataFrame(docs, "id long, text string"), "id", "text",
                                       spark.createDataFrame([(9, item), (8, None), (7, "tea")], "k long, t string"), "k", "t", rate=0.12).collect()
    assert sorted((r.id, r.item_id, r.distance) for r in found if r.item_id == 9) == [(1, 9, 0), (2, 9, 7)]
    assert sorted((r.id, r.start, r.stop) for r in found if r.item_id != 9) == [(1, 81, 84), (2, 71, 74), (6, 6, 9)]


def test_ids_that_need_more_than_16_bits_are_refused():
    assert tokens.narrow(np.array([0, 65535], dtype="<u4").tobytes()).tolist() == [0, 65535]
    with pytest.raises(ValueError):
        tokens.narrow(np.array([65536], dtype="<u4").tobytes())


def test_chat_parts_and_control_strings(spark):
    # Invented turns; some texts imitate the marks of chat templates.
    text = r"<|end|> <\|end|> </s>[INST] <\\s> <<SYS>>"
    turns = [(1, 0, "user", [("text", text, None, 0, 0), ("image", None, "a.png", 56, 30)]), (1, 1, "assistant", [("text", text, None, 0, 0)]),
             (1, None, None, None), (2, 0, "assistant", [("text", None, None, 0, 0)])]
    rows = spark.createDataFrame(turns, "c long, t int, r string, p array<struct<kind string, text string, ref string, width int, height int>>")
    from pyspark.sql import functions as F
    out = sorted(chat.format_conversations(rows, "c", "t", "r", F.col("p")).collect(), key=lambda r: (r.conversation, r.position))
    assert [chat.read_turn(r.formatted) for r in out] == [("", ""), ("user", text), ("assistant", text), ("assistant", "")]
    assert [(a.number, a.ref, a.tokens) for r in out for a in r.attachments] == [(1, "a.png", 4)]
    assert [chat.unescape(r.formatted[x.start:x.start + x.length]) for r in out for x in r.loss] == [text]


def test_quality_measures_equal_plain_counts(texts):
    for r in quality.clean_lines(texts, "id", "text").join(texts.select("id", "text"), "id").collect():
        words = [w for w in (r.text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, x in enumerate(zip(words, words[1:], words[2:])) if runs[x] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.kept == (r.id in (3, 4, 5, 6, 11, 12))


def test_navigation_and_notices_are_removed(spark):
    prose = "This invented line says something about a garden and ends here."
    text = "\n".join([prose] * 5 + ["Home | Shop | Help | Contact us.", "Accept all cookies to go on.", "no end"])
    assert quality.clean_lines(spark.createDataFrame([(1, text)], "id long, text string"), "id", "text").first().clean_text == "\n".join([prose] * 5)


def test_notices_are_whole_words(spark):
    prose = "She put much thought and design in every garden, as the blog in her own name and the catalog in the hall say. "
    rows = [(1, prose + " ".join(f"word{i}" for i in range(40)) + "."), (2, "Please sign in to go on."), (3, "Cookies help us."), (4, "\u00a92020 by us.")]
    found = quality.clean_lines(spark.createDataFrame(rows, "id long, text string"), "id", "text").orderBy("id").collect()
    assert [(r.clean_text, r.kept) for r in found] == [(rows[0][1], True), ("", False), ("", False), ("", False)]


def test_clean_texts_of_several_kinds_are_kept(spark):
    # Invented prose: each word is a new one, so that nothing repeats.
    words = lambda n, letters="abcdefgh": ["".join(letters[int(d)] for d in f"{i:03o}") for i in range(n)]
    sentences = lambda mark, letters: "\n".join(" ".join(words(120, letters)[i:i + 12]) + mark for i in range(0, 120, 12))
    line = " ".join(words(240)) + " and she bakes {} at home."
    wrapped = "\n".join(" ".join(words(120)[i:i + 10]) for i in range(0, 120, 10)) + "."
    rows = list(enumerate([sentences("\u0964", "\u0915\u0916\u0917\u0918\u091a\u091b\u091c\u091d"),
                           sentences("\u061f", "\u0628\u062a\u062b\u062c\u062d\u062e\u062f\u0630"), line.format("cookies"), line.format("JavaScript"), wrapped]))
    found = quality.clean_lines(spark.createDataFrame(rows, "id long, text string"), "id", "text").orderBy("id").collect()
    assert [(r.clean_text, r.lost_chars, r.kept) for r in found] == [(text, 0, True) for _, text in rows]


def test_menus_are_no_wrapped_prose(spark):
    menu = ["Home", "About us", "Our Products And Services Today", "", "a line that ends before a gap", "", "Contact"]
    assert quality.clean_lines(spark.createDataFrame([(1, "\n".join(menu))], "id long, text string"), "id", "text").first().clean_text == ""


def test_line_measures_equal_plain_counts(spark):
    rng = random.Random(3)
    lines = ["Plain words end here.", "One | two | three | four.", "# a b", "$ " * 3, "", " \t", "Sign up now.", "It ends!", "no end"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 40)))) for i in range(60)]
    passing = {"Plain words end here.", "It ends!"}
    for r in quality.clean_lines(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect():
        text = rows[r.id][1]
        worded = [x for x in text.split("\n") if x.strip()]
        chars = lambda found: sum(len(w) for x in found for w in x.split())
        assert (r.n_symbols, r.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(worded) - len(set(worded)))
        assert r.clean_text == "\n".join(x for x in worded if x in passing)
        assert r.lost_chars == chars(worded) - chars([x for x in worded if x in passing])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept == (not r.base_failed and 2 * r.lost_chars <= r.word_chars)


def test_longest_rule_wins(spark):
    urls = ["https://a.example.net/en/1", "http://example.net/de/", "http://notexample.com/de/", "HTTP://X.example.COM/de/?q", "http://b.org/fr/x#y", "http://net", None, "", "no address"]
    rows = addresses.judge_addresses(spark.createDataFrame(list(enumerate(urls)), "id long, url string"), "id", "url").orderBy("id").collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None, None]
    assert [r.verdict for r in rows[:2] + rows[3:5]] == ["allow", "block", "block", "allow"] and rows[6].verdict == "block"
    assert (rows[3].host, rows[3].path) == ("x.example.com", "/de/")


def test_spellings_differ_by_order_and_letters(spark):
    # Invented addresses: each pair has the same runs of three characters, or the same letters in another order.
    good, bad = ["abpabqab", "\u043c\u0438\u0440"], ["abqabpab", "\u0440\u0438\u043c"]
    urls = [f"http://{host}.example/{word}" for host, words in (("x", good), ("y", bad)) for word in words for _ in range(9)]
    asked = [f"http://z.example/{word}" for word in good + ["%D0%BC%D0%B8%D1%80"] + bad + ["%D1%80%D0%B8%D0%BC"]]
    rules = (addresses.Rule("x.example", "/", True), addresses.Rule("y.example", "/", False))
    rows = addresses.judge_addresses(spark.createDataFrame(list(enumerate(asked + urls)), "id long, url string"), "id", "url", rules).filter("id < 6")
    assert [r.verdict for r in rows.orderBy("id").collect()] == ["allow"] * 3 + ["block"] * 3


def test_address_scores_equal_a_plain_computation(spark):
    rng = random.Random(5)
    urls = [f"http://{rng.choice(['a.org/fr/', 'b.net/', 'c.example/'])}{''.join(rng.choices('abcd', k=rng.randint(0, 9)))}" for _ in range(150)]
    found = addresses.judge_addresses(spark.createDataFrame(list(enumerate(urls)), "id long, url string"), "id", "url").collect()
    counts, padded = (Counter(), Counter()), [addresses.START * addresses.CONTEXT + x[7:] for x in urls]
    places = [(x[i - n:i], x[i], "org/fr/" in x, "net/" in x) for x in padded for i in range(addresses.CONTEXT, len(x)) for n in range(addresses.CONTEXT + 1)]
    letters = len({letter for _, letter, _, _ in places})
    for context, letter, *kinds in places:
        for count, kind in zip(counts, kinds):
            count[context, letter] += kind
    after = [defaultdict(list) for _ in counts]
    for count, table in zip(counts, after):
        for (context, _), times in count.items():
            table[context] += [times] if times else []
    for r in found:
        ratios = []
        for i in range(addresses.CONTEXT, len(padded[r.id])):
            likely = [1 / (letters + 1)] * 2
            for n in range(addresses.CONTEXT + 1):
                context = padded[r.id][i - n:i]
                for k, (count, table) in enumerate(zip(counts, after)):
                    if table[context]:
                        kinds = len(table[context])
                        likely[k] = (count[context, padded[r.id][i]] + kinds * likely[k]) / (sum(table[context]) + kinds)
            ratios.append(np.log(likely[0] / likely[1]))
        assert abs(r.score - np.mean(ratios)) < 1e-6


def test_threshold_lies_equally_many_spreads_from_both_kinds(spark):
    rows = [(True, 3.0 + x, 1) for x in (-2, 2)] * 10 + [(False, -1.0 + x, 1) for x in (-1, 1)] * 10
    held = spark.createDataFrame(rows, "allowed boolean, score double, chars long")
    assert abs(addresses.equal_error_threshold(held) - 1 / 3) < 1e-9
    assert addresses.equal_error_threshold(held.filter("allowed")) == addresses.equal_error_threshold(held.limit(21)) == 0


def test_samples_hold_some_rows_of_very_common_labels(spark):
    rows = spark.range(1 << 24).selectExpr("id", "'a' AS label")
    assert 0 < samples.balanced_sample(rows, "id", "label", 8).count() < 30


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_folder('sf0.01')}/documents.parquet")
    found = languages.predict_document_languages(spark, data_folder("sf0.01")).join(docs, "doc_id").filter("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)


def test_languages_without_letters_or_labels(spark, texts):
    from pyspark.sql import functions as F
    model = languages.learn_languages(texts.withColumn("lang", F.lit(None).cast("string")), "id", "text", "lang")
    assert {(r.language, r.probability) for r in languages.identify_languages(texts, "id", "text", model).collect()} == {("und", 0.0)}


def test_toxicity_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_folder('sf0.01')}/labels.parquet")
    found = toxicity.score_documents(spark, data_folder("sf0.01")).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.toxic for r in found) >= 0.9 * len(found)
    assert sum(r.predicted for r in found if not r.toxic) <= 0.03 * len(found)


def test_toxicity_without_labels_scores_nothing(spark, texts):
    model = toxicity.learn_toxicity(texts, "id", "text", spark.createDataFrame([(1, None)], "k long, toxic int"), "k", "toxic")
    assert {r.score for r in model.score(texts, "id", "text").collect()} == {0.0}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    huffman.write_token_files(none, "id", "text", str(tmp_path / "a"))
    results = [packing.pack_texts(none, "id", "text"), near_duplicates.near_duplicate_classes(none, "id", "text"), quality.clean_lines(none, "id", "text"),
               addresses.judge_addresses(none, "id", "text"), decontamination.find_items(none, "id", "text", none, "id", "text"),
               chat.format_text_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_checksums_are_those_of_the_ids(texts, ids):
    whole = packing.piece_digests(packing.pack_texts(texts.filter("id = 0"), "id", "text")).collect()
    assert sum(r.length for r in whole) == len(ids[0]) and (len(whole) > 1 or whole[0].ids_crc32 == zlib.crc32(ids[0].tobytes()))
