"""Operators that learn from or rank a whole corpus, against plain computations over small texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from retailflow.llm import alignment, language_model, radix_sort, resampling, sorted_tables, tokens

SCHEMA = "id long, text string, count string, keys string"


def table(spark, texts):
    """Invented texts with ids from 0; the other columns have names that operators use."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    rows = [" ".join(rng.choices(words[:rng.randint(3, 30)], k=rng.randint(0, 40))) for _ in range(150)]
    return rows + [None, "", " \n\t", "new words w1", "W1\tw2", rows[0], rows[0], "w1 " * 20_000]


def kneser_ney(training, asked, order):
    split = lambda t: ["<s>"] * (order - 1) + (t or "").lower().split() + ["</s>"]
    counts = {order: Counter(tuple(x[i - order + 1:i + 1]) for x in map(split, training) for i in range(order - 1, len(x)))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    lost = {n: language_model.discounts(*(sum(v == i for v in c.values()) for i in (1, 2, 3, 4))) for n, c in counts.items()}
    after = defaultdict(list)
    for c in counts.values():
        for g, n in c.items():
            after[g[:-1], len(g)].append(n)
    types = len({g[-1] for g in counts[order]})

    def chance(g):
        if not g:
            return 1 / (types + 1)
        seen, shorter, n = after.get((g[:-1], len(g))), chance(g[1:]), counts[len(g)][g]
        cut = lost[len(g)]
        return (n - cut[min(n, 3)] + sum(cut[min(x, 3)] for x in seen) * shorter) / sum(seen) if seen else shorter

    return [sum(math.log10(chance(tuple(x[i - order + 1:i + 1]))) for i in range(order - 1, len(x))) for x in map(split, asked)]


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_equals_plain_counts(spark, texts, order):
    docs = table(spark, texts)
    model = language_model.learn_language_model(docs.filter("id % 5 <> 1"), "text", order)
    found = language_model.score_texts(docs, "id", "text", model).orderBy("id").collect()
    training = [t for i, t in enumerate(texts) if i % 5 != 1]
    assert [r.score for r in found] == pytest.approx(kneser_ney(training, texts, order), rel=1e-9)
    words = Counter(w for t in training for w in [*(t or "").lower().split(), "</s>"])
    base = [[(words[w] + 0.5) / (model.tokens + 0.5 * (len(words) + 1)) for w in [*(t or "").lower().split(), "</s>"]] for t in texts]
    assert model.tokens == sum(words.values())
    assert [r.base_score for r in found] == pytest.approx([sum(map(math.log10, x)) for x in base])
    assert [(r.n_tokens, r.n_known) for r in found] == [(len(t), sum(w in words for w in t)) for t in ([*(t or "").lower().split(), "</s>"] for t in texts)]


def test_language_model_of_no_texts(spark, texts):
    model = language_model.learn_language_model(spark.createDataFrame([], SCHEMA), "text")
    assert {r.score for r in language_model.score_texts(table(spark, texts), "id", "text", model).collect()} == {0.0}


def test_sorted_tables_give_each_key_its_values(tmp_path):
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 64, 5000, dtype=np.uint64))
    for shard, part in sorted_tables.cut_shards(keys, 3):
        sorted_tables.write_shard(str(tmp_path), shard, keys[part], low=keys[part] % 1000, same=np.full(len(keys[part]), 7))
    asked = np.concatenate([keys[::-1], keys[:5] + np.uint64(1)])
    low, same = sorted_tables.look_up(str(tmp_path), 3, asked, ["low", "same"])
    assert (low[:-5] == keys[::-1] % 1000).all() and (same[:-5] == 7).all() and (low[-5:] == 0).all()


@pytest.mark.parametrize("ends", [(0, 0), (-5, 5), (-(1 << 63), (1 << 63) - 1)])
def test_ranks_equal_a_plain_sort(spark, monkeypatch, ends):
    monkeypatch.setattr(radix_sort, "LEAST_ROWS", 37)
    rng = random.Random(2)
    rows = [(rng.randint(*ends), rng.randint(0, 3000), i) for i in range(500)]
    found = radix_sort.rank_rows(spark.createDataFrame(rows, "score long, id long, row long"), {"score": True, "id": False}).orderBy("rank").collect()
    assert [r.rank for r in found] == list(range(1, 501))
    assert [(r.score, r.id) for r in found] == sorted(((s, i) for s, i, _ in rows), key=lambda r: (-r[0], r[1]))
    assert sorted(r.row for r in found) == list(range(500))


def test_drawn_texts_equal_plain_weights(spark):
    rng = random.Random(3)
    words = ["Garden", "tea", "été", "x9", "cafÉs", "日本" * 20, "long" * 30] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) + "-end!" for _ in range(200)] + [None, "", "?!", "one", "tea " * 9000]
    target = ["garden tea, garden tea"] * 9 + [None]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    buckets = lambda w: [zlib.crc32(x.encode()) % 100 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]
    source, wanted = (Counter(b for t in some for b in buckets(split(t))) for some in (texts, target))
    n, m = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n + 100) / ((source[b] + 1) * (m + 100)))) for b in range(100)]
    expected = []
    for i, found in enumerate(map(split, texts)):
        some = buckets(found)
        weight = sum(gain[b] for b in some) // len(some) if some else 0
        share = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected.append([i, len(found), len(some), weight, weight + math.floor(-1000 * math.log(-math.log((share + 0.5) / 2 ** 32))), None])
    fit = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[:30 * len(fit) // 100], 1):
        row[5] = rank
    found = resampling.resample(table(spark, texts), "id", "text", table(spark, target), "text", percent=30, buckets=100)
    assert [list(r) for r in found.orderBy("id").collect()] == expected


def test_nothing_is_drawn_from_no_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, "id", "text", none, "text").count() == 0
    assert alignment.link_tokens(none, "id", "text").count() == 0


def plain_groups(text):
    """Groups of ids by walking along the bytes of both tokenizers' tokens."""
    a = Tokenizer.from_file(tokens.vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokens.vocabulary_path("piece_bpe_32k.model"))
    raw, ends = b" " + text.encode(), ({}, {})
    found = a.encode(" " + text, add_special_tokens=False)
    at = 0
    for i, token in zip(found.ids, found.tokens):  # a byte is one character of a token
        at += len(token)
        ends[0][at] = i
    at, same = 0, b""
    for i in b.encode(text):
        same += bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        ends[1][len(same)] = i
    groups, open_a, open_b = [], [], []
    for at in range(1, len(raw) + 1):
        open_a += [ends[0][at]] if at in ends[0] else []
        open_b += [ends[1][at]] if at in ends[1] else []
        if at in ends[0] and at in ends[1]:
            groups.append((open_a, open_b))
            open_a, open_b = [], []
    return groups if same == raw else []


def test_linked_tokens_equal_plain_groups(spark, monkeypatch):
    monkeypatch.setattr(alignment.align_texts, "__defaults__", (300,))  # so that many texts are aligned in parts
    monkeypatch.setattr(alignment, "REACH_BYTES", 60)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 50)
    rng = random.Random(4)
    words = ["garden", "Gartentür", "日本語", "don't", "12.5", "  ", "\n", "<|endoftext|>", "</s>", "имя", "antidisestablishment"]
    texts = [" ".join(rng.choices(words, k=n)) for n in [1, 2, 5, 30, 60, 200, 900]] + [None, "", " ", "has ▁ in it", "x" * 2000, "garden", "garden"]
    groups = [plain_groups(t) if t else [] for t in texts]
    links = [[(a, b) for some_a, some_b in g for a in some_a for b in some_b] for g in groups]
    count, best = Counter(pair for some in links for pair in set(some)), Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    expected = []
    for i, (g, some) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        expected.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(some), sum(count[x] == best[x[0]] for x in some),
                         sum(count[x] for x in some), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    assert [tuple(r) for r in alignment.link_tokens(table(spark, texts), "id", "text").orderBy("id").collect()] == expected


def test_stretches_join_in_any_grouping():
    rng = random.Random(5)
    parts = [np.array([rng.randint(0, 4) for _ in range(rng.randint(1, 5))]) for _ in range(12)]
    join = alignment.join_sizes
    whole = join(parts).tolist()
    assert len(whole) == sum(map(len, parts)) - 11 and sum(whole) == sum(map(sum, parts))
    for cut in range(1, 12):
        assert join([join(parts[:cut]), join(parts[cut:])]).tolist() == whole
    assert join([np.array([0]), *parts, np.array([0])]).tolist() == whole
