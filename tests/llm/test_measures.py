"""Quality rules, resampling and tokenizer alignment against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lodestone.llm import alignment, word_crcs
from lodestone.llm.quality_rules import BASE_RULES, RULES, Rule, judge_texts
from lodestone.llm.resampling import resample
from lodestone.llm.tokens import tokenizer_path

# Made-up texts; the odd ones hold what tokenizers and word patterns treat differently.
ODD = [None, "", " ", "one", "a  b\t\n c <s> <|endoftext|> <0x41> é ☃ 𝔸", "x ▁ y", "a\x00b", " lead", "trail ", "ﬁ ①",
       "The cat sat on the mat and it was of use to them.\n" * 3 + "\n \nThe end", "w " * 4_000, "ß É é" * 9]


def made_up(n: int) -> list[str]:
    random = np.random.default_rng(5)
    words = "the and of Market rises, falls été straße 12 to is house! — it's that # was for".split()
    return [" ".join(random.choice(words, random.integers(5, 120))) for _ in range(n)]


def table(spark, texts, extra="text_key string"):
    rows = [(i if i % 9 else None if i == 18 else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}").repartition(3)


def rule_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_rules_count_as_brute_force_and_name_what_is_broken(spark):
    texts = ODD + made_up(60) + ["one two three four five six seven eight nine " * 2 + "ten"]
    docs = table(spark, texts, "n_words string")
    found = {r["text"]: r for r in docs.select("doc_id", "text").join(judge_texts(docs), "doc_id").collect()}
    assert judge_texts(docs).count() == len(texts)
    for text, r in found.items():
        assert tuple(r[2:7]) == rule_counts(text or ""), text
        broken = set(r["broken_rules"])
        base = broken & {rule.name for rule in BASE_RULES}
        assert r["base_failed"] == bool(base) and r["kept"] == (not broken)
        n, _, _, _, repeated = rule_counts(text or "")
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
    strict = judge_texts(docs, (Rule("long", "n_words", None, 30),), ()).where("kept").select("n_words").collect()
    assert strict and max(r["n_words"] for r in strict) <= 30
    assert judge_texts(docs.limit(0)).count() == 0 and len({r.name for r in RULES}) == len(RULES)


def test_rules_keep_prose_and_reject_junk(spark):
    prose = ("The council of the town said that it was time for a new bridge to be built by the old mill. "
             "Two farmers from the valley had asked for it in spring, when high water took their road. ")
    junk = {"shouting": prose.upper().replace(" ", "!! "), "symbols": prose.replace(" ", "*** "),
            "menu": " | ".join(f"item{i}" for i in range(60)), "repeated": prose * 9}
    docs = spark.createDataFrame([("prose", prose), *junk.items()], "doc_id string, text string")
    assert [r["doc_id"] for r in judge_texts(docs).where("kept").collect()] == ["prose"]


def features(text: str | None) -> tuple[int, list[str]]:
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("block", [2_000_000, 50])
def test_buckets_are_checksums_of_words_and_pairs(monkeypatch, block):
    monkeypatch.setattr(word_crcs, "_BLOCK", block)
    texts = [t or "" for t in ODD] + made_up(40) + ["long" * 100 + " tail", "q" * 70 + " " + "r" * 200]
    for _ in range(3):  # the dictionary knows more words each time
        found = [[] for _ in texts]
        for _, owners, buckets in word_crcs.feature_buckets([t.encode() for t in texts], 997):
            for owner, bucket in zip(owners.tolist(), buckets.tolist()):
                found[owner].append(bucket)
        for text, got in zip(texts, found):
            assert sorted(got) == sorted(zlib.crc32(f.encode()) % 997 for f in features(text)[1]), text


def test_small_dictionary_gives_the_same_checksums():
    small, words = word_crcs.WordDictionary(most=3), "one two three four five one two three"
    for _ in range(3):
        _, crcs, lengths = small.scan(words.encode())
        assert crcs.tolist() == [zlib.crc32(w.encode()) for w in words.split()]
        assert lengths.tolist() == [len(w) for w in words.split()]
    assert len(small._automaton) == 3


def test_resampling_draws_as_brute_force(spark):
    texts = ODD + made_up(80) + ["the market rises " * 30] * 3
    docs, target = table(spark, texts, "score string"), spark.createDataFrame(
        [("a", "The market rises and the market falls"), ("b", None)], "item_id string, text string")
    source = Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t)[1])
    aimed = Counter(zlib.crc32(f.encode()) % 10_000 for r in target.collect() for f in features(r["text"])[1])
    s, t = source.total() + 10_000, aimed.total() + 10_000
    want = {}
    for r in docs.where("doc_id is not null").collect():
        n, own = features(r["text"])
        gains = [math.floor(1000 * math.log((aimed[b] + 1.0) * s / ((source[b] + 1.0) * t)))
                 for b in (zlib.crc32(f.encode()) % 10_000 for f in own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{r['doc_id']}".encode()).hexdigest()[:8], 16)
        want[r["doc_id"]] = (n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    found = resample(docs, target).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: tuple(r[1:4]) for r in found if r["doc_id"] is not None} == {i: w[1:] for i, w in want.items()}
    able = sum(features(t)[0] >= 20 for t in texts)
    drawn = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, able * 25 // 100 + 1))
    assert drawn == sorted(drawn, key=lambda r: (-r["score"], r["doc_id"] is None, r["doc_id"]))
    left = [r["score"] for r in found if r["rank"] is None and want.get(r["doc_id"], (0,))[0] >= 20]
    assert max(left) <= drawn[-1]["score"]
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == len(texts)


def piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()


def linked(text: str, a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]):
    """Groups and links of two token lists, each found by comparing all byte ranges."""
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    spans = [list(zip([0, *np.cumsum([len(t) for _, t in side])], np.cumsum([len(t) for _, t in side]))) for side in (a, b)]
    links = [(a[i][0], b[j][0]) for i, (u, v) in enumerate(spans[0]) for j, (x, y) in enumerate(spans[1]) if u < y and x < v]
    cuts = sorted({v for _, v in spans[0]} & {v for _, v in spans[1]})
    groups = [tuple(",".join(str(side[i][0]) for i, (_, v) in enumerate(s) if low < v <= high)
                    for side, s in ((a, spans[0]), (b, spans[1]))) for low, high in zip([0, *cuts], cuts)]
    return groups, links


def test_alignment_as_brute_force(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte_of = alignment._byte_characters()
    texts = [t if t is None or len(t) < 5_000 else t[:300] for t in ODD] + made_up(30) * 2
    docs = table(spark, texts, "copies string")
    parts = {}
    for t in {t for t in texts if t}:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + t, add_special_tokens=False).ids]
        b = [(i, piece_bytes(second.id_to_piece(i))) for i in second.encode(t)]
        groups, links = linked(t, a, b)
        parts[t] = (len(a) if groups else 0, len(b) if groups else 0, groups, links)
    counts = Counter(link for t in texts if t for link in parts[t][3])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = Counter()
    for t in texts:
        n_a, n_b, groups, links = parts.get(t, (0, 0, [], []))
        written = ";".join("|".join(g) for g in groups)
        want[(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
              sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if written else "")] += 1
    found = alignment.align_tokenizers(docs, *files)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(tuple(r[n] for n in names) for r in found.collect()) == want
    assert parts["x ▁ y"][0] == 0 and alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_rare_pairs_are_joined_by_shuffle_with_equal_sums(spark):
    aligned = spark.createDataFrame([(b"k1", 5, [1, 2, 3], [7, 7, 8], [2, 1, 1]), (b"k2", 1, [1, 4], [7, 9], [1, 1])],
                                    "text_key binary, copies long, a array<int>, b array<int>, links array<int>")
    counts = alignment.pair_counts(aligned).cache()
    assert {r["pair"] % 65_536: r["count"] for r in counts.where("best").collect()} == {7: 11, 8: 5, 9: 1}
    sums = [sorted(map(tuple, alignment.link_sums(aligned, counts, most).collect())) for most in (100, 2, 0)]
    assert sums[0] == sums[1] == sums[2] == [(b"k1", 3, 2 * 11 + 5 + 5), (b"k2", 2, 12)]
