"""Licence notices, aligned tokenizers and importance sampling against brute force, with odd rows."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from fleetlens.llm import alignment
from fleetlens.llm.alignment import align_tokenizers
from fleetlens.llm.importance import importance_draw, ngram_crcs
from fleetlens.llm.notices import NOTICES, Notice, NoticeSearch, find_notices
from fleetlens.llm.plain_words import plain_words

WORDS = "the of mit license gnu general public apache cc by stone river é 日本 licence lisense gn mitt 2 0 (a) cc-by".split()


def odd_texts():
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(WORDS, n)) for n in (1, 5, 19, 20, 60, 300, 20_000)]
    return [*texts, texts[4], None, "", " \n ", "-- !", "🙂 café <s> <|endoftext|> ▁ x", "<s>a</s> tab\tend\r\n", "Apache\nLicense", "  two  spaces  ", "ﬁ ™ ½"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside id and text have names that the operators use inside."""
    rows = [(i, t, "r", 1, "x", "s") for i, t in enumerate(odd_texts())]
    schema = "doc_id long, text string, row string, a int, score string, notices string"
    return spark.createDataFrame([*rows, rows[4], (None, "the stone license", "r", 1, "x", "s")], schema).repartition(3)


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def test_exact_notices_are_all_found(docs):
    for r in find_notices(docs).collect():
        words = words_of(r.text)
        exact = sorted((i, n.text) for n in NOTICES for i in range(len(words)) if words[i : i + n.text.count(" ") + 1] == n.text.split())
        assert r.n_words == len(words) and r.row == "r" and r.score == "x"
        assert sorted((s.word, s.notice) for s in r.notices if not s.edits) == exact
        for s in r.notices:
            assert words_of(r.text[s.start : s.end])[0] == words[s.word]


def test_misspelt_notices_are_found_within_their_bound():
    rng = np.random.default_rng(2)
    notice = Notice("gnu general public license", "gpl", 2)
    search = NoticeSearch([notice])
    for _ in range(400):
        letters = list(notice.text)
        for _ in range(rng.integers(0, 5)):
            at = int(rng.integers(1, len(letters) - 1))
            letters[at : at + int(rng.integers(0, 2))] = ["", "q", "e"][rng.integers(0, 3)]
        text = "".join(letters)
        n, found = search.search(f"some words {text} and more".encode())
        edits = distance(text, notice.text)
        if edits <= 2:
            assert found[0]["edits"] <= edits and len(found) == 1
        else:
            assert all(distance(f"some words {text} and more"[f["start"] : f["end"]], notice.text) <= 2 for f in found)


def test_notices_without_rows_or_rules(spark, docs):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert all(r.notices == [] for r in find_notices(docs, notices=()).collect())


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("most_sent_pairs", [alignment.MOST_SENT_PAIRS, 0])
def test_alignment_against_all_pairs(docs, vocabularies, monkeypatch, most_sent_pairs):
    monkeypatch.setattr(alignment, "MOST_SENT_PAIRS", most_sent_pairs)
    tokenizer = Tokenizer.from_file(vocabularies[0])
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=vocabularies[1])
    plain, want, counts = decoders.ByteLevel(), [], Counter()
    short = docs.where("length(text) < 5000 or text is null")
    for r in short.collect():
        text = r.text or ""
        encoding = tokenizer.encode(" " + text, add_special_tokens=False)
        a, b = encoding.ids if text else [], pieces.encode(text)
        # Sizes of tokens by another way: what the first tokens decode to, as symbols of one byte each.
        a_ends = np.cumsum([len(t) for t in encoding.tokens]).tolist() if text else []
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + text).encode()
        if not text or plain.decode(encoding.tokens) != " " + text or b"".join(b_bytes) != whole:
            want.append((r.doc_id, 0, 0, 0, [], ""))
            continue
        b_ends = np.cumsum([len(x) for x in b_bytes]).tolist()
        starts = [[0, *ends[:-1]] for ends in (a_ends, b_ends)]
        links = [(i, j) for i, s, e in zip(a, starts[0], a_ends) for j, t, f in zip(b, starts[1], b_ends) if s < f and t < e]
        groups, low = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= cut) for ids, ends in ((a, a_ends), (b, b_ends))))
            low = cut
        counts.update(links)
        want.append((r.doc_id, len(a), len(b), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = [(d, a, b, g, len(k), sum(counts[p] == best[p[1]] for p in k), sum(counts[p] for p in k), t) for d, a, b, g, k, t in want]
    assert sum(bool(e[1]) for e in expected) > 8
    assert sorted(map(tuple, align_tokenizers(short, *vocabularies).collect()), key=str) == sorted(expected, key=str)
    digests = {r.groups for r in align_tokenizers(short, *vocabularies, digest=True).collect()}
    assert digests == {e[-1] and hashlib.sha256(e[-1].encode()).hexdigest() for e in expected}


def test_alignment_of_long_text_and_of_nothing(spark, docs, vocabularies):
    long = align_tokenizers(docs.where("length(text) > 50000"), *vocabularies).collect()
    assert len(long) == 1 and long[0].n_links >= long[0].n_a >= long[0].n_groups > 10_000
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []


def test_ngram_crcs():
    words = [b"ab", b"c", b"long" * 70, "é".encode(), b"zz", b"x" * 5]
    for low, high in ((1, 1), (1, 3), (2, 9)):
        want = [crc32(b" ".join(words[i : i + n])) for n in range(low, min(high, len(words)) + 1) for i in range(len(words) - n + 1)]
        assert ngram_crcs(words, low, high).tolist() == want
    assert ngram_crcs([], 1, 2).tolist() == []


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_draw(spark, docs, longest):
    target = spark.createDataFrame([("the mit license",), (None,), ("Stone stone river",)], "text string")
    buckets, percent, least = 50, 40, 5

    def features(text):
        words = plain_words((text or "").encode())
        return [crc32(b" ".join(words[i : i + n])) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    rows = docs.collect()
    s, t = (Counter(f for r in found for f in features(r.text)) for found in (rows, target.collect()))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in range(buckets)]
    scored = []
    for r in rows:
        found = features(r.text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((r.doc_id, len(found), weight, score, len(words_of(r.text)) >= least))
    able = sorted((x for x in scored if x[4]), key=lambda x: (-x[3], x[0] is not None, x[0] or 0))
    able = able[: percent * len(able) // 100]
    got = importance_draw(docs, target, longest=longest, buckets=buckets, percent=percent, least_words=least).collect()
    assert sorted((r[:4] for r in got), key=str) == sorted((x[:4] for x in scored), key=str)
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [tuple(r[:4]) for r in drawn] == [x[:4] for x in able] and [r.rank for r in drawn] == [*range(1, len(drawn) + 1)]


def test_importance_draw_of_nothing(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance_draw(nothing, docs).collect() == []
    assert importance_draw(docs, nothing).count() == docs.count()
