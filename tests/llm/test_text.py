"""Text operators on small made-up rows, with missing and empty texts, repeats and odd columns."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from fleetcast.llm import chat, decontaminate, jaccard, lines, mixing, pii, tokens, unigram
from fleetcast.llm.eliasfano import EliasFano
from fleetcast.llm.words import hash_words, shingle_set

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "na", "vi", "pe", "du"]


def _prose(seed, words=120):
    """Made-up words; every seed gives another text."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(2, 4))) for _ in range(words))


def _docs(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    schema = "doc_id long, text string, source string, size long, band string, taken string, n_chars long"
    return spark.createDataFrame([(i, t, s, 5, "x", None, None) for i, t, s in rows], schema)


def test_disguised_identifiers_map_back_to_the_source():
    # Made-up identifiers, some deliberately disguised.
    text = "Mail ann.b@example.com or jo [at] mail (dot) example dot org, card ４１１１ 1111 1111 1111, ip 10.0.0.300 10.0.0.3"
    plain, spans = pii.find_spans(text)
    assert pii.describe(plain).startswith("email:5:") and [k for k, _, _ in plain] == [0, 1]
    assert [text[s:e] for _, s, e in spans] == [
        "ann.b@example.com", "jo [at] mail (dot) example dot org", "４１１１ 1111 1111 1111", "10.0.0.3",
    ]
    spelled = "call four one one one one one one one one one one one one one one one now"
    assert [spelled[s:e] for _, s, e in pii.find_spans(spelled)[1]] == [spelled[5:-4]]
    assert pii.find_spans("look at the dot on page one two") == ([], [])


def test_an_address_is_judged_by_itself():
    # A made-up address, alone and beside other disguises.
    for rest in ("", " [dot]", " one two three"):
        assert pii.describe(pii.find_spans(f"Ask john at example.com{rest}")[1]) == "email:4:23"
    assert pii.find_spans("We met at noon. Then we left") == ([], [])


def test_prose_before_a_host_is_no_address(spark):
    # Made-up sentences; only the last three texts hold an address.
    hosts = ["Find us at example.com", "He works at example.com", "Look at www.example.org", "Ask john at example.com", "us at example dot com", "jo.b at Example.com"]
    prose = ["Meet us at noon", "She works at night. Nobody WORKS at noon", "us at home", "look at us at work", None, ""]
    docs = _docs(spark, [(i, t, "a") for i, t in enumerate([*hosts, *prose])])
    found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs).collect() if r["spans"]}
    assert found == {3: "email:4:23", 4: "email:0:21", 5: "email:0:19"}


def test_cards_and_phones_equal_the_patterns():
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    r = random.Random(3)
    hits = [0, 0]
    for _ in range(4000):  # random strings of the characters that matter
        text = "".join(r.choices("0123456789 -+().a", [9] * 10 + [8, 4, 4, 1, 1, 1, 2], k=r.randint(0, 70)))
        cards = [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phones = [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
        found = pii.plain_spans(text)
        assert [s for s in found if s[0] == 2] == cards and [s for s in found if s[0] == 3] == phones
        hits = [hits[0] + len(cards), hits[1] + len(phones)]
    assert min(hits) > 50


@pytest.mark.parametrize("address", ["192[.]168[.]1[.]10", "192 dot 168 dot 1 dot 10", "192.168 (dot) 1.10"])
def test_disguised_ip_addresses(address):
    text = f"host {address}, up"  # a made-up address
    assert [(k, text[s:e]) for k, s, e in pii.find_spans(text)[1]] == [(1, address)]
    assert pii.find_spans(address.replace("168", "468"))[1] == []


@pytest.mark.parametrize("part", ["a", "a.", "a dot ", "a at ", "1", "1.", "+1 ", "a@", "a@b.cc ", "one "])
def test_long_texts_are_scanned_in_one_pass(part):
    text = part * 100_000 + "; jo [at] mail [dot] org"  # made up; takes hours if every start is tried to the end
    start = time.monotonic()
    spans = pii.find_spans(text)[1]
    assert text[slice(*spans[-1][1:])] == "jo [at] mail [dot] org"
    assert time.monotonic() - start < 30


def test_plain_identifiers_equal_the_patterns():
    r = random.Random(1)
    for _ in range(2000):  # random strings of the characters that matter
        text = "".join(r.choices("ab@@..-+ 0123456789", k=r.randint(0, 60)))
        emails = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        found = pii.plain_spans(text)
        assert [s for s in found if s[0] == 0] == emails and [s for s in found if s[0] == 1] == ips


def test_personal_data_rows(spark):
    docs = _docs(spark, [(1, None, "a"), (2, "", "a"), (None, "x@y.zz", None), (3, "x@y.zz", "a"), (3, "x@y.zz", "a")])
    rows = pii.find_personal_data(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_email"], r["spans"]) for r in rows) == [
        (0, 1, "email:0:6"), (1, 0, ""), (2, 0, ""), (3, 1, "email:0:6"), (3, 1, "email:0:6"),
    ]
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_elias_fano_round_trip():
    r = np.random.default_rng(2)
    for values in ([], [0], [0, 0, 5], [7] * 100, np.sort(r.integers(0, 10**9, 3000)), np.cumsum(r.integers(1, 900, 5000))):
        coded = EliasFano(EliasFano.encode(np.array(values)))
        assert coded.values().tolist() == list(values)
        assert [coded.select(i) for i in range(0, len(values), 37)] == list(values)[::37]
    assert len(EliasFano.encode(np.cumsum(np.full(10_000, 500)))) < 10_000 * 11 / 8 + 40


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't STOP, été!\x1cnow \x01 x", "<|endoftext|> a　b", *(_prose(i) for i in range(30))]
    docs = _docs(spark, [(100 - i, t, "s") for i, t in enumerate(texts)]).repartition(5)
    tokens.write_tokens(docs, f"{tmp_path}/t", file)
    rows = tokens.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    start, tokenizer = 0, Tokenizer.from_file(file)
    for row, (doc_id, text) in zip(rows, sorted((100 - i, t) for i, t in enumerate(texts)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_piece_counts_equal_the_library(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = unigram.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    texts = ["", "Ünïcode ☃☃ snow　man ᚠᚢᚦ", "aaaa aaaaaaa", *(_prose(i) for i in range(20))]
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    rows = unigram.count_pieces(_docs(spark, [(i, t, "") for i, t in enumerate([*texts, None])]), vocabulary).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [*expected, 0]


def test_near_duplicates_equal_brute_force(spark):
    r, texts = random.Random(4), [None, "", "one two", "one two", "ONE, two!"]
    for k in range(25):
        words = _prose(k, 90).split()
        for _ in range(r.choice([1, 1, 2, 12])):
            changed = list(words)
            for _ in range(r.randint(0, 4)):
                changed[r.randrange(len(changed))] = _prose(r.random(), 1)
            texts.append(" ".join(changed))
    words, at = hash_words(texts)
    sets = [set(shingle_set(words[a:b], 5).tolist()) for a, b in zip(at[:-1], at[1:], strict=True)]
    linked = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    classes = list(range(len(sets)))
    while (new := [min([classes[i], *(classes[j] for j in linked[i])]) for i in range(len(sets))]) != classes:
        classes = new
    found = jaccard.near_duplicates(_docs(spark, [(i, t, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, classes[i], len(linked[i])) for i in range(len(sets))]


def test_benchmark_passages_are_found_also_paraphrased(spark):
    items = [_prose(f"item {k}", 36) for k in range(12)]
    changed = items[3].split()
    for k in (4, 11, 19, 27):
        changed[k] = "other"
    texts = [_prose(k, 300) for k in range(60)]
    texts[5] += " " + items[2].upper() + " " + _prose("tail", 40)
    texts[9] = _prose("head", 33) + " " + " ".join(changed)
    texts += [None, "", items[7]]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate([*items, None, ""])], "item_id long, text string")
    docs = _docs(spark, [(i, t, "s") for i, t in enumerate(texts)])
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(5, 2), (9, 3), (62, 7)]
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_verbatim_items_of_a_full_block_are_found(spark):
    r = random.Random(5)
    words = [_prose(k, 1) + _prose(-k, 1) for k in range(1, 6000)]
    items = [" ".join(r.choices(words, k=12)) for _ in range(decontaminate.ITEM_BLOCK)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # Other words fill most of the passage around each item.
    docs = _docs(spark, [(k, " ".join([*r.choices(words, k=8), t, *r.choices(words, k=40)]), "s") for k, t in enumerate(items)])
    found = {(row["doc_id"], row["item_id"]) for row in decontaminate.contaminated(docs, benchmark).collect()}
    assert found >= {(k, k) for k in range(len(items))}


def test_verbatim_items_of_any_length_are_found(spark):
    lengths = [4, 5, 6, 8, 11, 12, 15, 40, 64, 65, 100, 300, 500, 1000]
    items = [_prose(f"item {n} {k}", n) for n in lengths for k in range(5)]
    benchmark = spark.createDataFrame(list(enumerate([*items, "one two", "three"])), "item_id long, text string")
    texts = [f"{_prose(f'before {k}', 20 + k % 37)} {t.upper()} {_prose(f'after {k}', 45)}" for k, t in enumerate(items)]
    scattered = " ".join(f"{w} {_prose(w, 1)}" for w in items[0].split())  # all words of a short item, but not together
    texts += [f"one two three {_prose('clean', 300)}", scattered]
    found = decontaminate.contaminated(_docs(spark, [(k, t, "s") for k, t in enumerate(texts)]), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k in range(len(items))]


def test_words_that_share_a_slot_are_all_found():
    words = np.array([5, 6, 5 + (1 << 30), 1 << 50, (1 << 50) + 1, (1 << 64) - 1], np.uint64)
    vocabulary = decontaminate.Vocabulary([words])
    table = vocabulary.finder()
    assert vocabulary.find(table, words).tolist() == [0, 1, 2, 3, 4, 5]
    assert vocabulary.find(table, np.array([4, 7, 10, (1 << 50) + 2], np.uint64)).tolist() == [-1] * 4


def test_common_subsequence():
    r = np.random.default_rng(3)
    for _ in range(50):
        a, b = r.integers(0, 5, r.integers(1, 12)), r.integers(0, 6, r.integers(0, 15))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_subsequence(a, b) == table[-1, -1]


def test_mix_meets_its_targets(spark):
    rows = [(i, None if i == 7 else _prose(i, 40 + i % 50), ["b", "a", None, "c", "tiny"][4 if i == 3 else i % 4]) for i in range(400)]
    docs = _docs(spark, rows)
    mixed = mixing.mix_sources(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    sizes = {s: sum(len((t or "").split()) for _, t, own in rows if own == s) for s in ("a", "b", "c", "tiny", None)}
    weights = dict(zip(["a", "b", "c", "tiny", None], [1, 2, 3, 1, 2], strict=True))
    targets, free, rest = {}, dict(weights), sum(sizes.values())
    while full := [s for s in free if rest * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in full:
            targets[s] = 3 * sizes[s]
        free = {s: w for s, w in free.items() if s not in full}
        rest = sum(sizes.values()) - sum(targets.values())
    targets |= {s: rest * w / sum(free.values()) for s, w in free.items()}
    for source, own in mixed.groupby(mixed["source"].astype(object).where(mixed["source"].notna(), None), dropna=False):
        source = source if isinstance(source, str) else None
        assert own["target"].iloc[0] == pytest.approx(targets[source])
        assert own["taken"].sum() == pytest.approx(targets[source], abs=2 * mixing.BLOCK_WORDS)
    assert len(mixed) == 400 and (mixed["taken"] <= 3 * mixed["size"]).all()
    texts = mixing.mixed_documents(docs)
    assert texts.columns == docs.columns
    assert sum(len(r["text"].split()) for r in texts.collect()) == mixed["taken"].sum()


def test_repeated_stretches_of_lines_go(spark):
    passage = "\n".join(_prose(f"line {k}", 20) for k in range(4))
    texts = [
        f"{_prose(1, 30)}\n{passage}\n{_prose(2, 30)}", f"{_prose(3, 9)}\n\n{passage}", _prose(4, 30) + "\n" + _prose("line 0", 20),
        None, "", f"{_prose('long', 60)}\nend", f"start\n{_prose('long', 60)}", passage,
    ]
    rows = {r["doc_id"]: r for r in lines.dedup_lines(_docs(spark, [(i, t, "") for i, t in enumerate(texts)])).collect()}
    assert [rows[i]["text"] for i in range(8)] == [*texts[:1], _prose(3, 9) + "\n", *texts[2:6], "start", ""]
    assert [rows[i]["n_dropped"] for i in range(8)] == [0, 4, 0, 0, 0, 0, 1, 4]


def test_repeats_are_found_although_their_lines_occur_alone_before(spark):
    passage = [_prose(f"common {k}", 12) for k in range(6)]
    alone = "\n".join(f"{line}\n{_prose(k, 20)}" for k, line in enumerate(passage))
    texts = [alone, "\n".join([_prose("a", 20), *passage]), "\n".join([*passage, _prose("b", 20)])]
    rows = lines.dedup_lines(_docs(spark, [(i, t, "") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [*texts[:2], _prose("b", 20)]


def test_repeats_inside_longer_lines_go_to_the_exact_word(spark):
    r, passages = random.Random(6), [_prose(f"passage {k}", 50 + k) for k in range(12)]
    texts = [f"{_prose(f'before {k}', 7)} {p} {_prose(f'after {k}', 9)}" for k, p in enumerate(passages)]
    texts += [f"{_prose(f'start {k}', 5)} {p} {_prose(f'end {k}', 8)}\nlast" for k, p in enumerate(passages)]
    texts += [" ".join(r.choice(passages).split()[:49]) + f" {_prose('other', 30)}", "again " * 70]
    rows = lines.dedup_lines(_docs(spark, [(i, t, "") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    expected = [f"{_prose(f'start {k}', 5)} {_prose(f'end {k}', 8)}\nlast" for k in range(12)]
    assert [r["text"] for r in rows] == [*texts[:12], *expected, texts[24], "again "]
    assert [r["n_dropped"] for r in rows] == [0] * 12 + [1] * 12 + [0, 1]


def test_repeated_words_equal_brute_force(spark):
    r, pool = random.Random(8), _prose("pool", 400).split()
    texts = []
    for k in range(40):
        parts = [_prose(f"own {k} {j}", r.randint(1, 30)).split() + pool[(a := r.randrange(340)) : a + r.randint(30, 120)] for j in range(3)]
        texts.append("".join(w + r.choice([" ", " ", "  ", "\n"]) for part in parts for w in part))
    seen, expected = set(), {}
    for i, words in enumerate(t.split() for t in texts):
        gone = set()
        for a in range(len(words) - lines.LEAST_WORDS + 1):
            window = tuple(words[a : a + lines.LEAST_WORDS])
            gone |= set(range(a, a + lines.LEAST_WORDS)) if window in seen else set()
            seen.add(window)
        expected[i] = [w for a, w in enumerate(words) if a not in gone]
    rows = lines.dedup_lines(_docs(spark, [(i, t, "") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["text"].split() for r in rows} == expected
    assert sum(map(len, expected.values())) < sum(len(t.split()) for t in texts)


def test_roles_are_repaired_and_rendered(spark, monkeypatch):
    # Made-up conversations.
    given = {
        1: [("system", "s"), ("user", "a"), ("user", "b"), ("assistant", "c")],
        2: [("assistant", "x"), (None, None), ("assistant", "y")],
        3: [(r, str(i)) for i, r in enumerate(["user", "assistant", "tool", "assistant", "assistant", "user"] * 5)],
    }
    rows = [(c, t, r, x, "extra") for c, turns in given.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, stretch string")
    whole = chat.format_conversations(turns).orderBy("conv_id", "turn", "place").collect()
    text = lambda c: "".join(r["rendered"] for r in whole if r["conv_id"] == c)
    assert text(1) == "<|im_start|>system\ns<|im_end|>\n<|im_start|>user\na\n\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert re.findall(r"start\|>(\w+)", text(2)) == ["user", "assistant", "user", "assistant"]
    monkeypatch.setattr(chat, "STRETCH", 7)
    parts = chat.format_conversations(turns).orderBy("conv_id", "turn", "place").collect()
    cost = lambda rows: sum({"follow": 0, "merge": 1, "insert": 2}[r["action"]] + 3 * r["relabelled"] for r in rows)
    assert cost(parts) == cost(whole) and len(parts) == len(rows)
    assert chat.format_conversations(turns.limit(0)).count() == 0
