"""Text operators against brute-force versions on small rows that the tests build."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import decontamination, near_duplicates, packing, private_data, repeated_text
from adpulse.llm.tokens import encoder

DOCS = "doc_id long, text string, score string, node string"
WORDS = [f"w{k}" for k in range(400)]


def rows_of(texts: dict[int | None, str | None]) -> list[tuple]:
    """Document rows with two further columns whose names the operators use themselves."""
    return [(k, t, "clash", "clash") for k, t in texts.items()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    """Random words with exact copies, near copies, a shared passage, short and missing texts."""
    out: dict[int | None, str | None] = {k: " ".join(prose(k, 120)) for k in range(12)}
    for k in range(12, 30):  # near copies of text 3, each with one or more words changed
        words = out[3].split()
        for place in random.Random(k).sample(range(120), 1 + k % 4):
            words[place] = "changed"
        out[k] = " ".join(words)
    passage = " ".join(prose(99, 60))
    out |= {30: out[5], 31: out[5].upper(), 32: passage + " one end", 33: "another start " + passage, 34: "", 35: None, 36: "two words", 37: "two  Words", 38: "same " * 500}
    return out


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows_of(texts), DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(prose(k, 50)) for k in (201, 202, 203))
    rows = [(None, a), (1, a), (2, a), (3, b), (3, b), (4, a), (4, c), (5, c), (6, ""), (6, "")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS).coalesce(1)
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in groups) == [(0, 0), (1, 1), (2, 1), (3, 3), (3, 3), (4, 1), (4, 4), (5, 4), (6, 6), (6, 6)]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, a), (1, a), (3, b), (4, c), (6, "")]


def test_repeated_text_matches_brute_force(spark, texts):
    seen, expected = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        expected[k] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = repeated_text.without_repeated_text(spark.createDataFrame(rows_of(texts), DOCS)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected


def test_benchmark_windows(spark):
    item = " ".join(f"item{k}" for k in range(12))
    docs = {1: f"Before {item.upper()}, after", 2: " ".join(item.split()[:9]), 3: "a short one here", 4: None, 5: f"{item} {item}"}
    items = spark.createDataFrame([(7, item, "x"), (8, "short ONE", "x"), (9, "", "x"), (10, None, "x")], "item_id long, text string, words string")
    found = decontamination.contamination(spark.createDataFrame(rows_of(docs), DOCS), items).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == {
        1: (14, 12, ["7"]), 2: (9, 0, []), 3: (4, 2, ["8"]), 4: (0, 0, []), 5: (24, 24, ["7"])
    }
    kept = decontamination.without_benchmark(spark.createDataFrame(rows_of(docs), DOCS), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4] and kept.columns == ["doc_id", "text", "score", "node"]


def test_private_data(spark):
    # Addresses and numbers made up for the test.
    docs = {
        1: "é write to ann.b@mail.example.com, or 10.0.0.256 and 10.0.0.25.", 2: "card 4111 1111 1111 1111 but not 4111 1111 1111 1112",
        3: "call +1 (555) 010-9999.", 4: "@" * 1000 + "1." * 1000, 5: None, 6: "a" * 100_000,
    }
    found = {r["doc_id"]: [(s["kind"], docs[r["doc_id"]][s["start"] : s["end"]]) for s in r["base"]] for r in private_data.find_private_data(spark.createDataFrame(rows_of(docs), DOCS)).collect()}
    assert found[1] == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.25")]
    assert found[2] == [("card", "4111 1111 1111 1111")] and found[3] == [("phone", "+1 (555) 010-9999")]
    assert found[5] == found[6] == []
    clean = {r["doc_id"]: r["text"] for r in private_data.redact(spark.createDataFrame(rows_of(docs), DOCS)).collect()}
    assert clean[1] == "é write to [email], or 10.0.0.256 and [ip]." and clean[5] is None and clean[6] == docs[6]


def test_contexts_add_identifiers_of_other_shapes(spark):
    # Made-up phone numbers; "tel:" always stands before one, so the last document's short number is found by it.
    docs = {k: f"tel: +1 (555) 010-9{k:03}" for k in range(20)} | {20: "tel: 5550-1234", 21: "sum 5550-1234"}
    spans = {r["doc_id"]: r["spans"] for r in private_data.find_private_data(spark.createDataFrame(rows_of(docs), DOCS)).collect()}
    assert [s["kind"] for s in spans[20]] == ["phone"] and spans[21] == []


def test_contexts_hold_with_repeated_documents(spark):
    # Made-up phone numbers; one of them stands in many documents, and every row occurs twice.
    docs = {k: f"tel: +1 (555) 010-9{k % 5 * (k < 20):03}" for k in range(40)} | {40: "tel: 5550-1234", 41: "sum 5550-1234"}
    found = private_data.find_private_data(spark.createDataFrame(rows_of(docs) * 2, DOCS)).collect()
    assert len(found) == 84
    assert all([s["kind"] for s in r["spans"]] == (["phone"] if r["doc_id"] != 41 else []) for r in found)


def test_shapes_in_company_of_personal_data_are_found_anywhere(spark):
    # Made-up addresses and access keys; keys mostly stand near an address, years hardly ever.
    key = {k: random.Random(k).randbytes(12).hex() for k in range(12)}
    docs = {k: f"as node{k}@example.com set key = '{key[k]}' then" for k in range(8)} | {k: f"key = '{key[k]}'" for k in range(8, 12)}
    docs |= {k: f"in {1900 + k} " + " ".join(prose(k, 400)) for k in range(20, 60)} | {60: "since 1920 a@example.com", 61: None, 62: ""}
    found = private_data.find_private_data(spark.createDataFrame(rows_of(docs) * 2, DOCS)).collect()
    assert len(found) == 2 * len(docs)
    for r in found:
        added = [(s["kind"], docs[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"] if s not in r["base"]]
        assert added == ([("identifier", f"'{key[r['doc_id']]}'")] if r["doc_id"] in key else [])


def test_contexts_are_words_between_any_white_space(spark):
    # Made-up addresses and numbers.  Line breaks and brackets beside addresses are no words, so they prove nothing.
    docs = {
        1: "10.0.0.1\n10.0.0.2\n10.0.0.3\n10.0.0.4", 2: "10001\n10002\n10003\n10004", 3: "(a@example.com) (b@example.com) (c@example.com)", 4: "( 10005 )",
        5: "tel:\t+1 (555) 010-9001\ntel:\n+1 (555) 010-9002\r\ntel: +1 (555) 010-9003", 6: "a\ntel:\t5550-1234\nb",
    }
    spans = {r["doc_id"]: [docs[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in private_data.find_private_data(spark.createDataFrame(rows_of(docs), DOCS)).collect()}
    assert len(spans[1]) == 4 and len(spans[3]) == len(spans[5]) == 3
    assert spans[2] == spans[4] == [] and spans[6] == ["5550-1234"]


def test_packing_keeps_every_token_once(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(spark.createDataFrame(rows_of(texts), DOCS), file, capacity=64, block_windows=8).toPandas()
    library = Tokenizer.from_file(file)
    for k, text in texts.items():
        own = pieces[pieces.doc_id == k].sort_values("start")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.token_ids])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.length.sum() <= 64 and (sequence.offset == sequence.length.cumsum() - sequence.length).all()


def test_token_ids_equal_the_librarys():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, parts = Tokenizer.from_file(file), ["a", " ", "  ", "\n", "'s", "é", "12", "²", "!", "中", "🙂", "\t", "the", "_"]
    parts += ["<|endoftext|>", "<|endof"]
    samples = ["".join(random.Random(k).choices(parts, k=k % 15)) for k in range(2000)]
    assert [encoder(file)(x) for x in samples] == [x.ids for x in library.encode_batch(samples, add_special_tokens=False)]


def test_long_white_space_has_the_librarys_ids():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for text in (" " * 1_300_000, "a" + "\n \t" * 30_000 + "b<|endoftext|>"):
        assert encoder(file)(text) == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


@pytest.fixture(params=["broadcast", "shuffled"])
def join_kind(request, monkeypatch):
    """Both plans that joins with a side of unknown size have."""
    if request.param == "shuffled":
        for module in (near_duplicates, decontamination, private_data):
            monkeypatch.setattr(module, "fits_broadcast", lambda *_: False)


def test_long_near_duplicates_are_compared_in_pieces(spark, join_kind):
    base = [f"v{k}" for k in range(4000)]
    texts = {1: base}
    for k, share in enumerate((0.02, 0.027, 0.028, 0.0285, 0.029, 0.05), 2):
        texts[k] = [f"x{k}" if random.Random(7 * i).random() < share else w for i, w in enumerate(base)]
    texts |= {8: base[:3010], 9: base[:2990], 10: base[3500:] + base[:3500]}
    sets = {k: {tuple(t[i : i + 5]) for i in range(len(t) - 4)} for k, t in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(set(group.values())) > 2
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows_of({k: " ".join(t) for k, t in texts.items()}), DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_contamination_matches_brute_force(spark, join_kind):
    rng = random.Random(4)
    items = {k: " ".join(rng.choices("a b c d".split(), k=n)) for k, n in enumerate([0, 1, 3, 9, 10, 11, 14, 25, 12, 12])}
    docs = {k: ", ".join(rng.choices("A b c d e".split(), k=rng.randrange(0, 400))) + " " + rng.choice(list(items.values())).upper() for k in range(40)}
    expected = {}
    for k, text in docs.items():
        words = re.findall("[a-z0-9]+", text.lower())
        hit, ids = set(), set()
        for item, passage in items.items():
            own = passage.split()
            size = min(10, len(own))
            for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == window:
                        hit |= set(range(i, i + size))
                        ids.add(str(item))
        expected[k] = (len(words), len(hit), sorted(ids))
    rows = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contamination(spark.createDataFrame(rows_of(docs), DOCS), rows).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert repeated_text.without_repeated_text(docs).count() == 0
    assert decontamination.contamination(docs, items).count() == 0
    assert private_data.find_private_data(docs).count() == 0


def test_shingles_of_white_space_kinds():
    assert (near_duplicates.shingles("A b\tc\nd  e") == near_duplicates.shingles("a b c d e")).all()
    assert len(near_duplicates.shingles("a b c d e f")) == 2 and not len(near_duplicates.shingles(re.sub("x", " ", "x")))
