"""Document operators against brute force, on small invented rows with odd cases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from shelfcast.llm import bpe, line_dedup, packing, pii, quality, similarity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(300))
SHARED = "this line of forty characters is in many documents"
# Invented texts: null, empty, blank, short, repetitive, long, near copies and shared lines.
TEXTS = [None, "", " \n\t", "one two", "one two", "na " * 60, LONG, LONG, LONG.replace("w150 ", "other "), "x" * 30000, "a # b | c\n\na # b | c\nd & <e> 5 %",
         *[f"{SHARED.upper() if i % 2 else '  ' + SHARED}\nown words of document {i} " + " ".join(f"{i}v{k}" for k in range(30)) for i in range(6)]]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size long, ROW_ID int"


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, None if i == 3 else "en", "a", "own", 7, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_quality_counts_and_odd_rows(docs):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].base_failed) == \
            (len(words), sum(map(len, words)), len(repeated), failed)
        assert (got[i].n_symbols, got[i].n_dup_lines) == (len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert not (failed and got[i].kept)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_quality_limits_follow_the_source_but_not_its_size(spark):
    # Invented counts: a large clean source, one of mostly junk, and one with more punctuation than others.
    def limits(n):
        shares = [("clean", 120 + k % 60) for k in range(3000)] + [("junk", 600 + 37 * k % 1500) for k in range(n)] + [("rich", 200 + k % 80) for k in range(n)]
        rows = [("en", source, 5000, marks, 100 + k % 40) for k, (source, marks) in enumerate(shares)]
        counts = spark.createDataFrame(rows, "lang string, source string, word_chars long, n_marks long, n_upper long")
        return {r.source: r.most.marks_share for r in quality.adaptive_limits(counts).collect()}

    small, large = limits(190), limits(210)
    assert all(abs(small[source] - large[source]) < 0.006 for source in small)
    assert 180 / 5000 < large["clean"] < large["rich"]
    assert large["junk"] < 600 / 5000 and large["rich"] > 280 / 5000


def test_copies_do_not_narrow_the_limits_of_their_source(spark):
    # Invented counts: 45 % of a source are copies of one text.
    rows = [("en", source, 5000, 150 if copied and k % 100 < 45 else 120 + k % 61, 100) for source, copied in (("a", 1), ("b", 0)) for k in range(2000)]
    counts = spark.createDataFrame(rows, "lang string, source string, word_chars long, n_marks long, n_upper long")
    assert min(r.most.marks_share for r in quality.adaptive_limits(counts).collect()) > 180 / 5000


def test_quality_verdicts_against_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = quality.judge(spark.read.parquet(f"{folder}/documents.parquet")).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    bad_kept, good_lost = judged.selectExpr("count_if(quality = 0 AND kept)", "count_if(quality = 1 AND NOT kept AND NOT base_failed)").first()
    print(bad_kept, good_lost)
    assert bad_kept <= 10 and good_lost <= 5


def test_shared_lines_stay_in_the_last_document(docs):
    result = line_dedup.drop_shared_lines(docs)
    got = {r.doc_id: r for r in result.collect()}
    assert {i for i, r in got.items() if r.n_dropped} == set(range(11, 16))
    assert got[16].text == TEXTS[16] and got[0].text is None and got[0].n_lines == 1
    assert got[11].text == TEXTS[11].split("\n")[1]
    assert "ROW_ID" in result.columns


def test_similar_groups_equal_brute_force(docs):
    sets = []
    for text in TEXTS:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in root:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs.union(docs.limit(4))).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_token_ids_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_documents(docs, path).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert [int.from_bytes(r.token_ids[k:k + 4], "little") for k in range(0, len(r.token_ids), 4)] == ids
        assert r.decoded == (TEXTS[r.doc_id] or "")


def test_packing_has_no_gaps_and_loses_nothing(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, capacity=256, with_ids=True)
    pieces.write.parquet(folder := f"{spark.conf.get('spark.checkpoint.dir')}/{os.urandom(8).hex()}")
    rows = packing.pack(spark.read.parquet(folder), capacity=256).collect()
    library, texts, sequences = Tokenizer.from_file(path), defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] += r.token_ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert texts[i] == b"".join(x.to_bytes(4, "little") for x in ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_equal_lengths_stack_up(spark):
    def sequences(counts, capacity=2048):
        return sum(times for _, times in packing.Plan(counts, capacity).patterns)

    assert sequences({600: 1000}) == 334
    assert sequences({1: 100_000}) == 49
    assert sequences({1500: 10, 250: 23}) == 11
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(spark.createDataFrame([(i, None) for i in range(100)], "doc_id long, text string"), path, capacity=16)
    pieces.write.parquet(folder := f"{spark.conf.get('spark.checkpoint.dir')}/{os.urandom(8).hex()}")
    rows = packing.pack(spark.read.parquet(folder), capacity=16).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 100
    assert {r.sequence_id for r in rows} == set(range(7))


def test_personal_data_plain_and_disguised(spark):
    # Invented addresses and numbers.
    cases = {
        "write to jo.doe@example.com now": ("[EMAIL]", 1),
        "write to jo (at) example dot com now": ("[EMAIL]", 0),
        "jо@exаmple．com": ("[EMAIL]", 0),
        "call plus four nine one two three four five six seven eight": ("[PHONE]", 0),
        "we met at home. look at this dot matrix": (None, 0),
    }
    rows = [(i, t, "own") for i, t in enumerate(cases)] + [(9, None, "own"), (9, "", None)]
    got = pii.find_personal_data(spark.createDataFrame(rows, "id int, text string, pii string")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.text:
            mark, plain = cases[r.text]
            assert (mark in r.masked_text) if mark else r.masked_text == r.text
            assert len(r.plain_pii) == plain
        else:
            assert r.masked_text == r.text and r.pii == []


def test_each_disguise_is_found_without_others(spark):
    # Invented addresses and numbers, each the only disguise in its text.
    cases = {
        "write to john at example.com now": "write to [EMAIL] now",
        "write to john at mail.example.com now": "write to [EMAIL] now",
        "write to john@example dot com now": "write to [EMAIL] now",
        "write to john [\u00a0at ] example.com now": "write to [EMAIL] now",
        "write to john@example{.}com now": "write to [EMAIL] now",
        "write to john@exam\u00adple.com now": "write to [EMAIL] now",
        "call plus 49 170 1234567": "call [PHONE]",
        "my e-mail: john at example.com": "my e-mail: [EMAIL]",
        "ask john.smith at example.com": "ask [EMAIL]",
        "ask john at example dot com": "ask [EMAIL]",
        "log in to 192 dot 168 dot 1 dot 10 now": "log in to [IP] now",
        "call +49 170 one two three four five": "call [PHONE]",
    }
    got = pii.find_personal_data(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r.text: r.masked_text for r in got} == cases


def test_prose_about_sites_stays(spark):
    texts = ["we look at github.com", "look at mail.de", "contact us at example.com", "the meeting at example.org", "version 1 dot 2 is out"]
    got = pii.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.masked_text for r in got] == texts


def test_plain_spans_equal_the_patterns():
    # Invented snippets, joined at random.
    rng = random.Random(1)
    bits = ["a@b.c", "@", ".", "x", "1.2.3.4", "300.1.1.1", "+49 (170) 123-4567", "4111 1111 1111 1111", "5500-0000-0000-0004", " ", "7", "-", "+", "é", "\n"]
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    for _ in range(5000):
        text = "".join(rng.choices(bits, k=12))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        for kind, pattern, least, most in (("card", card, 16, 19), ("phone", phone, 8, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    want.append((kind, *m.span()))
        assert sorted(pii.plain_spans(text)) == sorted(want), text


def test_words_that_differ_in_capitals_or_signs_are_merged_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    merged, merge = [], encoder.merges.encode
    monkeypatch.setattr(encoder.merges, "encode", lambda words: merged.extend(words) or merge(words))
    pieces = ["Harbour", "harbour,", "HARBOUR!", "été,", "a1b", "", "K", "it's"]
    ids, bounds = encoder.encode_pieces(pieces)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
        encoder.library.encode(p, add_special_tokens=False).ids for p in pieces]
    assert len(merged) == len(set(merged)) and b"harbour" in merged
