"""Chat formatting, tokens, pieces, secrets, languages, shards and benchmark leaks on small rows."""

import hashlib
import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import chat_format, language, piece_lattice, secret_scan, sharding, token_files
from eventide.llm.decontamination import contaminated_documents


def test_conversations_come_back_from_their_formatted_text(spark, monkeypatch):
    # Turns made up for the test; some quote the template's own control strings.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\nhi"),
             (1, 2, "assistant", "a <\\| b <|im_end|> ü"), (2, 0, "odd\n\\role<|", None), (2, 0, None, "x"),
             (2, 1, "assistant", ""), (None, 3, "assistant", "no id"), (1, 2, "assistant", "again")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for size in (chat_format.PIECE_BYTES, 1):
        monkeypatch.setattr(chat_format, "PIECE_BYTES", size)
        got = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
        assert set(got) == {1, 2, None}
        order = lambda t: (t[1], t[2] is not None, t[2] or "", t[3] is not None, t[3] or "")
        for conv, row in got.items():
            own = sorted((t for t in turns if t[0] == conv), key=order)
            said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
            loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
            assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
            assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_format.conversation_digests(df.limit(0)).count() == 0


TEXTS = ["a b  c  d\n\n e", "", None, " ", "  x   y z\t q", "it's  \n  don't", "thé ▁ cat 日本語\x00",
         "word " * 400, "ab" * 700]


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = token_files.TextEncoder(file.read()).tokenizer
    start = 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        row = got[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_a_word_is_tokenized_once_whatever_sign_follows_it(monkeypatch):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    seen, tokenize = [], encoder._tokenize
    monkeypatch.setattr(encoder, "_tokenize", lambda words: seen.extend(words.to_pylist()) or tokenize(words))
    # Made-up texts; one quotes the tokenizer's control token.
    texts = ["a cat. a cat, a cat's\na café; café!", "the cat<|endoftext|>cat |> cat<|end", "3×- é÷. ×."]
    ids, at = encoder.encode(pa.array(texts))
    assert [word for word in seen if word.startswith((" cat", " café"))].count(" cat") == 1
    assert not {" cat.", " cat,", " café;", " café!"} & set(seen)
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_pair_grammar_gives_random_access():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 40), 60), np.zeros(99, int), rng.integers(0, 9, 3000)])
    symbols, lefts, rights = token_files.compress(ids, 50)
    assert len(symbols) < len(ids) / 2
    block = {"symbols": symbols, "lefts": lefts, "rights": rights, "first_symbol": 50,
             "lengths": token_files.expansion_lengths(lefts, rights, 50)}
    for start, stop in [(0, len(ids)), (0, 1), (17, 17), (1234, 2600), (len(ids) - 5, len(ids))]:
        assert (token_files.read_ids(block, start, stop) == ids[start:stop]).all()


@pytest.fixture(scope="module")
def vocabulary():
    return piece_lattice.load_vocabulary()


def all_segmentations(word, vocabulary):
    if not word:
        return [(0.0, [])]
    edges = [(1, int(vocabulary.byte_ids[word[0]]), vocabulary.byte_score)]
    edges += [(n, *vocabulary.edges[word[:n]]) for n in range(1, len(word) + 1) if word[:n] in vocabulary.edges]
    return [(score + s, [piece, *ids]) for n, piece, score in edges
            for s, ids in all_segmentations(word[n:], vocabulary)]


def test_n_best_segmentations_are_the_best_of_all(vocabulary):
    words = [b" hello", b" x\xc3\xa9y", b"  a", b" tion", b" of"]
    ranked = {w: sorted(all_segmentations(w, vocabulary), key=lambda s: -s[0]) for w in words}
    for word in words:
        assert [s for s, _ in piece_lattice.n_best(word, vocabulary, 5)] == pytest.approx(
            [s for s, _ in ranked[word][:5]])
    # A whole text: the cheapest combinations over all its words.
    text = b"".join(words).decode()[1:]
    _, score, alternatives = piece_lattice._encode(pa.array([text]), vocabulary, 4)
    sums = sorted((sum(s for s, _ in way) for way in itertools.product(
        *(ranked[w][:4] for w in words))), reverse=True)
    assert score[0].as_py() == pytest.approx(sums[0])
    assert [a["loss"] for a in alternatives[0].as_py()] == pytest.approx([sums[0] - s for s in sums[1:4]])


def test_pieces_decode_to_the_text(spark, vocabulary):
    docs = spark.createDataFrame([(t, 1.5) for t in TEXTS], "text string, score double")
    encoded = piece_lattice.encode_pieces(docs, vocabulary)
    assert encoded.columns == ["text", "ids", "score", "alternatives"]
    for row in piece_lattice.decode_pieces(encoded, vocabulary).collect():
        assert row.decoded == (row.text or "")
    verified = piece_lattice.encode_pieces(docs, vocabulary, verify=True)
    assert verified.where("round_trip").count() == len(TEXTS)


def test_secrets_in_whole_texts(spark):
    # Every credential here is made up for the test.
    texts = ["é password = hunter2hunter2 end", "token: short", "password: token: abcdefghij", None, "",
             "AKIA" + "Q" * 12 + " AKIA123", "0123456789abcdef" * 2 + "g", "x" * 300_000 + " api_key='Zz9/Zz9/Zz9'",
             'passphrase is "xK9#vL2$pQ!m"', "the password is elsewhere, look elsewhere", "pwd: qwerty123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.document_secrets(docs).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    for i, text in enumerate(texts):
        text = text or ""
        base = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(base))
        assert got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert got[i].n_assign == sum(k == 0 for _, k, _ in base)
    assert got[8].spans == "guess:15:27" and got[9].spans == "" and got[10].spans == ""
    clean = {r.doc_id: r.text for r in secret_scan.find_secrets(docs, redact=True).collect()}
    assert clean[0] == "é [assign] end" and clean[3] is None and clean[1] == texts[1]


def test_guess_costs_follow_how_people_choose():
    cheap = ["password", "qwerty123", "19990101", "aaaaaaaaaa", "P4ssw0rd"]
    assert max(map(secret_scan.guess_cost, cheap)) < 6 < 9 < secret_scan.guess_cost("xK9#vL2$pQ")


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    counts = np.array([0, 5, 300, 1, 129, 128, 0, 40])
    scores = (2 * rng.normal(size=(counts.sum(), 3))).astype(np.float32)
    labels, at = language.viterbi(scores, counts, 1.5), 0
    for n in counts[counts > 0]:
        own, path, best = scores[at:at + n], labels[at:at + n], np.zeros(3)
        at += n
        for row in own:
            best = row + np.maximum(best, best.max() - 1.5)
        reached = own[np.arange(n), path].sum() - 1.5 * (path[1:] != path[:-1]).sum()
        assert reached == pytest.approx(best.max(), abs=0.01)


def test_language_accuracy_and_mixed_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").collect()
    assert len(held) > 200
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    first = {lang: docs.where(f"lang = '{lang}' AND n_chars BETWEEN 300 AND 600").orderBy("doc_id").first().text
             for lang in ("en", "de")}
    model = language.train_language_model(docs)
    mixed = spark.createDataFrame([(first["en"] + " " + first["de"],), (None,), ("12 ?",)], "text string")
    rows = language.identify_language(mixed, model).collect()
    assert [s.lang for s in rows[0].spans] == ["en", "de"]
    assert abs(rows[0].spans[1].start - len(first["en"]) - 1) < 15
    assert [(r.lang_pred, r.score) for r in rows[1:]] == [("und", 0.0)] * 2


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i % 90}" if i < 300 else f"own {i}") for i in range(900)]
    rows += [(1000 + i, "hot") for i in range(500)] + [(2000, None), (2001, ""), (2000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.document_shards(docs, shards=7).collect()
    assert len(got) == len(rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    text, homes = dict(rows), {}
    for r in got:
        homes.setdefault(text[r.doc_id], set()).add(r.shard)
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    together = [len(homes[f"text {i}"]) == 1 for i in range(90)]
    assert sum(together) >= 80 and len(homes["hot"]) <= 5
    for n in (0, 5):
        assert sharding.document_shards(docs.limit(n)).count() == n


def test_benchmark_items_are_found_with_other_names_and_numbers(spark):
    item = ("yesterday the farmer Anna sold 12 apples for 3 dollars and then Anna walked "
            "home along the river with 5 kg of flour")
    again = item.replace("Anna", "Boris").replace("12", "47")
    mixed = item.replace("Anna", "Boris", 1)
    noise = "nothing of that kind was ever written down in this quiet little town by the sea "
    docs = [(1, noise + item + noise), (2, noise * 3 + again), (3, noise + mixed), (4, noise * 9), (5, None),
            (6, ""), (7, "yesterday the farmer"), (8, item.upper()), (1, item)]
    bench = [(70, item), (71, None), (72, "too short"), (70, item)]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(1, 70), (2, 70)}
    assert {r.doc_id for r in found}.isdisjoint({3, 4, 5, 6, 7})
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})


def found_pairs(spark, docs, bench):
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(bench, "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_short_benchmark_items_are_found_at_every_position(spark):
    item = "which river runs past the old mill town"
    docs = [(i, "so " * i + item + " he asked") for i in range(8)]
    docs += [(20, "he asked how many legs do 9 spiders have"), (21, "说吧，河水为什么向东流，他问"), (22, "rows 7 and 5, 8")]
    bench = [(1, item), (2, "how many legs do 3 spiders have"), (3, "河水为什么向东流"), (4, "5, 8"), (5, "5, 9")]
    assert found_pairs(spark, docs, bench) == {*((i, 1) for i in range(8)), (20, 2), (21, 3), (22, 4)}
    assert found_pairs(spark, docs, []) == set()


def test_different_numbers_of_an_item_may_become_equal(spark):
    item = "a basket holds 12 apples and 3 pears so how many pieces of fruit are in it"
    docs = [(1, item.replace("12", "5").replace("3", "5")), (2, item)]
    twice = item.replace("3", "12")
    assert found_pairs(spark, docs, [(1, item), (2, twice)]) == {(1, 1), (2, 1), (1, 2)}


def test_secrets_are_redacted_up_to_their_end(spark):
    # Every credential here is made up for the test.
    long = "".join(chr(33 + i * i * 7 % 89) for i in range(4000)).translate({34: "x", 39: "y", 92: "z"})
    texts = [f"api-key: {long} end", f'pwd="{long} {long}" end', 'password="abcdefgh!Zk#9vQ" end',
             'pwd = "kX9#\\"vL2$pQ!m" end', "pwd=" + "x" * 200_000 + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.find_secrets(docs, redact=True).collect()}
    assert [clean[i] for i in range(4)] == ["api-key: [guess] end", 'pwd="[guess]" end', '[assign]" end',
                                            'pwd = "[guess]" end']
    assert clean[4] == texts[4]


def test_copies_of_a_secret_do_not_make_it_cheap():
    # The credential is made up for the test.
    text = "pwd=kxqzwvrtplmn\nretry with pwd=kxqzwvrtplmn"
    assert secret_scan.text_secrets(text) == [(4, 3, 16), (32, 3, 44)]


def test_rare_languages_are_learnt_beside_many_other_texts(spark):
    rows = [(i, f"the weather was fine on day {i}", "en") for i in range(4000)]
    rows += [(5000 + i, f"säät olivat hyvät päivänä {i}", "fi") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, texts=40)
    assert model.languages == ["en", "fi"]
    assert language.identify_language(docs.where("lang = 'fi'"), model).where("lang_pred = 'fi'").count() == 4


def test_viterbi_takes_many_languages():
    scores = np.zeros((3, 300), np.float32)
    scores[:, 290] = 5
    assert language.viterbi(scores, np.array([3]), 1.0).tolist() == [290] * 3


def test_ordinary_sentences_hold_no_secrets():
    sentences = ["The password is incorrect.", "Your token is automatically renewed", "The secret is everywhere!",
                 "Credentials: administrators only", "his password is unfortunately forgotten, she said",
                 "The passcode is well-documented", "PASSPHRASE IS REQUIRED", "A token is non-transferable."]
    assert [secret_scan.text_secrets(text) for text in sentences] == [[]] * len(sentences)
    # Made up for the test: values that no sentence would go on with.
    for text in ["the password is kxqzwvrtplmn", "pwd=automatically", "the password is tRoUbAdOrEs", "passcode is xK9#vL2$pQ"]:
        assert len(secret_scan.text_secrets(text)) == 1, text


def test_guess_cost_is_the_cheapest_segmentation():
    """Against all ways to cut short made-up values."""
    import math
    import random
    rng = random.Random(8)
    rows = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]

    def run(value, start, goes_on):
        end = start + 1
        while end < len(value) and goes_on(value[end - 1], value[end]):
            end += 1
        return end

    def near(a, b):
        return any(a in row and b in row and abs(row.index(a) - row.index(b)) == 1 for row in rows)

    def segments(value, start):
        yield start + 1, 1.0
        for end in range(start + 1, len(value) + 1):
            if value[start:end] in ("pass", "key"):
                rank = secret_scan._COMMON.index(value[start:end])
                yield end, 0.3 + math.log10(rank + 2)
        same, walk = run(value, start, str.__eq__), run(value, start, near)
        if same - start >= 3:
            yield same, 0.3 + 1.5 + math.log10(same - start)
        if walk - start >= 4:
            yield walk, 0.3 + 1.9 + math.log10(walk - start)

    def cheapest(value, start=0):
        return 0 if start == len(value) else min(cost + cheapest(value, end) for end, cost in segments(value, start))

    for _ in range(400):
        value = "".join(rng.choice(["pass", "key", "a", "aa", "q", "we", "rt", "z", "s"]) for _ in range(rng.randrange(1, 6)))
        assert secret_scan.guess_cost(value) == pytest.approx(cheapest(value)), value


def test_languages_do_not_depend_on_neighbouring_texts():
    data = {text: np.frombuffer(text.encode(), np.uint8) for text in ("word", "x", "")}
    alone = language._trigrams(data["word"], np.array([0, 4]))
    for before, after in [("x", ""), ("", "x"), ("x", "x")]:
        texts = [data[before], data["word"], data[after]]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = language._trigrams(np.concatenate(texts), offsets)
        assert (found[offsets[1]:offsets[2]] == alone).all()


def test_benchmark_items_in_very_long_texts(spark):
    import time
    item = "a basket holds 12 apples and 3 pears so how many pieces of fruit are in it"
    long = "some 7 words " * 330_000
    started = time.time()
    assert found_pairs(spark, [(1, long + item.replace("12", "40")), (2, long)], [(1, item)]) == {(1, 1)}
    assert time.time() - started < 60


def test_shards_replace_older_ones(spark):
    rows = spark.range(50).selectExpr("id % 5 AS shard", "'old' AS slot", "id")
    got = sharding.balanced_shards(rows, "shard", shards=5)
    assert sorted(got.columns) == ["id", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(s, n) for s in range(5) for n in range(10)]


def test_empty_tables_give_empty_results(spark, tmp_path, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    bench = spark.createDataFrame([(1, "which river runs past the old mill town")], "item_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    for result in (token_files.read_token_files(spark, str(tmp_path / "ids")), secret_scan.document_secrets(docs),
                   contaminated_documents(docs, bench), contaminated_documents(docs, bench.limit(0)),
                   language.document_languages(docs), piece_lattice.encode_pieces(docs, vocabulary),
                   sharding.document_shards(docs)):
        assert result.collect() == []

